"""Stages of the corpus pipeline and the whole of it, on texts and credentials made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

WORDS = {"en": "the ship with thing and over water from".split(), "de": "der zug über nicht und wasser von dem".split()}


def text(name, words=30):
    return " ".join(f"{name}{k}" for k in range(words))


def prose(lang, seed, words=60):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "en"]) for _ in range(words))


def documents(spark, rows):
    full = [(i, t, lang, source, len(t or "")) for i, t, lang, source in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")


def test_copies_go_whatever_their_ids(spark):
    rows = [
        (1, text("a")), (1, text("a")), (2, text("a")),  # a row twice, and its copy
        (3, text("b")), (3, text("c")), (4, text("c") + " more"),  # two texts under one id
        (None, text("d")), (None, text("d")), (None, text("e")), (None, text("b")), (5, text("e")),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=lambda r: r[1]) == [(1, text("a")), (3, text("b")), (3, text("c")), (None, text("d")), (5, text("e"))]


def test_texts_in_no_language_go(spark):
    rows = [(100 * (lang == "de") + k, prose(lang, k), lang, "s") for lang in WORDS for k in range(60)]
    odd = [(500, None, "en", "s"), (501, "12 ½ ?!", "en", "s"), (502, prose("de", 99), None, None)]
    got = {r.doc_id: r.lang for r in pipeline.keep_known_languages(spark, documents(spark, rows + odd), "").collect()}
    assert got == {i: lang for i, _, lang, _ in rows} | {502: "de"}


@pytest.fixture(scope="module")
def folder(spark, scratch):
    """Documents with a copy, a benchmark item, a credential and an empty text."""
    path = f"{scratch}/corpus"
    item = text("q", 12)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = [(k, prose("de" if k % 3 else "en", k), "de" if k % 3 else "en", f"s{k % 2}") for k in range(60)]
    rows += [(70, rows[0][1], "en", "s0"), (71, f"{prose('en', 71)} {item} {prose('en', 72)}", "en", "s1")]
    rows += [(72, f'{prose("en", 73)} password = "only-mine-77"', "en", "s1"), (73, None, "en", "s1")]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    return path


def test_contaminated_rows_go_whatever_their_ids(spark, folder):
    item = text("q", 12)
    rows = [(None, f"{text('z')} {item}"), (None, text("z")), (7, item), (7, text("y")), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, pipeline.drop_contaminated(spark, docs, folder).collect()), key=repr)
    assert got == sorted([(None, text("z")), (7, text("y")), (8, None)], key=repr)


def test_credentials_are_hidden(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: r for r in pipeline.hide_secrets(spark, docs, folder).collect()}
    changed = [r.doc_id for r in docs.collect() if got[r.doc_id].text != r.text]
    assert changed == [72] and "only-mine" not in got[72].text and got[72].n_chars == len(got[72].text)


def test_clean_documents_reach_the_sequences(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {*range(60), 72}
    used = {}
    for r in pieces:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in used.values():
        assert sorted(own)[0][0] == 0 and sum(n for _, n in own) == max(a + n for a, n in own) <= 2048
