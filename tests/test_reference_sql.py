"""Every job with an exact definition equals its independent DuckDB reference query."""

import pytest

from clickpulse.plans import jobs
from clickpulse.plans.reference_sql import names, reference_sql
from tests.compare import diff, duckdb_rows

SIZES = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("name", names())
def test_job_matches_reference(spark, name, size):
    from tests.conftest import data_dir

    src = f"{data_dir()}/{size}"
    df = getattr(jobs, name)(spark, src)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(src, reference_sql(name))
    assert df.columns == cols
    extra, missing = diff(got, want)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
    assert len(got) > 0


@pytest.mark.parametrize("name", names())
def test_job_matches_reference_on_dirty_copy(spark, name):
    """The small copy with extra NULLs, repeated rows and repeated keys, when present."""
    import os

    from tests.conftest import data_dir

    src = f"{data_dir()}/odd"
    if not os.path.isdir(src):
        pytest.skip("no dirty copy of the tables")
    df = getattr(jobs, name)(spark, src)
    got = [tuple(r) for r in df.collect()]
    _, want = duckdb_rows(src, reference_sql(name))
    extra, missing = diff(got, want)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
