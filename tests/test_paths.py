"""Session paths and retention change on hand-worked rows, all made up for the tests."""

from clickpulse.operators.cleaning import clean_events
from clickpulse.operators.paths import retention_change_by_segment, session_paths
from tests.rows import raw_frame, raw_row


def test_session_paths_by_hand(spark):
    steps = [("09:00", "login_2fa_failed", None), ("09:00", "login", None), ("10:30", "feature_use", "Chart "), ("12:01", "feature_use", None)]
    ev = clean_events(raw_frame(spark, [raw_row(i, 1, f"2026-05-01 {t}:00", kind, x) for i, (t, kind, x) in enumerate(steps)]))
    assert set(map(tuple, session_paths(ev).collect())) == {
        ("login_2fa_failed", "login", 1, 100.0), ("login", "chart", 1, 100.0), ("chart", None, 1, 100.0), ("feature_use", None, 1, 100.0),
    }


def test_retention_change_by_hand(spark):
    # Before: 1 of 2 web users and 1 of 1 mobile users come back; after: 0 of 1 and 1 of 3.
    users = [("2026-03", "web", 1), ("2026-03", "web", 0), ("2026-03", "mobile", 1), ("2026-05", "web", 0), ("2026-05", "mobile", 1), ("2026-05", "mobile", 0), ("2026-05", "mobile", 0)]
    rows = [raw_row(10 * u, u, f"{month}-10 10:00:00", "login", platform=p) for u, (month, p, _) in enumerate(users)]
    rows += [raw_row(10 * u + 1, u, f"{month[:-1]}{int(month[-1]) + 1}-10 10:00:00", "login") for u, (month, _, back) in enumerate(users) if back]
    rows.append(raw_row(999, 2, "2026-07-01 10:00:00", "login"))
    found = retention_change_by_segment(clean_events(raw_frame(spark, rows)), "2026-06-01 00:00:00")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()}
    assert got[("platform", "web")] == (2, 1, 1, 0, -22.92, 8.68)
    assert got[("platform", "mobile")] == (1, 1, 3, 1, -36.11, 8.68)
    assert got[("plan_tier", "pro")] == (3, 2, 4, 1, -41.67, 0.0)
