"""Small raw clickstream rows built by the tests (all values made up for the tests)."""

import datetime as dt

from clickpulse.sources import CLICKSTREAM_SCHEMA

INGEST = dt.datetime(2026, 7, 31, 0, 0, 0)


def raw_row(event_id, user_id, ts, event_type, feature=None, platform="web", tier="pro", ingested=INGEST, source="f1.csv"):
    return (event_id, user_id, ts, event_type, feature, platform, tier, ingested, source)


# Hand-written log: offsets across month ends, an exact 90-minute gap, activity
# before signup, a tier change, repeated signups, a user without signup, a NULL
# tier, a NULL user, padded and mixed-case text and unusable timestamps.
BASE_ROWS = [
    raw_row(1, 1, "2026-04-30 00:00:00", "signup"),
    raw_row(2, 1, "2026-05-01 09:00:00", "login"),
    raw_row(3, 1, "2026-05-01T10:30:00.000001", "feature_use", "report_view"),
    raw_row(4, 1, "2026-06-01 09:00:00", " Login_2FA_Challenge\t"),
    raw_row(5, 1, "2026-07-06 09:00:00", "login"),
    raw_row(6, 2, "2026-04-03 08:00:00", "login", platform="mobile"),
    raw_row(7, 2, "2026-04-10 00:00:00", "signup", platform="mobile"),
    raw_row(8, 2, "2026-06-07 23:59:59", "login_2fa_failed", platform="mobile"),
    raw_row(9, 3, "2026-04-10 00:00:00", "signup", platform="desktop", tier="free"),
    raw_row(10, 3, "2026-05-01 12:00:00", "login", platform="desktop", tier="FREE "),
    raw_row(11, 3, "2026-06-08 00:00:00", "login_2fa_failed", platform="desktop", tier="pro"),
    raw_row(12, 4, "2026-05-15 00:00:00", "signup", tier="free"),
    raw_row(13, 4, "2026-05-16 00:00:00", "signup", tier="free"),
    raw_row(14, 4, "2026-06-01 10:00:00", "login_2fa_challenge", tier="free"),
    raw_row(15, 5, "2026-05-15 11:00:00", "login", tier="free"),
    raw_row(16, 6, "2026-06-02 00:00:00", "signup", tier=None),
    raw_row(17, None, "2026-06-01 11:00:00", "login_2fa_challenge", tier="enterprise"),
    raw_row(18, 5, "2026-02-30 10:00:00", "login", tier="free"),
    raw_row(19, 5, "N/A", "login", tier="free"),
    raw_row(20, 5, "2026-05-15 12:00:00", "   ", tier="free"),
    # event 2 delivered again later with the same content: a repeat, not a new event
    raw_row(2, 1, "2026-05-01 09:00:00", "login", ingested=dt.datetime(2026, 8, 1), source="f2.csv"),
    # event 15 re-sent with an earlier time from another file: the earlier time wins
    raw_row(15, 5, "2026-05-15 10:59:00", "login", tier="free", source="f0.csv"),
    # user 7: events exactly 90 minutes apart share a session, 91 minutes split
    raw_row(30, 7, "2025-12-31 22:00:00", "login", tier="free"),
    raw_row(31, 7, "2025-12-31 23:30:00", "feature_use", "chart", tier="free"),
    raw_row(32, 7, "2026-01-01 01:01:00", "feature_use", "chart", tier="free"),
]


def raw_frame(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else BASE_ROWS, CLICKSTREAM_SCHEMA)
