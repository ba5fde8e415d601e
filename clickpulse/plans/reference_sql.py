"""Reference SQL (DuckDB dialect) stating what each exactly-defined job returns.

The files in ./sql are written independently of the Spark operators, in
plain set-based SQL over the raw tables registered as views under their own
names (clickstream, user_profiles, releases, kpi_targets). They reuse one
definition of clean events and of weekly 2FA rates. Tests run them on DuckDB
and compare with the Spark jobs.
"""

from importlib import resources

# Jobs whose result is a share of all events per value of one column.
_USAGE_MIX = {
    "feature_usage_mix": ("feature_name", "WHERE event_type = 'feature_use'"),
    "platform_usage_mix": ("platform", ""),
    "tier_usage_mix": ("plan_tier", ""),
}

_SHARED = {"clean_events", "weekly_rates_cte", "usage_mix"}


def _read(name: str) -> str:
    text = resources.files("clickpulse.plans").joinpath("sql", f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def names() -> list[str]:
    files = resources.files("clickpulse.plans").joinpath("sql").iterdir()
    stems = sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))
    return sorted([s for s in stems if s not in _SHARED] + list(_USAGE_MIX))


def reference_sql(name: str) -> str:
    """Full DuckDB query text for one job."""
    if name in _USAGE_MIX:
        dim, where = _USAGE_MIX[name]
        body = _read("usage_mix").replace("{dim}", dim).replace("{where}", where)
    else:
        body = _read(name)
    return with_clean_events(body)


def with_clean_events(body: str) -> str:
    """Prefix a query over clean_events (and weekly_rates) with their definitions."""
    ctes = [f"clean_events AS (\n{_read('clean_events')}\n)"]
    if "weekly_rates" in body:
        ctes.append(f"weekly_rates AS (\n{_read('weekly_rates_cte')}\n)")
    prefix = "WITH " + ",\n".join(ctes)
    if body[:5].upper() == "WITH ":
        return prefix + ",\n" + body[5:]
    return prefix + "\n" + body
