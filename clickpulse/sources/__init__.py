"""Readers and writers with declared schemas, plus lake locations."""

from clickpulse.sources.lake import checkpoint_root, ensure_checkpoint_dir, lake_path, lake_root, stored
from clickpulse.sources.tables import (
    CLICKSTREAM_SCHEMA,
    KPI_TARGETS_SCHEMA,
    RELEASES_SCHEMA,
    SILVER_COLUMNS,
    USER_PROFILES_SCHEMA,
    read_clickstream,
    read_kpi_targets,
    read_releases,
    read_table,
    read_user_profiles,
    table_path,
)

__all__ = [
    "CLICKSTREAM_SCHEMA",
    "KPI_TARGETS_SCHEMA",
    "RELEASES_SCHEMA",
    "SILVER_COLUMNS",
    "USER_PROFILES_SCHEMA",
    "checkpoint_root",
    "ensure_checkpoint_dir",
    "lake_path",
    "lake_root",
    "read_clickstream",
    "read_kpi_targets",
    "read_releases",
    "read_table",
    "read_user_profiles",
    "stored",
    "table_path",
]
