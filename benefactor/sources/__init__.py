"""Readers and writers: export tables, legacy CSV files and tag mappings."""

from benefactor.sources.tables import read_table, TABLE_NAMES
from benefactor.sources.storage import work_dir, publish_folder, path_exists
from benefactor.sources.tag_mapping import (
    clean_feed_mapping,
    resolve_tag_mapping,
    latest_snapshot,
    snapshot_mapping,
    save_snapshot,
)

__all__ = [
    "read_table",
    "TABLE_NAMES",
    "work_dir",
    "publish_folder",
    "path_exists",
    "clean_feed_mapping",
    "resolve_tag_mapping",
    "latest_snapshot",
    "snapshot_mapping",
    "save_snapshot",
]
