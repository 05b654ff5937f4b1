"""Inputs: named tables, landing directories and integer ranges."""
from tributary.sources.live import stream_live_folders
from tributary.sources.tables import read_table, spread_scan, table_path

__all__ = [
    "stream_live_folders",
    "read_table",
    "spread_scan",
    "table_path",
]
