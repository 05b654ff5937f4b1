"""Outputs: ordered text folders and idempotent callback delivery."""

from tributary.sinks.callbacks import ParquetRecorder, deliver
from tributary.sinks.text import current_text, read_ordered_text, replace_ordered_text, write_ordered_text

__all__ = [
    "ParquetRecorder",
    "current_text",
    "deliver",
    "read_ordered_text",
    "replace_ordered_text",
    "write_ordered_text",
]
