"""Readers for the shop's raw inputs, in batch and as streams."""

from storepulse.sources.tables import (
    SCHEMAS,
    read_table,
    stream_table,
)

__all__ = ["SCHEMAS", "read_table", "stream_table"]
