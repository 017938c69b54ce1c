"""Readers: Parquet tables by name and uploaded CSV files."""

from farpoint.sources.tables import read_table

__all__ = ["read_table"]
