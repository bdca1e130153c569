"""Where the jobs find their input tables: one Parquet dataset per table in a folder."""

from __future__ import annotations


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"
