"""Sources and sinks: Parquet tables, JSON Lines datasets and the delivery feed."""

from longdoc.sources.jsonl import (
    export_single_files,
    read_jsonl,
    read_lines_numbered,
    read_splits,
    write_jsonl,
    write_splits,
)
from longdoc.sources.tables import read_papers, read_split, read_table

__all__ = [
    "export_single_files",
    "read_jsonl",
    "read_lines_numbered",
    "read_papers",
    "read_split",
    "read_splits",
    "read_table",
    "write_jsonl",
    "write_splits",
]
