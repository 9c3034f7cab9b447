"""Readers and writers: raw text drops, result folders and the catalogue."""

from marquee.sources.catalog import list_tables, preview, register_tables, store_table_files, table_counts
from marquee.sources.delimited import read_delimited, read_delimited_file, read_split, rejected_lines
from marquee.sources.regex_scan import (
    parse_movies,
    parse_ratings,
    parse_users,
    read_movies,
    read_ratings,
    read_text_lines,
    read_users,
)
from marquee.sources.result_tsv import read_result_tsv, result_lines, write_result_tsv

__all__ = [
    "list_tables",
    "parse_movies",
    "parse_ratings",
    "parse_users",
    "preview",
    "read_delimited",
    "read_delimited_file",
    "read_movies",
    "read_ratings",
    "read_result_tsv",
    "read_split",
    "read_text_lines",
    "read_users",
    "register_tables",
    "rejected_lines",
    "result_lines",
    "store_table_files",
    "table_counts",
    "write_result_tsv",
]
