"""Readers: parquet tables, CSV exports, text files and the line formats the
clustering jobs exchange (seed sets, point files, cluster-count lists, saved
centres)."""
