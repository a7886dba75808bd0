"""Readers for landed data: Parquet tables, ZIP archives and CSV text."""
