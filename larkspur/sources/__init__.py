"""Readers and writers: Parquet tables, CSV files, delivered-file bodies and data dictionaries."""
