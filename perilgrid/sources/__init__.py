"""Readers and writers for feed responses, raw folders, landing tables and keyed Parquet tables."""
