"""Readers and writers for Parquet tables, CSV files, databases and the versioned warehouse."""
