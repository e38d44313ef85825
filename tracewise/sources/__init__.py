"""Readers of trace tables: Parquet folders and the raw CSV files."""
