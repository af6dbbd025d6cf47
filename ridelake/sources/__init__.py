"""Readers for delivered trip tables and landed Parquet files."""
