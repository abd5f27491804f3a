"""Readers for Parquet tables, delimited text, and the raw report and survey exports."""
