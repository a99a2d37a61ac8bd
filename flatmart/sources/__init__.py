"""Readers and writers for CSV and Parquet tables, delivered files and the metrics log."""
