"""Readers and writers for CSV files, text files and Parquet tables."""
