"""Explicit schemas and readers for CSV files and Parquet tables."""
