"""Readers: Parquet tables, CSV and text files, raw landed lines, grid configurations, seeded points."""
