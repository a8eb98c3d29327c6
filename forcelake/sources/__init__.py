"""Readers for upload folders, the log store and Parquet tables."""
