"""Readers and writers for report files, Parquet tables, CSV folders and scratch storage."""
