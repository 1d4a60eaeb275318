"""Readers and writers: order files, Parquet tables and scratch space on shared storage."""
