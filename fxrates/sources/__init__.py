"""Readers and writers: provider payloads in, Parquet stores in and out."""
