"""Readers and writers for Parquet tables, headerless text files and mixed folders."""
