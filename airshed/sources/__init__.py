"""Readers and writers for the file formats and tables used by the pipelines."""
