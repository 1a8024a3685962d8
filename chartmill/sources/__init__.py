"""Readers and writers: input tables, chart feeds, CSV files and stored tables."""
