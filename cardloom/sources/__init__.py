"""Readers and writers: input tables, raw CSV files, feature folders and updatable stores."""
