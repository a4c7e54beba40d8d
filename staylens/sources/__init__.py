"""Readers and writers: stored tables, zipped CSV drops, CSV files, catalog tables, JDBC."""
