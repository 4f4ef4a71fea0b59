"""Readers and writers: stored tables, delimited play logs, JSON catalogs, CSV predictions."""
