"""Readers and writers: files, REST endpoints, keyed tables and the catalog."""
