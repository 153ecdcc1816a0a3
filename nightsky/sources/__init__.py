"""Readers and writers: raw tables, landed JSON lines and published tables."""
