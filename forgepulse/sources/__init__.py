"""Readers and writers: archive files, API responses, raw snapshots and stored tables."""
