"""Batch jobs that chain sources, operators and reports: collect, load, analyse."""
