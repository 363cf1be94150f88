"""Audit reports on how a refresh affected, or would affect, files, rows and records."""
