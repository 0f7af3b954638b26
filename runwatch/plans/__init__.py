"""Batch jobs that read tables, compose operators and commit the resulting changes."""
