"""Batch jobs that chain operators and stored tables: build, merge, publish, verify and report."""
