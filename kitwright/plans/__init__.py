"""Batch jobs that read, transform and write data, and report load metrics."""
