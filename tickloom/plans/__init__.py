"""Batch jobs that read, transform and write data, then report their results."""
