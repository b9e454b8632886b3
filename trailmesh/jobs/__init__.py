"""Batch jobs that read and write files. Each validates its arguments and is safe to rerun."""
