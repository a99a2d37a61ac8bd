"""Batch jobs that read input tables and write results. Each can be rerun over existing output."""
