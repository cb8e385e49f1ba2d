"""Batch jobs that write output. Each takes its paths as arguments and is safe to rerun."""
