"""Batch jobs, each combining reads, operators and writes behind a single entry point."""
