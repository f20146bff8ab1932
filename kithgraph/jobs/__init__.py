"""Batch jobs that write reports and tables to paths."""
