"""Batch jobs that modify stored tables: ingestion, serving and lake maintenance."""
