"""Composite jobs: batch transform, backfill, merges and feed ingestion."""
