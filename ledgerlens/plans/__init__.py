"""Composite jobs: training sets, batch runs, ingestion and incremental upkeep."""
