"""Readers for landing tables and raw uploads, and writers for job outputs."""
