"""Scheduled jobs for landing, ingestion, the warehouse build and incremental loads."""
