"""Batch jobs that write output: publishing, upserts, KPI refreshes and table store loads."""
