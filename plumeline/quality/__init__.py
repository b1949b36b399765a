"""Data quality checks on inputs and outputs: validation, gaps, duplicates and reconciliation."""
