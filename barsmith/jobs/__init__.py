"""Batch jobs that maintain stored tables, models and exports."""
