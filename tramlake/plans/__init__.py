"""Batch jobs that load and maintain the warehouse. Each job is safe to rerun after a failure."""
