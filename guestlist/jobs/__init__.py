"""Batch jobs that maintain tables in a workspace."""
