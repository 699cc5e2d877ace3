"""Queries on full topic names and the groups that list them."""
