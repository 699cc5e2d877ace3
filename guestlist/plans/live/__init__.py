"""Stateful streaming jobs."""
