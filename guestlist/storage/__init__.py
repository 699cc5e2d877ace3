"""The catalog tables that jobs write, and the conventions that make those writes idempotent."""
