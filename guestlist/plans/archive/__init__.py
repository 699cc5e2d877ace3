"""Archive reading, validation and rewriting."""
