"""Members, their responses and event attendance."""
