"""Machine learning models trained on the archive."""
