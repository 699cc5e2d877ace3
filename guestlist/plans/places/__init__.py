"""Venue and geospatial queries."""
