"""Ingestion and analysis of event RSVP streams on Apache Spark."""
