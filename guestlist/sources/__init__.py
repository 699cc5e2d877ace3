"""Readers and writers for the RSVP data formats."""
