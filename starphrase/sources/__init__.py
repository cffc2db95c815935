"""Readers and writers for stored tables, CSV exports and CSV reports."""
