"""Reusable DataFrame transformations shared across analyses."""
