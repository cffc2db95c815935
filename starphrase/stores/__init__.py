"""Stored tables that are updated incrementally from the review feed.

Every update can be interrupted at any point and rerun. Updates are idempotent: replaying the same rows has no effect.
"""
