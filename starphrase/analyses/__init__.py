"""Analyses implemented as DataFrame transformations, independent of storage paths and file formats.

``reviews`` is any DataFrame with the review columns an analysis requires, and ``stop`` is a stop word list from
:mod:`starphrase.operators.stop_words`. Unless documented otherwise, reviews are not deduplicated and app names
remain percent-encoded as stored.
"""
