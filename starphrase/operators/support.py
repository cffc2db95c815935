"""Minimum support thresholds for frequent pattern mining."""

from __future__ import annotations

from typing import NamedTuple


class SupportThreshold(NamedTuple):
    """Minimum support as both an absolute review count (``at_least``) and a fraction (``1 / one_in``).

    The relative threshold keeps the number of frequent items from growing with the table: it is at most
    ``one_in`` times the average number of items per review.
    """

    at_least: int
    one_in: int

    def rows_of(self, total: int) -> int:
        """Return the minimum number of reviews, out of ``total``, that meets both thresholds."""
        return max(self.at_least, -(-total // self.one_in))
