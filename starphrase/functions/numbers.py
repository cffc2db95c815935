"""Exact arithmetic on counts."""

from __future__ import annotations

from pyspark.sql import Column

from starphrase.functions import ColumnOrName, as_column


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow on large tables.

    Used to compare fractions by cross-multiplication, so that ties are detected without rounding error.
    """
    return as_column(left).cast("decimal(18,0)") * as_column(right).cast(
        "decimal(18,0)"
    )
