"""Global and per-group top-N selection that never shuffles a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starphrase.functions import ColumnOrName

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
N_SALTS = 1024


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1. ``order`` should break all ties.

    Spark limits each group to ``n`` rows in every map task before the shuffle (a partial
    ``WindowGroupLimit``), so the size of the largest group does not matter. This applies only up to a
    threshold on ``n``; above it, groups are salted and each salt bucket is limited first.
    """
    if n > int(rows.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(N_SALTS))
        rows = _rank_and_limit(rows, [*keys, salt], order, n, rank).drop(rank)
    return _rank_and_limit(rows, keys, order, n, rank)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_n_per_group(rows, keys, order, 1, "_place").drop("_place")


def top_k(
    rows: DataFrame, order: Sequence[ColumnOrName], k: int, rank: str | None = None
) -> DataFrame:
    """Return the global top ``k`` rows, numbered in the ``rank`` column if given. Each task keeps only ``k`` rows."""
    top_rows = rows.orderBy(*order).limit(k)
    return (
        top_rows.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
        if rank
        else top_rows
    )


def _rank_and_limit(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    rank: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= n)
