"""How many stars a phrase adds or costs when the other common phrases are held equal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.functions.ratings import STARS
from starphrase.functions.text import ngrams
from starphrase.operators.phrases import extract_phrase_mentions, with_tokens
from starphrase.operators.products import count_pairs
from starphrase.operators.ranking import top_k
from starphrase.operators.reviews import with_rating
from starphrase.operators.terms import TermSet

INTERCEPT = "(intercept)"
SCHEMA = "bigram string, n_rows bigint, effect double"


def estimate_rating_effects(
    reviews: DataFrame, stop: TermSet, n_features: int = 200, penalty: float = 1.0
) -> DataFrame:
    """Ridge regression of the stars on the presence of the ``n_features`` most widely used bigrams.

    It minimizes the sum of squared errors plus ``penalty`` times the sum of squared effects, the intercept
    going free. With features of 0 and 1 the normal equations are just counts of reviews. The cluster counts
    them, and what is left to solve has ``n_features + 1`` unknowns however many reviews there are.
    """
    rows = with_rating(reviews, STARS)
    sums = [F.count("*").alias("n_rows"), F.sum("rating").alias("stars")]
    intercept = rows.agg(F.lit(INTERCEPT).alias("bigram"), *sums).first()
    if not intercept.n_rows:
        return reviews.sparkSession.createDataFrame([], SCHEMA)
    usage = (
        extract_phrase_mentions(rows, stop, ["rating"], once_per_row=True)
        .groupBy("bigram")
        .agg(*sums)
    )
    names, n_rows, stars = zip(
        intercept, *top_k(usage, [F.desc("n_rows"), "bigram"], n_features).collect()
    )

    gram = np.diag(np.array(n_rows) + float(penalty))
    gram[0, :] = gram[:, 0] = n_rows
    place = {name: index for index, name in enumerate(names)}
    held = TermSet(names[1:]).keep(with_tokens(rows, stop), ngrams("tokens"), "held")
    for first, second, n_both in count_pairs(held, F.array_distinct("held")).collect():
        gram[place[first], place[second]] = gram[place[second], place[first]] = n_both

    effects = pa.table(
        {"bigram": names, "n_rows": n_rows, "effect": np.linalg.solve(gram, stars)}
    )
    return reviews.sparkSession.createDataFrame(effects, SCHEMA)
