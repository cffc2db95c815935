"""Test the candidate search for units that share a bucket with a similar unit."""

import pytest
from pyspark.sql import functions as F

from starphrase.llm import linking
from starphrase.llm.line_dedup import _LineMatcher
from starphrase.llm.paragraph_dedup import _ParagraphMatcher
from starphrase.settings import scoped_settings
from starphrase.workspace import Scratch


@pytest.mark.parametrize("n_equal", [2, 5], ids=["sparse", "crowded"])
@pytest.mark.parametrize("matcher", [_LineMatcher, _ParagraphMatcher])
def test_drops_unmatched_members_with_a_single_shuffle(
    spark, monkeypatch, matcher, n_equal
):
    monkeypatch.setattr(linking, "SAMPLE_STEP", 1)
    monkeypatch.setattr(linking, "CROWDED_IN_SAMPLE", 4)
    # The first n_equal nodes share one sketch, the last two share another, and the rest have unique sketches.
    sketch = F.xxhash64(F.greatest(F.least("id", F.lit(8)), F.lit(n_equal - 1)))
    nodes = spark.range(10).select(sketch, F.array(sketch), F.col("id") % 2 + 1, "id")

    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), Scratch(
        spark, "nodes"
    ) as scratch:
        nodes = scratch.store(nodes.toDF("sketch", "bands", "copies", "node"))
        members = linking._find_candidate_members(
            nodes, matcher(nodes, 3, 0.8), scratch
        )
        assert {row.node for row in members.collect()} == {*range(n_equal), 8, 9}
    plan = (
        members._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("- Exchange hashpartitioning(bucket") == 1
