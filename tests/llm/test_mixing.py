"""Tests for mixing data sources according to target weights."""

from collections import defaultdict
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stocklens.llm import mixing, queries
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    make_df,
    settings,
    collect_tuples,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    make_document,
    make_documents_df,
    get_shuffle_inputs,
    words,
)


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped_targets = {}
    while uncapped_sources := [
        source for source in sizes if source not in capped_targets
    ]:
        remaining_budget = budget * sum(sizes.values()) - sum(capped_targets.values())
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in uncapped_sources
        )
        over_cap = [
            s
            for s in uncapped_sources
            if budget_per_weight * weights[s] > max_epochs * sizes[s]
        ]
        if not over_cap:
            return capped_targets | {
                source: budget_per_weight * weights[source]
                for source in uncapped_sources
            }
        capped_targets |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped_targets


@pytest.fixture(scope="module")
def uneven(spark):
    rng = Random(4)
    sources = (
        ["hot"] * 600
        + ["Z", "a", "é", "\uffee", "😀"] * 40
        + ["", None] * 15
        + ["tiny"]
    )
    texts = ("word " * rng.randrange(40) + "#" * rng.randrange(9) for _ in sources)
    rows = [
        make_document(i, text, source=s)
        for i, (s, text) in enumerate(zip(sources, texts))
    ]
    return make_df(
        spark, [*rows, make_document(-1, None, source="silent")], DOCUMENTS_SCHEMA
    )


@pytest.mark.parametrize(("budget", "max_epochs"), [(1.5, 2), (0.2, 1), (9.0, 3)])
def test_mix_matches_sort_based_reference(uneven, budget, max_epochs):
    keyed_df = uneven.withColumn(
        "draw", mixing.sampling_key(mixing.prose_quality("text"), 0)
    )
    rows_by_source = defaultdict(list)
    for row in mixing.plan_mix(keyed_df, [3, 1, 2], budget, max_epochs).collect():
        rows_by_source[row.source].append(row)
    sources = [*sorted(filter(lambda source: source is not None, rows_by_source)), None]
    sizes = {
        source: sum(len(words(row.text)) for row in rows_by_source[source])
        for source in sources
    }
    targets = reference_budget_allocation(
        sizes, dict(zip(sources, cycle([3, 1, 2]))), budget, max_epochs
    )
    for source, rows in rows_by_source.items():
        epochs, remaining_budget = divmod(targets[source], sizes[source] or 1)
        for row in sorted(rows, key=lambda row: row.draw):
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.taken == row.size * (epochs + (row.size / 2 <= remaining_budget))
            assert row.copies <= max_epochs
            remaining_budget -= row.size
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 20


def test_mix_depends_on_seed_but_not_partitioning(uneven):
    baseline = collect_sorted_by_id(mixing.plan_mix(uneven, [1]))
    assert collect_sorted_by_id(mixing.plan_mix(uneven.repartition(7), [1])) == baseline
    assert collect_sorted_by_id(mixing.plan_mix(uneven, [1], seed=1)) != baseline


def test_sampling_is_weighted_by_quality(spark):
    quality = when(col("doc_id") % 3 == 0, 4.0).when(col("doc_id") % 3 == 1, 1.0)
    mix_plan_df = mixing.plan_mix(
        make_documents_df(spark, ["word"] * 30_000), [1], 0.05, quality=quality
    )
    sampled = dict(
        collect_tuples(mix_plan_df.groupBy(col("doc_id") % 3).agg(F.sum("taken")))
    )
    assert (
        sum(sampled.values()) == 1500
        and 3.2 < sampled[0] / sampled[1] < 4.6
        and sampled[2] == 0
    )


def test_handles_weights_by_source_name_and_duplicate_rows(spark):
    rows = [
        make_document(1, "one two", source=source) for source in ("a", None, "other")
    ] * 10
    mix_plan_df = mixing.plan_mix(
        make_df(spark, rows, DOCUMENTS_SCHEMA), {"a": 4, None: 1}, budget=0.5
    )
    counts_df = mixing.explode_copies(mix_plan_df).groupBy("source", "epoch").count()
    assert_rows_equal(counts_df, [("a", 1, 10), ("a", 2, 2), (None, 1, 3)])


def test_plan_has_no_python_udfs_and_does_not_shuffle_text(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mix_df = queries.source_mix(spark, small_dir)
        shuffle_inputs = get_shuffle_inputs(mix_df)
        plan = get_executed_plan(mix_df)
    assert "Python" not in plan and "Arrow" not in plan
    assert "doc_id" in shuffle_inputs and "text" not in shuffle_inputs


def test_targets_match_reference_for_many_sources_across_partitions(spark):
    rng = Random(8)
    sizes = {f"site-{i:05}": int(rng.paretovariate(1.2) * 10) - 10 for i in range(5000)}
    sources_df = spark.createDataFrame(
        list(sizes.items()), "source string, source_size long"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        targets_df = mixing.compute_source_targets(sources_df, [3, 1, 2], 1.5, 2).drop(
            "source_size"
        )
    expected = reference_budget_allocation(
        sizes, dict(zip(sizes, cycle([3, 1, 2]))), 1.5, 2
    )
    assert dict(collect_tuples(targets_df)) == pytest.approx(expected)
