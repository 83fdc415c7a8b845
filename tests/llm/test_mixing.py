"""Test mix targets against iterative redistribution, and sampling against targets and weights."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, lit

from dryspell.llm.mixing import MixConfig, apply_mix, plan_mix
from tests.llm.corpora import make_table
from tests.support import assert_same_rows, get_physical_plan, collect_rows

SCHEMA = "doc_id long, text string, source string"


def redistribute_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            source
            for source, weight in weights.items()
            if rate * weight > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {source: weights[source] for source in weights.keys() - capped}


@pytest.mark.usefixtures("as_if_large")
def test_sources_meet_targets_with_full_epochs_plus_sampled_remainder(spark):
    rng = random.Random(0)
    counts = {"B": 3, "a": 400, "": 25, "é": 60, "ａ": 20, "😀": 70, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, "w\n" * rng.randrange(30), source) for n, source in enumerate(sources)]
    rows += [
        (-1, None, "a"),
        (-2, " ", "mute"),
        (None, "no id", "a"),
        *[(-3, "a b", "a")] * 3,
    ]
    plan = plan_mix(make_table(spark, rows, SCHEMA)).collect()
    expected = [
        (doc_id, source, len((text or "").split())) for doc_id, text, source in rows
    ]
    assert_same_rows([row[:3] for row in plan], expected)

    sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
    for source, target in redistribute_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= 15
        epochs = target // max(sizes[source], 1)
        assert {row.copies for row in source_rows if row.size} <= {
            epochs,
            min(epochs + 1, 3),
        }
    assert_same_rows(
        plan_mix(make_table(spark, rows[::-1], SCHEMA).repartition(5)), plan
    )


def test_sampling_rate_is_roughly_proportional_to_quality(spark):
    documents = spark.range(40_000).select(
        col("id").alias("doc_id"), lit("s").alias("source")
    )
    quality = col("doc_id") % 2 * 2 + 1
    plan = plan_mix(
        documents, MixConfig({"s": 1}, share=0.05), size=lit(1), quality=quality
    )
    copies_by_quality = dict(collect_rows(plan.groupBy(quality).sum("copies")))
    assert copies_by_quality[1] + copies_by_quality[3] == 2_000
    assert copies_by_quality[3] / copies_by_quality[1] == pytest.approx(3, rel=0.15)


def test_apply_mix_replicates_and_drops_whole_rows(spark):
    long_text = "w " * 30_000
    rows = [
        (1, long_text, "big"),
        (2, long_text, "unwanted"),
        (None, "w", "small"),
        *[(3, "w", "small")] * 2,
    ]
    documents = make_table(spark, [*rows, (4, None, "small")], SCHEMA)
    mixed_df = apply_mix(documents, MixConfig({"big": 1, "small": 1}))
    assert mixed_df.columns == documents.columns
    assert_same_rows(
        mixed_df.select("doc_id", "text", "source"), rows[:1] * 2 + rows[2:] * 3
    )


@pytest.mark.parametrize(("limit", "shuffles"), [("10MB", False), ("-1", True)])
def test_apply_mix_matches_plan_and_avoids_shuffle_when_broadcasting(
    spark, settings, limit, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    rng = random.Random(1)
    sources = ["a", "b", "b", "b", "c", None]
    rows = [
        (n, "w " * rng.randrange(9) + "X" * (n % 3), rng.choice(sources))
        for n in range(300)
    ]
    rows += [(doc_id, "X" + " w" * n, "b") for doc_id in (None, -1) for n in range(20)]
    documents = make_table(spark, rows, SCHEMA).withColumn(
        "tags", create_map(lit("a"), lit(1))
    )
    mixed_df = apply_mix(documents)
    assert mixed_df.dtypes == documents.dtypes
    assert ("Exchange hashpartitioning" in get_physical_plan(mixed_df)) == shuffles
    assert_same_rows(
        [(row.doc_id, row.source, len(row.text.split())) for row in mixed_df.collect()],
        [row[:3] for row in plan_mix(documents).collect() for _ in range(row.copies)],
    )


def test_handles_empty_input(spark):
    assert collect_rows(plan_mix(make_table(spark, [], SCHEMA))) == []
