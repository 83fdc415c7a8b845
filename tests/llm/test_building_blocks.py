"""Tests for tokenization, group aggregates and union-find."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, unhex

from dryspell.llm.groups import with_group_totals, with_prefix_sums
from dryspell.llm.tasks import rebatch_by_bytes, select_texts
from dryspell.llm.union_find import connected_components, find_local_roots
from dryspell.llm.words import ALPHANUMERICS, NON_WHITESPACE, Words
from tests.support import assert_same_rows, collect_rows

TEXTS = st.lists(
    st.none() | st.text("aZ9É\0\x1c\x7f\xa0😀_ \n\v.", max_size=40), max_size=6
)


@pytest.mark.parametrize(
    ("alphabet", "pattern"),
    [(NON_WHITESPACE, r"[^ \t-\r]+"), (ALPHANUMERICS, r"[^\0-/:-`{-\x7f]+")],
)
@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_tokens_match_regex_and_share_hash_only_if_equal(alphabet, pattern, texts):
    expected = [re.findall(pattern, (text or "").replace("Z", "z")) for text in texts]
    words = Words.split(pa.array(texts, pa.string()), alphabet)
    actual = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert actual == sum(expected, [])
    assert words.counts.tolist() == [*map(len, expected)]
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_folded_lowercases_unicode_and_splits_on_punctuation():
    words = Words.folded(pa.array(["«ÉTÉ»—ДОМ\xa042"]))
    assert words.strings().to_pylist() == ["été", "дом", "42"]


def test_rebatching_preserves_rows_without_splitting_texts():
    texts = ["a" * size for size in (3, 0, 50, 4, 4, 4)]
    batches = [pa.record_batch({"text": texts})]
    rebatched = [batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, 8)]
    assert len(rebatched) > 1 and sum(rebatched, []) == texts


def test_select_texts_replaces_invalid_utf8(spark):
    invalid_df = spark.range(1).select(
        lit(1).alias("doc_id"), unhex(lit("61ff")).alias("text")
    )
    assert collect_rows(select_texts(invalid_df)) == [(1, "a\ufffd")]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("most_hot", [1, 100])
def test_group_totals_spread_hot_key_across_partitions(spark, most_hot):
    keys = [None] * 900 + [1] * 300 + list(range(2, 100)) * 2
    df = spark.createDataFrame(list(enumerate(keys)), "id long, key long")
    aggregations = {"n": count("*"), "low": F.min("id")}
    totals_df = with_group_totals(df, ["key"], aggregations, ["id"], most_hot)
    actual = collect_rows(totals_df.withColumn("task", spark_partition_id()))
    expected = [
        (row_id, key, keys.count(key), keys.index(key))
        for row_id, key in enumerate(keys)
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row[-1] for row in actual if row[1] is None).values()) < 200


@pytest.mark.usefixtures("as_if_large")
def test_prefix_sums_span_partitions_and_reset_per_group(spark):
    rows = [
        (row_id, [None, "a", "a", "b"][row_id % 4], row_id % 7) for row_id in range(200)
    ]
    df = spark.createDataFrame(rows, "id long, key string, size long")
    assert_same_rows(
        with_prefix_sums(df, ["id"], {"before": col("size")}, within=["key"]),
        [
            (*row, sum(size for _, key, size in rows[: row[0]] if key == row[1]))
            for row in rows
        ],
    )


def test_connected_components_label_chains_and_stars_with_min_node(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (300, 300),
    ] * 2
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 201)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )
    roots = find_local_roots(301, *np.array(edges).T)
    assert [(node, root) for node, root in enumerate(roots) if root != node] == expected
