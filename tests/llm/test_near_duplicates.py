"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dryspell.llm import near_duplicates, superminhash
from dryspell.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets
from dryspell.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from dryspell.llm.superminhash import ShingleSets
from tests.llm.corpora import (
    replace_random_words,
    random_words,
    make_table,
    random_text,
)
from tests.support import assert_same_rows, collect_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(rows, threshold_pct):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return [(i, len(sets[i]), min(groups[i]), i == min(groups[i])) for i, _ in rows]


def signature_without_early_stop(elements, n_slots):
    signature = [np.inf] * n_slots
    for element in elements:
        state = np.array([element])
        permutation = list(range(n_slots))
        for rank in range(n_slots):
            state = mix64(state + GOLDEN_GAMMA)
            high, low = divmod(int(state[0]), 1 << 32)
            swap_index = rank + (high * (n_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank + low / 2**32
            )
    return signature


def test_early_stopping_does_not_change_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "_ELEMENTS_AT_ONCE", 50)
    sets = ShingleSets.of(
        pa.array([random_text(size, size) for size in (0, 1, 8, 150)]), 5
    )
    elements_per_set = np.split(sets.elements, sets.bounds[1:-1])
    expected = [
        signature_without_early_stop(elements, 16) for elements in elements_per_set
    ]
    assert sets.signatures(16).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    hashes = np.random.default_rng(0).integers(
        1 << 63, size=(2000, 30), dtype=np.uint64
    )
    elements = np.concatenate([hashes[:, :20].ravel(), hashes[:, 10:].ravel()])
    left, right = np.split(
        ShingleSets(elements, counts_to_offsets([20] * 4000)).signatures(64), 2
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.005)
    assert estimates.var() < 0.7 * (1 / 3) * (2 / 3) / 64


def test_similar_pairs_are_exact_when_computed_in_chunks(monkeypatch):
    monkeypatch.setattr(superminhash, "_MATRIX_CELLS", 100)
    texts = [
        replace_random_words(random_words(0, 100), seed, seed % 3) for seed in range(12)
    ] + [""]
    pairs = zip(*ShingleSets.of(pa.array(texts), 5).similar_pairs(85))
    assert list(pairs) == [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(map(shingles, texts)), 2)
        if 100 * len(a & b) >= 85 * len(a | b)
    ]


def test_handles_edge_case_rows_threshold_boundaries_and_transitive_matches(spark):
    words = random_words(1, 104)
    long_words = random_words(2, 30_000)
    chain_words = random_words(3, 140)
    texts = [
        None,
        "",
        " \n",
        None,
        "a B",
        "A\tb ",
        "a b c",
        "É",
        "é",
        "x " * 9,
        "x " * 90,
    ]
    texts += [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    texts += [
        " ".join(long_words),
        replace_random_words(long_words, 0, 20),
        " ".join(long_words[:20_000]),
    ]
    texts += [
        " ".join(chain_words[start : start + 104]) for start in (14, 28, 0, 21, 7)
    ]
    rows = [*enumerate(texts, -3), (1, "a B")]
    result = find_near_duplicates(
        make_table(spark, [*rows, (None, "a b")]), SimilarityConfig(85)
    )
    assert_same_rows(
        result, [*brute_force_near_duplicates(rows, 85), (None, 1, None, True)]
    )


def test_oversized_buckets_do_not_lose_matches(spark):
    base_words = random_words(4, 120)
    shared_prefix = random_words(5, 60)
    rng = random.Random(6)
    texts = [replace_random_words(base_words, seed, seed % 4 + 1) for seed in range(90)]
    texts += [
        replace_random_words(text.split(), -seed, 1)
        for seed, text in enumerate(texts[:40], 1)
    ]
    texts += [
        " ".join(base_words[rng.randrange(30) : rng.randrange(90, 120)])
        for _ in range(40)
    ]
    texts += [
        " ".join(shared_prefix + random_words(seed, seed % 20 + 3))
        for seed in range(100, 180)
    ]
    texts += texts[:1] * 100
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_near_duplicates(rows, 85)
    assert 50 < sum(is_canonical for *_, is_canonical in expected) < 200
    result = find_near_duplicates(
        make_table(spark, rows), SimilarityConfig(85, block_documents=4)
    )
    assert_same_rows(result, expected)


def test_large_loosely_similar_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base_words = random_words(8, 150)
    original_verify = near_duplicates._verify
    probe_blocks = []

    def make_variant(seed):
        replacements = dict(
            zip(
                range(10 + seed % 40, 130, 40),
                random_words(seed, 3, letters="0123456789"),
            )
        )
        return " ".join(replacements.get(i, word) for i, word in enumerate(base_words))

    def verify_spy(members, *args):
        probe_blocks.append(members.groupBy().max("probe_blocks").first()[0])
        return original_verify(members, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    rows = list(enumerate([*map(make_variant, range(400)), " ".join(base_words[:130])]))
    result = find_near_duplicates(make_table(spark, rows), SimilarityConfig(85))
    assert_same_rows(result, brute_force_near_duplicates(rows, 85))
    assert probe_blocks == [1, 1]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    words = random_words(7, 200)
    rows = [
        *[(2, " ".join(words))] * 2,
        (3, replace_random_words(words, 0, 3)),
        (4, None),
        (None, ""),
    ]
    documents = make_table(spark, rows)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[3:]])


def test_handles_empty_input(spark):
    assert collect_rows(find_near_duplicates(make_table(spark, []))) == []
