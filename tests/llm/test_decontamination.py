"""Tests for greedy tiling against a brute-force reference, plus handwritten leak cases."""

import random

import pyarrow as pa
import pytest

from dryspell.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from dryspell.llm.tiling import SeedIndex
from tests.llm.corpora import random_words, make_table, random_text
from tests.support import assert_same_rows, collect_rows

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_tiles(item, text, min_length):
    item, text, tiles = list(item), list(text), []
    for length in range(len(item), min_length - 1, -1):
        for item_start in range(len(item) - length + 1):
            for text_start in range(len(text) - length + 1):
                if (
                    item[item_start : item_start + length]
                    == text[text_start : text_start + length]
                ):
                    tiles.append((item_start, text_start, length))
                    item[item_start : item_start + length] = [
                        "marked in the item"
                    ] * length
                    text[text_start : text_start + length] = [
                        "marked in the text"
                    ] * length
    return sorted(tiles)


@pytest.mark.parametrize(
    ("letters", "shortest"), [("a", 2), ("ab", 4), ("abcd", 2), ("abcdefgh", 1)]
)
def test_tiles_match_brute_force(letters, shortest):
    rng = random.Random(letters)
    items = [rng.choices(letters, k=rng.randrange(20)) for _ in range(15)]
    texts = [rng.choices(letters, k=rng.randrange(40)) for _ in range(15)]
    index = SeedIndex(pa.array(map(" ".join, items)), shortest)
    expected = [
        (text_idx, item_idx, coverage, tiles)
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if (tiles := brute_force_tiles(item, text, shortest))
        and (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.4
    ]
    assert (
        expected and list(index.cover(pa.array(map(" ".join, texts)), 0.4)) == expected
    )


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_flags_reordered_and_reformatted_items_but_not_clean_texts(spark, block_bytes):
    item_a = random_words(1, 30)
    item_b = random_words(2, 40)
    filler = random_words(3, 7)
    items = [
        *[(1, " ".join(item_a))] * 2,
        (2, " ".join(item_b)),
        (3, None),
        (4, "too short"),
    ]
    texts = [
        " ".join(item_a[20:] + filler + item_a[10:20] + filler + item_a[:10]),
        random_text(4, 30_000) + " " + ",\n".join(item_b).upper(),
        " ".join(item_a + filler + item_b),
        " ".join(item_b[:20]),
        " ".join(item_b[:19] * 3),
        " ".join(item_a[::-1]),
        "too short",
        "",
        None,
    ]
    docs_df = make_table(spark, [*enumerate(texts), (0, texts[0]), (None, texts[3])])
    rule = LeakRule(block_bytes=block_bytes)
    flagged_df = flag_contamination(
        docs_df, make_table(spark, items, ITEMS_SCHEMA), rule
    )
    assert_same_rows(
        flagged_df,
        [
            *[(0, True, 1, 1, 1.0, 3)] * 2,
            (1, True, 1, 2, 1.0, 1),
            (2, True, 2, 1, 1.0, 1),
            *((doc_id, True, 1, 2, 0.5, 1) for doc_id in (3, None)),
            (4, True, 1, 2, 19 / 40, 1),
            *((doc_id, False, 0, None, 0.0, 0) for doc_id in range(5, 9)),
        ],
    )


def test_flags_long_contiguous_match_regardless_of_coverage(spark):
    item = random_words(1, 59)
    filler = random_words(2, 7)
    quotes = [
        item[10:39],
        item[-13:],
        item[:12],
        item[:12] * 3,
        item[:12] + filler + item[12:24],
    ]
    docs_df = make_table(
        spark, enumerate(" ".join(filler + quote + filler) for quote in quotes)
    )
    benchmark_df = make_table(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    assert_same_rows(
        flag_contamination(docs_df, benchmark_df),
        [
            (0, True, 1, 1, 29 / 59, 1),
            (1, True, 1, 1, 13 / 59, 1),
            *((doc_id, False, 0, None, 0.0, 0) for doc_id in (2, 3, 4)),
        ],
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df).select("doc_id"), [(2,), (3,), (4,)]
    )


@pytest.mark.parametrize("most_broadcast", [0, 1])
def test_reports_leak_tiles_and_drops_contaminated_documents(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(
        "dryspell.llm.decontamination._MOST_BROADCAST_IDS", most_broadcast
    )
    docs_df = make_table(
        spark, [(1, "x f g h i j y a b c d e"), (2, "a b c d x f g h i")]
    )
    benchmark_df = make_table(spark, [(None, "a b c d e f g h i j")], ITEMS_SCHEMA)
    (leak,) = find_leaks(docs_df, benchmark_df).collect()
    assert leak == (1, None, 1.0, [(0, 7, 5), (5, 1, 5)])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_rows(
        clean_df.select("doc_id")
    ) == [(2,)]


def test_empty_tables(spark):
    flagged_df = flag_contamination(
        make_table(spark, [(1, "a b c d e")]), make_table(spark, [], ITEMS_SCHEMA)
    )
    assert collect_rows(flagged_df) == [(1, False, 0, None, 0.0, 0)]
    benchmark_df = make_table(spark, [(1, "a b c d e")], ITEMS_SCHEMA)
    assert collect_rows(flag_contamination(make_table(spark, []), benchmark_df)) == []
