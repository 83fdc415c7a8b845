"""Tests for exact duplicate detection, using a group-by on the full text as the reference."""

import re
from itertools import product

from pyspark.sql.functions import col

from dryspell.llm.exact_duplicates import collapse_whitespace, find_exact_duplicates
from tests.llm.corpora import make_table
from tests.support import assert_same_rows, collect_rows


def test_collapses_ascii_whitespace_to_single_space(spark):
    texts = ["".join(chars) for chars in product("a \n\v\xa0", repeat=4)]
    docs_df = make_table(spark, enumerate([*texts, None]))
    actual_df = docs_df.select("text", collapse_whitespace(col("text")))
    expected = {text: re.sub("[ \t-\r]+", " ", text) for text in texts}
    assert dict(collect_rows(actual_df)) == {None: "", **expected}


def test_groups_only_byte_identical_texts(spark):
    long_text = "é" * 40_000
    texts = [
        None,
        "",
        "a",
        "a\0",
        "A",
        "a" * 64,
        "a" * 64,
        "a" * 65,
        long_text,
        long_text,
    ]
    offsets = (0, 31, 32, 1055, 1056, 39_999)
    texts += [
        long_text[:offset] + "è" + long_text[offset + 1 :] for offset in offsets
    ] * 2
    texts += ["a flood of copies " * 9] * 200
    rows = [*enumerate(texts[::-1]), (3, texts[-1])]
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = [
        (doc_id, min(doc_ids), len(doc_ids), doc_id == min(doc_ids), "extra")
        for doc_ids in ids_by_text.values()
        for doc_id in doc_ids
    ]
    assert_same_rows(
        find_exact_duplicates(make_table(spark, rows), carry=["group"]), expected
    )


def test_null_and_duplicate_ids_do_not_merge_different_texts(spark):
    text_a, text_b = "a" + "z" * 99, "b" + "z" * 99
    rows = [(1, text_a), (1, text_b), (2, text_a), (None, text_b), (None, "alone")]
    assert_same_rows(
        find_exact_duplicates(make_table(spark, rows)),
        [
            *[(1, 1, 2, True)] * 2,
            (2, 1, 2, False),
            (None, 1, 2, False),
            (None, None, 1, True),
        ],
    )


def test_empty_input(spark):
    assert collect_rows(find_exact_duplicates(make_table(spark, []))) == []
