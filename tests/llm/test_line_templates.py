"""Test template line removal against hand-written cases and a pure Python reference."""

import math
import random
import re
from collections import Counter, defaultdict

from dryspell.llm.line_templates import TemplateRule, drop_template_lines
from tests.llm.corpora import random_words, make_table, random_text
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def brute_force_remove_lines(rows, rule):
    fields_by_line = {}
    for doc_id, text in rows:
        for line_no, line in enumerate(text.split("\n")):
            tokens = tuple(
                "<*>" if re.search("[0-9@/]", token) else token
                for token in line.split()
            )
            leaf_key = len(tokens), tokens[: rule.depth]
            fields_by_line[doc_id, line_no] = [
                (leaf_key, *field) for field in enumerate(tokens)
            ]
    support = Counter(field for fields in fields_by_line.values() for field in fields)
    lines_by_template = defaultdict(set)
    for line_key, fields in fields_by_line.items():
        ranked_support = sorted((support[field] for field in fields), reverse=True) or [
            0
        ]
        cutoff_support = ranked_support[
            math.ceil(len(fields) * rule.fixed_percent / 100) - 1
        ]
        if cutoff_support >= rule.min_documents:
            min_support = max(rule.min_documents, cutoff_support / 2)
            lines_by_template[
                tuple(field for field in fields if support[field] >= min_support)
            ].add(line_key)
    recurring = [
        keys
        for keys in lines_by_template.values()
        if len(dict(keys)) >= rule.min_documents
    ]
    dropped = set().union(*recurring)
    return [
        (
            doc_id,
            "\n".join(
                x for n, x in enumerate(text.split("\n")) if (doc_id, n) not in dropped
            ),
        )
        for doc_id, text in rows
    ]


def test_masks_variable_fields_and_preserves_prose(spark):
    def make_text(doc_id):
        name = random_text(-doc_id, 1)
        body = f"Posted by {random_text(doc_id, 6)}"
        return f"Posted by {name} on 2020-01-{doc_id} in  the news\r\n{body}\n\n{doc_id} likes"

    result = drop_template_lines(
        make_table(spark, [(doc_id, make_text(doc_id)) for doc_id in range(1, 100)])
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    dropped = [
        {"line_no": 0, "template": "Posted by <*> on <*> in the news"},
        {"line_no": 3, "template": "<*> likes"},
    ]
    expected = [
        (n, f"Posted by {random_text(n, 6)}\n", 4, dropped) for n in range(1, 100)
    ]
    assert_same_rows(result, expected)


def test_random_lines_match_brute_force(spark):
    rng = random.Random(0)
    rule = TemplateRule(min_documents=3)
    templates = [random_words(size, size) for size in (1, 3, 4, 10, 16, 17, 45)]

    def make_line():
        words = rng.choice(templates)
        return " ".join(
            rng.choice("abcdefg7") if rng.random() < 0.15 else word for word in words
        )

    rows = [(doc_id, "\n".join(make_line() for _ in range(4))) for doc_id in range(150)]
    expected = brute_force_remove_lines(rows, rule)
    assert 100 < sum(len(text.splitlines()) for _, text in expected) < 500
    result = drop_template_lines(make_table(spark, rows), rule)
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_long_lines_are_matched_per_token(spark):
    def make_line(size, positions, name):
        return " ".join(
            name if n in positions else word
            for n, word in enumerate(random_words(size, size))
        )

    variable_positions = {
        64: range(5, 64, 12),
        200: range(5, 200, 40),
        100: range(5, 95, 3),
        5_000: range(5, 5_000, 7),
    }
    names = [f"name{letter}" for letter in "abcde"]
    # 70 fixed tokens out of 100 meet the threshold exactly; 70 out of 101 fall below it.
    retained_lines = [make_line(101, range(5, 98, 3), name) for name in names]
    rows = [
        (
            n,
            "\n".join(
                [
                    *(make_line(*spec, name) for spec in variable_positions.items()),
                    retained_lines[n],
                ]
            ),
        )
        for n, name in enumerate(names)
    ]
    dropped = [
        {"line_no": line_no, "template": make_line(*spec, "<*>")}
        for line_no, spec in enumerate(variable_positions.items())
    ]
    assert brute_force_remove_lines(rows, TemplateRule()) == list(
        enumerate(retained_lines)
    )
    expected = [(n, text, 5, dropped) for n, text in enumerate(retained_lines)]
    assert_same_rows(drop_template_lines(make_table(spark, rows)), expected)


def test_handles_null_empty_long_and_duplicate_rows(spark):
    long_text = random_text(0, 30_000)
    repeated_lines = "\n".join(["only here"] * 5_000)
    unchanged = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (4, repeated_lines),
        *[(5, "one document")] * 6,
    ]
    with_footer = [(None, "the end"), (None, "the end\nx")]
    with_footer += [(7, f"{long_text}\nthe end"), (8, "the end\n" * 3)]
    result = drop_template_lines(
        make_table(spark, unchanged + with_footer), TemplateRule(min_documents=4)
    )
    assert_same_rows(
        result.select("doc_id", "text"),
        [*unchanged, (None, ""), (None, "x"), (7, long_text), (8, "")],
    )


def test_handles_empty_input(spark):
    assert collect_rows(drop_template_lines(make_table(spark, []))) == []
