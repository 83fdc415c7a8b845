"""Test licence scanning against hand-written cases and a brute-force search."""

import random

import pytest

from dryspell.llm.licence_templates import BASE_TEMPLATES, TEMPLATES, Template
from dryspell.llm.licences import scan_licences
from tests.llm.corpora import make_table, random_text
from tests.support import assert_same_rows, collect_rows

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def find_licence_matches(spark, texts, **options):
    rows = scan_licences(make_table(spark, enumerate(texts)), **options).collect()
    return [row.matches for row in sorted(rows)]


def test_finds_all_phrase_occurrences_within_document_boundaries(spark):
    rng = random.Random(0)
    fragments = [
        *PHRASES.values(),
        *" ".join(PHRASES.values()).split(),
        "cc by",
        "mit license",
        "ncé",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(600)]
    reformatted = [text.upper().replace(" ", "-\n") for text in texts]
    matches_per_text = find_licence_matches(
        spark, reformatted, templates=BASE_TEMPLATES
    )
    for text, matches in zip(texts, matches_per_text):
        words = text.split()
        assert [(match.first_word, match.label, match.score) for match in matches] == [
            (start, label, 1.0)
            for start in range(len(words))
            for label, phrase in PHRASES.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        ]


def test_each_template_text_matches_only_its_own_licence(spark):
    for template, matches in zip(
        TEMPLATES, find_licence_matches(spark, [t.text for t in TEMPLATES])
    ):
        assert (template.name, 1.0) in [
            (match.template, match.score) for match in matches
        ]
        assert {match.label for match in matches} == {template.label}


def test_key_phrases_are_required_and_rare_words_have_higher_weight(spark):
    template_text = "the gracious {lender permits} the use of the {blue widget}"
    template = Template("made-up", "x", template_text)
    texts = [
        "the gracious lender permits, as of today, the use of the blue widget",
        "gracious lender permits use blue widget",
        "the lender permits the of the blue widget",
        "the gracious lender permits the use of the widget blue",
        f"the gracious lender permits the use of the {random_text(0, 9)} blue widget",
        *["the end of the day"] * 50,
    ]
    with_insertions, without_stopwords, *others = find_licence_matches(
        spark, texts, templates=[template], min_score=0.8
    )
    assert [(match.first_word, match.score) for match in with_insertions] == [(2, 1.0)]
    assert 0.8 < without_stopwords[0].score < 1
    assert not any(others)


def test_handles_null_empty_long_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "cc by nc"),
        *[(3, random_text(0, 30_000) + " CC BY-NC")] * 2,
    ]
    result = scan_licences(make_table(spark, rows)).select(
        "doc_id", "n_words", "matches.first_word"
    )
    assert_same_rows(
        result, [(1, 0, []), (2, 0, []), (None, 3, [0]), *[(3, 30_003, [30_000])] * 2]
    )


def test_accepts_empty_input_and_rejects_template_without_key_phrases(spark):
    assert collect_rows(scan_licences(make_table(spark, []))) == []
    with pytest.raises(ValueError, match="needs key phrases"):
        scan_licences(make_table(spark, []), [Template("bare", "x", "no braces")])
