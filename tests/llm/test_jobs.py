"""Integration tests for the LLM jobs and the corpus pipeline."""

import html
import re
import zlib

import pytest

import corpus_pipeline
from dryspell.llm import jobs, jobs_sql
from dryspell.llm.__main__ import main
from tests.llm.corpora import (
    replace_random_words,
    random_words,
    make_table,
    random_text,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, run_sql


def query_as_dict(sample_dir, query):
    return dict(zip(*run_sql(query, sample_dir).to_pydict().values()))


def test_exact_duplicate_groups_match_sql(spark, sample_dir):
    result = jobs.exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result, jobs_sql.EXACT_DUPLICATE_GROUPS, sample_dir)


def test_base_licence_labels_match_regex_search(spark, sample_dir):
    phrase_labels = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    texts = query_as_dict(sample_dir, "SELECT doc_id, text FROM documents")
    rows = jobs.licence_labels(spark, sample_dir).collect()
    for row in rows:
        words = re.findall(
            r"[^\0-/:-`{-\x7f]+", texts.pop(row.doc_id).encode().lower().decode()
        )
        normalised = f" {' '.join(words)} "
        matches = list(re.finditer(f" ({'|'.join(phrase_labels)})(?= )", normalised))
        positions = [normalised.count(" ", 0, match.start()) for match in matches] or [
            None
        ]
        labels = sorted({phrase_labels[match[1]] for match in matches})
        assert row[1:6] == (
            len(words),
            len(matches),
            positions[0],
            positions[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
    assert not texts and any("gpl-3" in row.labels for row in rows)


def test_language_labels_are_accurate_on_held_out_set(spark, sample_dir):
    labels = query_as_dict(sample_dir, "SELECT doc_id, lang FROM documents")
    predictions = jobs.language_labels(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and sum(is_correct) >= 0.97 * len(is_correct)


def test_toxicity_model_generalises_from_few_labels(spark, sample_dir):
    labels = query_as_dict(sample_dir, "SELECT doc_id, toxic FROM labels")
    predictions = jobs.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in predictions
        if row.doc_id in labels
    ]
    assert pairs.count((1, 1)) > pairs.count((0, 1)) + pairs.count((1, 0))


def test_page_texts_match_article_element_text(spark, sample_dir):
    expected = []
    for page_id, page_html in query_as_dict(
        sample_dir, "SELECT page_id, html FROM pages"
    ).items():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, text, len(text)))
    assert_same_rows(jobs.page_texts(spark, sample_dir).drop("url"), expected)


@pytest.mark.parametrize(
    "job",
    [
        "packed_token_ids",
        "near_duplicate_groups",
        "texts_without_boilerplate",
        "source_mix",
        "benchmark_contamination",
    ],
)
def test_cli_writes_one_row_per_document(spark, sample_dir, tmp_path, job):
    main([job, "--input", sample_dir, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / job)).select("doc_id")
    assert_matches_sql(output_df, "SELECT doc_id FROM documents", sample_dir)
    assert (tmp_path / "manifest").exists() == (job == "packed_token_ids")


def store_corpus(spark, data_dir, documents, labels, benchmark_items):
    tables = {
        "documents": make_table(
            spark, documents, "doc_id long, text string, source string"
        ),
        "labels": make_table(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_table(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return tables["documents"].dtypes


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    benchmark_text = random_text("item", 30)
    words = random_words("copied", 30_000)
    clean = [(n, random_text(n, 30), [None, "b"][n % 2]) for n in range(40)]
    clean += [(40, " ".join(words), "a"), (None, "no id", "b")]
    toxic = [(n, f"{random_text(n, 30)} grumblewort", "a") for n in range(100, 120)]
    duplicates = [
        (200, replace_random_words(words, 0, 9), "b"),
        (201, clean[0][1], None),
        clean[1],
    ]
    contaminated = [(300, f"{random_text(300, 50)} {benchmark_text}", "a")]
    empty = [(400, None, "a"), (401, "", None)]
    labels = [(n, 0) for n in range(40)] + [(n, 1) for n in range(100, 115)]
    documents = clean + toxic + duplicates + contaminated + empty
    input_dtypes = store_corpus(
        spark, tmp_path, documents, labels, [(1, benchmark_text)]
    )

    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    mixed = [row for row in clean for _ in range(1 if row[2] == "a" else 3)]
    expected_by_stage = [
        clean + duplicates + contaminated + empty,
        clean + contaminated + empty,
        clean + empty,
        mixed,
    ]
    for (name, _), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert stage_df.dtypes == input_dtypes
        assert_same_rows(stage_df.select("doc_id", "text", "source"), expected)
    assert_same_rows(result.select("doc_id"), [row[:1] for row in mixed])
    assert list((tmp_path / "out" / "tokens").glob("shards_*/*.ids"))


def test_pipeline_handles_empty_tables(spark, tmp_path):
    store_corpus(spark, tmp_path, [], [], [])
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
