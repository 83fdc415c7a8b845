"""Test FTRL against the published update rule, and held-out accuracy on synthetic toxic text."""

import math
import random

import numpy as np
import pytest

from dryspell.llm.ftrl import FtrlConfig
from dryspell.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpora import random_words, make_table, random_text
from tests.support import assert_same_rows, get_physical_plan, collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"
WORDS = random_words(0, 300)


def example(number):
    """Return a labelled row. Every fourth one contains a toxic unigram, bigram or skip-gram."""
    rng = random.Random(number)
    is_toxic = number % 4 == 0
    toxic = ["Grumblewort!", "soggy turnip", f"shut {rng.choice(WORDS)} beak"]
    non_toxic = ["turnip soggy", "soggy", "turnip", "beak shut", "shut", "beak"]
    words = rng.choices(WORDS, k=20)
    words.insert(rng.randrange(20), rng.choice(toxic if is_toxic else non_toxic))
    return number, " ".join(words), int(is_toxic)


def fit(spark, rows, **options):
    documents = make_table(spark, [row[:2] for row in rows])
    return fit_toxicity_model(
        documents,
        make_table(spark, [row[::2] for row in rows], LABELS_SCHEMA),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, "x", 1), (-1, None, 0), (-2, "", None), example(0)]
    return fit(spark, [*map(example, range(800)), *edge_case_rows])


def test_weights_match_per_coordinate_ftrl_update():
    config = FtrlConfig(alpha=0.3, beta=1.0, l1=0.4, l2=0.2, epochs=1)
    rng = np.random.default_rng(1)
    examples = [np.flatnonzero(rng.random(30) < 0.1) for _ in range(60)]
    labels = [int(any(features < 3)) for features in examples]
    x = [*rng.uniform(0.5, 2, 30), 1.0]
    z = [0.0] * 31
    n = [0.0] * 31

    def compute_weight(i):
        l1, l2 = (config.l1, config.l2) if i < 30 else (0, 0)
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + l2
        return (
            0.0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / denominator
        )

    for example_index in np.random.default_rng(config.seed).permutation(60):
        weights = {i: compute_weight(i) for i in [*examples[example_index], 30]}
        error = (
            1 / (1 + math.exp(-sum(x[i] * weights[i] for i in weights)))
            - labels[example_index]
        )
        for i, weight in weights.items():
            gradient = error * x[i]
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / config.alpha
            z[i] += gradient - sigma * weight
            n[i] += gradient**2
    coefficients, intercept = config.fit(examples, labels, np.array(x[:30]))
    assert [*coefficients, intercept] == pytest.approx(
        [*map(compute_weight, range(31))], abs=1e-5
    )
    assert 0 < np.count_nonzero(coefficients) < 30


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(spark, model):
    rows = [*map(example, range(1_000, 1_400))]
    scores = score_toxicity(make_table(spark, [row[:2] for row in rows]), model)
    assert_same_rows(scores.select("doc_id", "predicted"), [row[::2] for row in rows])
    assert len(model.features) < 100


def test_handles_null_empty_long_and_duplicate_rows(spark, model):
    long_text = random_text(1, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "grumblewort"),
        *[(4, long_text + " grumblewort")] * 2,
    ]
    documents = make_table(spark, rows)
    scores = score_toxicity(documents, model).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    expected = [(1, 0), (2, 0), (3, 0), (None, 1), (4, 1), (4, 1)]
    assert_same_rows([row[::2] for row in scores], expected)
    filtered_df = drop_toxic(documents, model)
    assert (
        filtered_df.columns == documents.columns
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), rows[:3])


def test_capped_sampling_ignores_row_order_and_preserves_base_rate(spark):
    rows = [(doc_id, "", int(doc_id % 10 == 0)) for doc_id in range(1_000)]
    count_capped = fit(spark, rows, examples_per_class=100)
    byte_capped = fit(spark, rows[::-1], bytes_per_class=12_800)
    assert (
        count_capped.intercept
        == byte_capped.intercept
        == pytest.approx(math.log(1 / 9), abs=0.4)
    )


@pytest.mark.parametrize(
    ("rows", "predicted"), [([], 0), ([(1, "a", 0)], 0), ([(1, "a", 1)], 1)]
)
def test_fits_constant_model_with_fewer_than_two_classes(spark, rows, predicted):
    constant_model = fit(spark, rows)
    assert (
        score_toxicity(make_table(spark, [(9, "a")]), constant_model).first().predicted
        == predicted
    )
    assert collect_rows(score_toxicity(make_table(spark, []), constant_model)) == []
