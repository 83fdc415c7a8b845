"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    octet_length,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
)

from dryspell.functions.records import nested_literal, make_struct
from dryspell.functions.values import uniform_hash
from dryspell.llm.groups import with_prefix_sums
from dryspell.operators.combining import join_lookup
from dryspell.sources.scratch import materialize

_MIN_QUALITY = 1e-6
_WORD_PATTERN = r"\S+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how much data to sample from each source.

    ``weights`` is either a mapping from source name to weight, where unlisted and null sources get
    zero weight, or a list assigned cyclically to the sources in code point order, nulls last.
    The total budget is ``share`` times the corpus size, split across sources by weight. Each source
    is capped at ``max_epochs`` times its own size, and any excess is redistributed by weight.
    """

    weights: Mapping[str, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 42


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("long")


def prose_quality(text: Column) -> Column:
    """Score text from 0 to 1, penalizing the fraction of ASCII capitals, digits and punctuation."""
    noise_count = regexp_count(text, lit(r"[!-`{-~]"))
    return F.pow(1 - try_divide(noise_count, octet_length(text)), 2)


def plan_mix(
    documents: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Each document gets one copy per full epoch in its source's target. To fill the remainder,
    documents are sorted by an exponential random key divided by their ``quality`` and get one extra
    copy as long as that moves the total size closer to the target. Texts are never split, so a
    source misses its target by at most half a document. Keys are hashed from the id and seed, which
    makes reruns deterministic.

    ``size`` defaults to the ``word_count`` of ``text`` but can also be a token count. ``quality``
    defaults to its ``prose_quality``; null and non-positive values are sampled last. Documents with
    a null or zero size get no copies. Null sources and ids are treated as ordinary values.
    Duplicate rows count separately and, because their keys tie, are sampled consecutively.
    """
    size = word_count(col("text")) if size is None else size
    copies = col("epochs") + col("is_drawn").cast("long")
    return _flag_sampled_documents(documents, config, size, quality).select(
        "doc_id",
        col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        when(col("size") > 0, copies).otherwise(0).alias("copies"),
    )


def apply_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Repeat each document, with all its columns, as many times as ``plan_mix`` specifies.

    The plan is reduced to one row per source, holding its full epochs and last sampled key. Each
    document is compared with that cutoff in place, which avoids joining the texts to the full plan.

    Rows with the same source, id and key are indistinguishable. If the cutoff falls among them,
    all are sampled when the plan selects at least half of them, and none otherwise.
    """
    sort_key = struct("key", "doc_id")
    cutoffs = (
        _flag_sampled_documents(documents, config, word_count(col("text")))
        .filter(col("size") > 0)
        .groupBy("source", "epochs", "key", "doc_id")
        .agg((2 * count_if("is_drawn") >= count("*")).alias("is_drawn"))
        .groupBy("source", "epochs")
        .agg(F.max(when(col("is_drawn"), sort_key)).alias("last_drawn"))
    )
    non_blank = documents.filter(col("text").rlike(_WORD_PATTERN))
    keyed = non_blank.select(*_sampling_key_columns(config), struct("*").alias("row"))
    copies = col("epochs") + when(sort_key <= col("last_drawn"), 1).otherwise(0)
    with_cutoffs = join_lookup(keyed, cutoffs, ["source"], spread_by=["key"])
    return with_cutoffs.select(inline(array_repeat("row", copies.cast("int"))))


def _sampling_key_columns(
    config: MixConfig, quality: Column | None = None
) -> list[Column]:
    """Return the ``doc_id``, ``source`` and ``key`` columns that define the sampling order."""
    quality = prose_quality(col("text")) if quality is None else quality
    exponential_sample = -log1p(-uniform_hash(["doc_id"], config.seed))
    source = col("source").cast("string")
    return [
        col("doc_id"),
        make_struct(is_null=source.isNull(), name=source).alias("source"),
        (exponential_sample / greatest(quality, lit(_MIN_QUALITY))).alias("key"),
    ]


def _flag_sampled_documents(
    documents: DataFrame, config: MixConfig, size: Column, quality: Column | None = None
) -> DataFrame:
    """Return each row's sampling key, size, source target, ``epochs`` and ``is_drawn`` flag."""
    size = greatest(size.cast("long"), lit(0)).alias("size")
    sized = materialize(documents.select(*_sampling_key_columns(config, quality), size))
    sources = _with_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )
    with_offsets = with_prefix_sums(
        sized, ["key", "doc_id", "size"], {"ahead": col("size")}, within=["source"]
    )
    epochs = floor(try_divide("target", "source_size"))
    remainder = col("target") - epochs * col("source_size")
    return join_lookup(with_offsets, sources, ["source"]).withColumns(
        {"epochs": epochs, "is_drawn": col("ahead") + col("size") / 2 < remainder}
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target``: its weight times a common rate, capped at its limit.

    Sources reach their limits in order of limit divided by weight. Assuming that all preceding
    sources are capped gives one candidate rate per source. No candidate exceeds the true rate, and
    the maximum equals it. Only aggregates are collected, regardless of the number of sources.
    """
    weight = col("weight")
    limit = col("source_size") * config.max_epochs
    weighted = materialize(_with_weights(sources, config.weights))
    total_size, total_weight = weighted.agg(F.sum("source_size"), F.sum(weight)).first()
    cumulative = with_prefix_sums(
        weighted.filter(weight > 0).withColumn("room", limit / weight.cast("double")),
        ["room", "source"],
        {"limits_before": limit, "weights_before": weight},
    )
    remaining_budget = config.share * (total_size or 0) - col("limits_before")
    candidate_rates = remaining_budget / (lit(total_weight) - col("weights_before"))
    rate = cumulative.agg(F.max(candidate_rates)).first()[0] or 0.0
    target = least(limit.cast("double"), rate * weight.cast("double"))
    return weighted.select("source", "source_size", target.alias("target"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_lookup = nested_literal(dict(weights), "map<string, double>")
        weight = coalesce(try_element_at(weight_lookup, "source.name"), lit(0.0))
    else:
        sources = with_prefix_sums(sources, ["source"], {"number": lit(1)})
        weight_lookup = nested_literal(list(weights), "array<double>")
        weight = weight_lookup[(col("number") % len(weights)).cast("int")]
    # Use decimals so that sums do not depend on aggregation order.
    return sources.select(
        "source", "source_size", weight.cast("decimal(24, 9)").alias("weight")
    )
