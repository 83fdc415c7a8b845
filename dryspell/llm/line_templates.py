"""Dropping boilerplate lines, even where their dates, names or numbers vary.

Lines are parsed like log messages in a tree of fixed depth (He et al., "Drain", 2017): by their
number of tokens, then by their leading tokens. That parser refines a leaf's templates one line
after another. Here a leaf counts how often each value fills each field instead, so the outcome
doesn't depend on the order of the lines and a leaf can be of any size. Only built-in functions
are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from dryspell.llm.groups import with_group_totals
from dryspell.sources.scratch import materialize

WILDCARD = "<*>"

# A token with a digit, an at sign or a slash is a number, a date, an address or a path.
_VARIABLE_CHAR_PATTERN = r"[0-9@/]"
_VARIABLE_TOKEN_PATTERN = r"(?<!\S)[^\s0-9@/]*+[0-9@/]\S*"


@dataclass(frozen=True)
class TemplateRule:
    """What makes a template, and when it recurs.

    A line has one field per token, however long it is.

    A leaf holds the lines with the same token count and the same first ``depth`` tokens. There, a
    field's *support* is the number of lines with the same value in it. A line has a template if
    ``fixed_percent`` of its fields reach a support of ``min_documents``. Its fixed fields are
    those that reach it, and also half the support of the weakest in that best-supported share.
    The other fields become wildcards. A template recurs if ``min_documents`` documents have it.
    """

    min_documents: int = 5
    depth: int = 2
    fixed_percent: int = 70


def drop_template_lines(
    documents: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Per row: ``doc_id``, ``text`` without its recurring lines, ``n_lines`` and ``dropped``.

    ``dropped`` lists the ``line_no``, from 0, and the ``template`` of each line that went. Lines
    end at line feeds. Recurring lines go from all documents, so remove copies of whole documents
    first. Blank lines stay, as do lines that repeat only within a document, and what stays is
    unchanged whatever its length. A null text stays null and has no lines. Rows equal in id and
    text count as one document and each is returned; a null id is an id like any other.
    """
    texts = documents.select("doc_id", col("text").cast("string")).withColumn(
        "document", struct("doc_id", xxhash64("text").alias("tag"))
    )
    enough = lit(rule.min_documents)
    in_leaves = with_group_totals(
        _parse_lines(texts, rule.depth), ["leaf"], {"n_lines": count("*")}, ["document"]
    )
    uses = materialize(
        _assign_templates(materialize(in_leaves.filter(col("n_lines") >= enough)), rule)
        .groupBy("template", "document")
        .agg(collect_list(struct("line_no", "n_tokens", "variable")).alias("lines"))
    )
    recurring = (
        with_group_totals(uses, ["template"], {"n_documents": count("*")}, ["document"])
        .filter(col("n_documents") >= enough)
        .groupBy("document")
        .agg(sort_array(flatten(collect_list("lines"))).alias("found"))
    )
    return _remove_matched_lines(texts.join(recurring, "document", "left"))


def _tokenize(line: Column) -> Column:
    masked = when(
        line.rlike(_VARIABLE_CHAR_PATTERN),
        regexp_replace(line, _VARIABLE_TOKEN_PATTERN, WILDCARD),
    )
    return array_remove(split(masked.otherwise(line), r"\s+"), "")


def _parse_lines(texts: DataFrame, depth: int) -> DataFrame:
    """One row per line that isn't blank, with hashes of its leaf and of each of its fields."""
    lines = (
        texts.select(
            "document", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .filter(col("line").rlike(r"\S"))
        .select("document", "line_no", _tokenize(col("line")).alias("tokens"))
    )
    n_tokens = size("tokens")
    # A value is only ever compared with those of its own leaf and field, so 32 bits will do.
    fields = transform("tokens", lambda token: F.hash(token))
    return lines.select(
        "document",
        "line_no",
        n_tokens.alias("n_tokens"),
        xxhash64(n_tokens, F.slice("tokens", 1, depth)).alias("leaf"),
        fields.alias("fields"),
    )


def _remaining_field_indices(fields: Column, n_tokens: Column) -> Column:
    return array_except(sequence(lit(0), n_tokens - 1), fields)


def _assign_templates(lines: DataFrame, rule: TemplateRule) -> DataFrame:
    """The lines that have a template, with its hash and the numbers of its ``variable`` fields."""
    line = ["document", "line_no", "n_tokens"]
    values = lines.select(
        *line, "leaf", posexplode("fields").alias("field", "value")
    ).select(*line, "field", xxhash64("leaf", "field", "value").alias("value"))
    ranked = sort_array(collect_set(struct("support", "field", "value")), asc=False)
    n_fields = col("n_tokens").cast("long")
    weakest = try_element_at(
        "ranked", ceil(n_fields * rule.fixed_percent / 100).cast("int")
    )
    supported = (
        with_group_totals(values, ["value"], {"support": count("*")}, ["document"])
        .filter(col("support") >= rule.min_documents)
        .groupBy(*line)
        .agg(ranked.alias("ranked"))
        .filter(weakest.isNotNull())
    )
    kept = F.filter("ranked", lambda field: 2 * field["support"] >= weakest["support"])
    variable = _remaining_field_indices(kept["field"], col("n_tokens"))
    template = xxhash64(sort_array(kept["value"]))
    return supported.select(
        *line, variable.alias("variable"), template.alias("template")
    )


def _remove_matched_lines(texts: DataFrame) -> DataFrame:
    """Take the ``found`` lines out of each text, and spell out their templates."""
    lines = col("lines")

    def masked(fields: Column, mask: str | None) -> Column:
        value = lit(mask).cast("string").alias("mask")
        return transform(fields, lambda field: struct(field.alias("field"), value))

    def describe(line: Column) -> Column:
        fixed = _remaining_field_indices(line["variable"], line["n_tokens"])
        # Sorting spares each token a search through the variable fields of a long line.
        masks = sort_array(
            concat(masked(fixed, None), masked(line["variable"], WILDCARD))
        )
        tokens = _tokenize(lines[line["line_no"]])
        template = zip_with(
            masks["mask"], tokens, lambda mask, token: coalesce(mask, token)
        )
        return struct(
            line["line_no"].alias("line_no"),
            array_join(template, " ").alias("template"),
        )

    found = coalesce("found", array())
    kept = array_except(sequence(lit(0), array_size(lines) - 1), found["line_no"])
    rest = array_join(transform(kept, lambda line_no: lines[line_no]), "\n")
    return texts.withColumn("lines", split("text", "\n")).select(
        "doc_id",
        when(col("found").isNull(), col("text")).otherwise(rest).alias("text"),
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        transform(found, describe).alias("dropped"),
    )
