"""Helpers for building small synthetic corpora."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id component kept score size key row count copies target source_size lines document group "
    "rest name tie label site tree block cell found matches start _key _hot _pile _slice"
).split()


def random_words(seed, n_words, letters="abcdefghijklmnopqrstuvwxyz"):
    """Return a list of random words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)]


def random_text(seed, n_words, **options):
    """Return a string of space-separated random words."""
    return " ".join(random_words(seed, n_words, **options))


def replace_random_words(words, seed, n_edits):
    """Apply ``n_edits`` random word substitutions and return the joined text."""
    rng, words = random.Random(seed), list(words)
    for word in random_words(f"edit {seed}", n_edits):
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def make_table(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    fields = [field.split() for field in schema.split(", ")]
    arrow_types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    struct = pa.struct({name: arrow_types[type_name] for name, type_name in fields})
    batch = pa.RecordBatch.from_struct_array(pa.array([*map(tuple, rows)], struct))
    df = spark.createDataFrame(pa.table(batch)).repartition(3)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
