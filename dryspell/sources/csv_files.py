"""CSV readers and writers that round-trip values losslessly."""

import posixpath
import re
from collections import defaultdict
from collections.abc import Sequence
from contextlib import closing
from functools import reduce

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

# Files have a header, embedded quotes are escaped by doubling, and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a field as null if it is empty or equals the nullValue option ("" by default). A
# sentinel that never occurs in the data keeps quoted empty strings distinct from nulls.
_NULL_SENTINEL = "\0null\0"

_TERMINATED_LINE_PATTERN = r"([^\r\n]*+)(\r\n|\r|\n)"

_PROBE_BYTES = 1 << 16


def csv_reader(spark: SparkSession, multi_line: bool = False) -> DataFrameReader:
    """Return a CSV reader. ``multi_line`` allows quoted newlines but makes files unsplittable."""
    return spark.read.options(
        **_DIALECT, nullValue=_NULL_SENTINEL, multiLine=multi_line
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for the CSV dialect. Output files are numbered by partition."""
    return df.write.options(**_DIALECT)


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV, inferring the schema in an extra pass. Fails on malformed records."""
    return csv_reader(spark).csv(path, inferSchema=True, mode="FAILFAST")


def csv_path(csv_dir: str, name: str) -> str:
    """Return the CSV path for the named table."""
    return posixpath.join(csv_dir, f"{name}.csv")


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return the URI of each ``file`` at or under the paths, including empty files."""
    files = spark.read.text(_escape_globs(paths)).inputFiles()
    # Match the URI format of a scan: without a host it uses one slash, but inputFiles() uses three.
    rows = [(file.replace(":///", ":/", 1),) for file in files]
    return spark.createDataFrame(rows, "file string")


def file_name() -> Column:
    """Extract the percent-decoded file name from the URI in the ``file`` column."""
    encoded_name = substring_index("file", "/", -1)
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name")


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the files at or under the paths in blocks, returning one ``line_text`` row per line.

    Lines end with LF, CRLF or CR, and a file's leading byte order mark is dropped. ``block`` is
    the offset of the line's block in its ``file``, and ``serial`` increments by 1 for each line
    within a block.
    """
    return spark.read.text(_escape_globs(paths)).select(
        *_line_position_columns(), col("value").alias("line_text")
    )


def read_lines_with_endings(
    spark: SparkSession, path: str, files: Sequence[str]
) -> DataFrame:
    """Like ``read_text_lines``, but read only ``files`` and include each line's ``line_end``.

    Each file is split on its detected line separator. If that splits a CRLF, the LF becomes the
    next line's ``line_start``, which is otherwise empty.
    """
    files_by_separator = defaultdict(list)
    for file in files:
        files_by_separator[_detect_line_separator(spark, file)].append(file)
    dfs = (
        _read_with_separator(spark, path, *group)
        for group in files_by_separator.items()
    )
    return reduce(lambda acc, df: acc.union(df), dfs)


def _detect_line_separator(spark: SparkSession, file: str) -> str:
    """Return CR if it outnumbers LF in the file's first lines, else LF. Either yields all lines."""
    hadoop = spark._jvm.org.apache.hadoop
    session_state = spark._jsparkSession.sessionState()
    path = hadoop.fs.Path(spark._jvm.java.net.URI(file))
    conf = session_state.newHadoopConf()
    codec = hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    raw_stream = path.getFileSystem(conf).open(path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        while chunk := stream.readNBytes(_PROBE_BYTES):
            if b"\r" in chunk or b"\n" in chunk:
                # Ignore a trailing CR, which may be the first half of a CRLF.
                return "\r" if chunk[:-1].count(b"\r") > chunk.count(b"\n") else "\n"
    return "\n"


def _read_with_separator(
    spark: SparkSession, path: str, separator: str, files: Sequence[str]
) -> DataFrame:
    df = spark.read.text(_escape_globs(path), lineSep=separator).filter(
        _file_path().isin(*files)
    )
    is_split_crlf = col("value").startswith("\n")
    content = substr("value", is_split_crlf.cast("int") + 1)
    terminated_lines = regexp_extract_all(
        concat(content, lit(separator)), lit(_TERMINATED_LINE_PATTERN), 0
    )
    lines = df.select(
        "_metadata",
        is_split_crlf.alias("parted"),
        posexplode(terminated_lines).alias("n", "line"),
    )
    return lines.select(
        *_line_position_columns(),
        when(col("parted") & (col("n") == 0), "\n").otherwise("").alias("line_start"),
        regexp_extract("line", _TERMINATED_LINE_PATTERN, 1).alias("line_text"),
        regexp_extract("line", _TERMINATED_LINE_PATTERN, 2).alias("line_end"),
    )


def _line_position_columns() -> list[Column]:
    block = col("_metadata.file_block_start").alias("block")
    return [
        _file_path().alias("file"),
        block,
        monotonically_increasing_id().alias("serial"),
    ]


def _file_path() -> Column:
    return col("_metadata.file_path")


def _escape_globs(paths: str | Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    paths = [paths] if isinstance(paths, str) else paths
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
