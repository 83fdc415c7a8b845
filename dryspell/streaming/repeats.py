"""Stream deduplication with no limit on how late a duplicate can arrive."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit the first occurrence of each row. The state store retains every distinct row seen.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so all copies of a
    heavily duplicated row would go to one task. Deduplicating map-side first avoids this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    # The state store compares rows bitwise, so add 0.0 to normalize -0.0 to 0.0.
    normalized_doubles = {
        name: col(name) + 0.0 for name, data_type in df.dtypes if data_type == "double"
    }
    return (
        df.withColumns(normalized_doubles)
        .mapInArrow(deduplicate_batches, df.schema)
        .dropDuplicates()
    )
