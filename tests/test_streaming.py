"""Tests that streaming output is independent of batching, input order and restarts."""

import random

import pytest
from pyspark.sql.streaming import StreamingQuery

from dryspell.sources import tables
from dryspell.streaming import exports, exports_sql, feed, feed_sql
from dryspell.streaming.running import Pace
from tests import awkward_tables
from tests.support import assert_matches_sql

ROWS = awkward_tables.build_tables()

STREAMS = [
    (exports.stream_csv_ingest, tables.LINES, exports_sql.STREAM_CSV_INGEST),
    (feed.stream_clean_readings, tables.FEED, feed_sql.STREAM_CLEAN_READINGS),
    (feed.stream_severity_monthly, tables.FEED, feed_sql.STREAM_SEVERITY_MONTHLY),
    (feed.stream_weekly_level_means, tables.FEED, feed_sql.STREAM_WEEKLY_LEVEL_MEANS),
    (feed.stream_current_severity, tables.FEED, feed_sql.STREAM_CURRENT_SEVERITY),
    (feed.stream_validation_counts, tables.FEED, feed_sql.STREAM_VALIDATION_COUNTS),
]

parametrize_streams = pytest.mark.parametrize(
    ("job", "source", "statement"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)


def delete_last_commit(output_dir):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    (commits_dir,) = output_dir.glob("checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@parametrize_streams
def test_handles_out_of_order_input_restarts_and_replay(
    spark, tmp_path, job, source, statement
):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    landing_dir = data_dir / f"{source}.parquet"
    landing_dir.mkdir(parents=True)
    rows = random.Random(5).sample(ROWS[source], len(ROWS[source]))

    def write_files_and_run(file_ids):
        for file_id in file_ids:
            awkward_tables.write_table(
                landing_dir / f"{file_id}.parquet", source, rows[file_id::3]
            )
        return job(spark, str(data_dir), str(output_dir), Pace(max_files=1))

    assert write_files_and_run([]).isEmpty()
    assert_matches_sql(write_files_and_run([0, 1]), statement, str(data_dir))
    delete_last_commit(output_dir)
    assert_matches_sql(write_files_and_run([2]), statement, str(data_dir))
    assert_matches_sql(write_files_and_run([]), statement, str(data_dir))


def test_processing_time_trigger_keeps_query_active(spark, awkward_dir, monkeypatch):
    def process_available_and_verify(query):
        query.processAllAvailable()
        assert query.isActive
        assert (
            "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
        )

    monkeypatch.setattr(
        StreamingQuery, "awaitTermination", process_available_and_verify
    )
    result = feed.stream_clean_readings(
        spark, awkward_dir, pace=Pace(interval="100 milliseconds")
    )
    assert_matches_sql(result, feed_sql.STREAM_CLEAN_READINGS, awkward_dir)
    assert not spark.streams.active
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="drought_feed"):
        feed.stream_clean_readings(spark, str(tmp_path))
