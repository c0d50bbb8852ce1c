"""Streams give the same table for any batching, and across stops at the worst moments."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratingloom.plans import streams, streams_sql
from ratingloom.sources.replay import stream_lines
from ratingloom.streaming.ingest import RatingIngest
from ratingloom.streaming.sink import StreamJob
from tests.helpers import Stopped, assert_matches_sql, to_sorted_rows, stopping_before

SQL_BY_STREAM = {
    streams.stream_ingest_ratings: streams_sql.STREAM_INGEST_RATINGS,
    streams.stream_movie_effects: streams_sql.STREAM_MOVIE_EFFECTS,
    streams.stream_current_ratings: streams_sql.STREAM_CURRENT_RATINGS,
    streams.stream_score_requests: streams_sql.STREAM_SCORE_REQUESTS,
    streams.stream_rmse_monitor: streams_sql.STREAM_RMSE_MONITOR,
    streams.stream_daily_profile: streams_sql.STREAM_DAILY_PROFILE,
}


@pytest.mark.parametrize("job", SQL_BY_STREAM, ids=lambda job: job.__name__)
def test_stops_before_and_after_a_write_lose_and_double_nothing(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    def run():
        return job(spark, odd_dir, str(tmp_path), n_batches=4)

    with stopping_before("table", label="batch-1"), pytest.raises(
        StreamingQueryException
    ):
        run()

    write_once = StreamJob._write_once

    def write_then_stop(self, batch, number):
        write_once(self, batch, number)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamJob, "_write_once", write_then_stop)
        run()

    assert_matches_sql(run(), odd_dir, SQL_BY_STREAM[job])
    assert len(list(tmp_path.glob("stream-*/table/_commits/*.json"))) == 4


@pytest.mark.parametrize(
    "job, feed",
    [
        (streams.stream_ingest_ratings, "rating_lines"),
        (streams.stream_movie_effects, "ratings"),
        (streams.stream_daily_profile, "rating_events"),
    ],
)
def test_a_rerun_reads_only_the_file_that_was_added(
    spark, odd_dir, tmp_path, job, feed
):
    rows = pq.read_table(f"{odd_dir}/{feed}.parquet")
    inbox = tmp_path / f"{feed}.parquet"
    inbox.mkdir()
    if feed != "ratings":
        (tmp_path / "ratings.parquet").symlink_to(f"{odd_dir}/ratings.parquet")
    pq.write_table(rows[: len(rows) // 2], inbox / "first.parquet")
    job(spark, str(tmp_path), str(tmp_path / "out"))
    # Were the first file read again, its rows would now be missing.
    pq.write_table(rows[:0], inbox / "first.parquet")
    pq.write_table(rows[len(rows) // 2 :], inbox / "second.parquet")
    assert_matches_sql(
        job(spark, str(tmp_path), str(tmp_path / "out")), odd_dir, SQL_BY_STREAM[job]
    )


def test_the_daily_profile_keeps_its_state_on_disk_and_tidies_up(
    spark, odd_dir, tmp_path, as_if_large
):
    shared = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(shared.iterdir())
    streams.stream_daily_profile(spark, odd_dir, str(tmp_path))
    assert len(set(shared.iterdir()) - before) == 1
    assert list(tmp_path.glob("stream-*/checkpoint/state/**/*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_files_are_ingested_as_they_arrive(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = RatingIngest(spark, str(tmp_path / "out"))
    # Made-up deliveries, with one broken line.
    (inbox / "day 1+.dat").write_text("1::2::3::4\nbroken\n1::2::3::4")
    first = [("day 1+.dat", 1, 2, 3, 4)] * 2
    assert to_sorted_rows(job.catch_up(stream_lines(spark, str(inbox)))) == first

    (inbox / "day2.dat").write_bytes(b"5::6::0.5::7\r\n")
    both = [*first, ("day2.dat", 5, 6, 0.5, 7)]
    assert (
        to_sorted_rows(streams.ingest_rating_files(spark, str(inbox), job.folder))
        == both
    )
    assert to_sorted_rows(job.quarantine.read()) == [("day 1+.dat", "broken", "fields")]
