"""Test that multi-file streams match the batch results after a mid-batch failure and restart."""

import os
import random
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from reeltally.cli import main
from reeltally.plans import definitions as sql
from reeltally.sources.lines import read_lines
from reeltally.sources.stored import KeyedTable
from reeltally.sources.tables import read_movies
from reeltally.streaming.daily import DailyRatingTracker
from reeltally.streaming.ingest import RatingDeduplicator, RatingLoader
from reeltally.streaming.job import StreamJob
from reeltally.streaming.picks import PickNameEnricher, TopPickTracker
from reeltally.streaming.popularity import BucketTracker, LikeCounter
from reeltally.streaming.sessions import SessionTracker
from reeltally.streaming.trending import TrendingChart
from tests.samples import TEXT_TABLES, make_edge_case_tables
from tests.support import (
    RATINGS_SCHEMA,
    SQL_STATEMENTS,
    make_arrow_table,
    assert_matches_sql,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
    run_checks_concurrently,
    stop,
    write_text_files,
)

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


@dataclass(frozen=True)
class StreamingJobCase:
    """A streaming job's factory, its source table, and the reference SQL for each output."""

    make: Callable[..., StreamJob]
    source: str
    outputs: Callable[[StreamJob], dict]


STREAMING_JOB_CASES = {
    "load ratings": StreamingJobCase(
        lambda spark, job_dir, _: RatingLoader(spark, job_dir),
        "rating_lines",
        lambda job: {
            SQL_STATEMENTS["stream_ingest_ratings"]: job.counters.read(),
            SQL_STATEMENTS["ingest_ratings"]: job.ratings.read(),
            f"""SELECT file_name, line, reason FROM ({SQL_STATEMENTS["rejected_lines"]})
                WHERE source = 'rating_lines'""": job.quarantine.read(),
        },
    ),
    "dedupe ratings": StreamingJobCase(
        lambda spark, job_dir, _: RatingDeduplicator(spark, job_dir),
        "ratings",
        lambda job: {SQL_STATEMENTS["stream_dedupe_ratings"]: job.ratings.read()},
    ),
    "top picks": StreamingJobCase(
        lambda spark, job_dir, _: TopPickTracker(spark, job_dir),
        "ratings",
        lambda job: {SQL_STATEMENTS["stream_top_picks"]: job.picks.read()},
    ),
    "name picks": StreamingJobCase(
        lambda spark, job_dir, data_dir: PickNameEnricher(
            spark, job_dir, read_lines(spark, f"{data_dir}/movie_lines.parquet")
        ),
        "pick_lines",
        lambda job: {
            SQL_STATEMENTS["stream_favorite_names"]: job.named.read(),
            f"""WITH {sql.pick_rows_cte("pick_lines")}, {sql.CATALOG_ROWS}
                SELECT file_name, byte_offset, user_id, movie_id
                FROM pick_rows ANTI JOIN catalog_names USING (movie_id)""": job.unknown.read(),
        },
    ),
    "like counts": StreamingJobCase(
        lambda spark, job_dir, data_dir: LikeCounter(
            spark, job_dir, read_movies(spark, data_dir)
        ),
        "ratings",
        lambda job: {SQL_STATEMENTS["stream_like_counts"]: job.counts.read()},
    ),
    "buckets": StreamingJobCase(
        lambda spark, job_dir, _: BucketTracker(spark, job_dir),
        "named_pick_lines",
        lambda job: {SQL_STATEMENTS["stream_popularity_buckets"]: job.buckets.read()},
    ),
    "daily ratings": StreamingJobCase(
        lambda spark, job_dir, _: DailyRatingTracker(spark, job_dir),
        "ratings",
        lambda job: {
            SQL_STATEMENTS["stream_daily_movie_ratings"]: job.daily_ratings(),
            f"""WITH {sql.SCORES} FROM on_scale WHERE rated_at IS NULL OR loaded_at
                NOT BETWEEN rated_at AND rated_at + INTERVAL 168 HOUR""": job.set_aside.read(),
        },
    ),
    "trending": StreamingJobCase(
        lambda spark, job_dir, _: TrendingChart(spark, job_dir),
        "ratings",
        lambda job: {SQL_STATEMENTS["stream_trending_movies"]: job.chart.read()},
    ),
    "sessions": StreamingJobCase(
        lambda spark, job_dir, _: SessionTracker(spark, job_dir),
        "ratings",
        lambda job: {
            SQL_STATEMENTS["stream_session_picks"]: job.sessions.read().drop("rating")
        },
    ),
}


def expect_stopped_query():
    return pytest.raises(StreamingQueryException, match="Stopped")


def write_ratings_to_inbox(inbox: Path, rows) -> str:
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, RATINGS_SCHEMA),
        inbox / f"load-{len(list(inbox.iterdir()))}",
    )
    return str(inbox)


def write_source_to_inbox(inbox: Path, source: str) -> str:
    if source in TEXT_TABLES:
        return write_text_files(inbox, TEXT_TABLES[source])
    rows = make_edge_case_tables()[source]
    random.Random(6).shuffle(rows)
    for batch_rows in (rows[:300], rows[300:650], [], rows[650:]):
        write_ratings_to_inbox(inbox, batch_rows)
    return str(inbox)


@pytest.fixture(scope="module")
def resumed(request, spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def check_recovery(name):
        case = STREAMING_JOB_CASES[name]
        job_dir = str(root / name)
        inbox = write_source_to_inbox(root / f"{name} inbox", case.source)
        interrupted_job = case.make(spark, job_dir, odd_dir)
        original_commit = interrupted_job.commit

        def commit_then_stop(batch_df, version):
            original_commit(batch_df, version)
            if version == 1:
                stop()

        with patch.object(
            interrupted_job, "commit", commit_then_stop
        ), expect_stopped_query():
            interrupted_job.catch_up(inbox, files_per_batch=1)

        job = case.make(spark, job_dir, odd_dir).catch_up(inbox, files_per_batch=1)
        for statement, output_df in case.outputs(job).items():
            assert_matches_sql(output_df, statement, odd_dir)

    yield from run_checks_concurrently(request, check_recovery)


@pytest.mark.parametrize("name", STREAMING_JOB_CASES)
def test_batch_replay_is_idempotent(request, resumed, name):
    resumed[request.node.name].result()


def test_like_counts_update_when_top_pick_changes(spark, odd_dir, tmp_path):
    job_dir = str(tmp_path / "job")
    movies_path = f"{odd_dir}/movies.parquet"
    counts_table = LikeCounter(spark, job_dir, read_movies(spark, odd_dir)).counts
    steps = [
        (1, 3.0, [("Paper Moonrise (1995)", 1)]),
        (3, 4.0, [("Long Harbor (2001)", 1)]),
    ]
    for movie_id, rating, expected in [*steps, (4, 5.0, [])]:
        inbox = write_ratings_to_inbox(
            tmp_path / "inbox", [(1, movie_id, rating, NOON, NOON)]
        )
        assert (
            main(["stream", "like-counts", inbox, job_dir, "--catalog", movies_path])
            == 0
        )
        assert collect_sorted_rows(counts_table.read()) == expected


def test_recovers_from_failure_between_table_writes(spark, odd_dir, tmp_path):
    def make_job() -> LikeCounter:
        return LikeCounter(spark, str(tmp_path / "job"), read_movies(spark, odd_dir))

    inbox = write_ratings_to_inbox(
        tmp_path / "inbox", [(1, 1, 3.0, NOON, NOON), (2, 1, 3.0, NOON, NOON)]
    )
    interrupted_job = make_job().catch_up(inbox)
    write_ratings_to_inbox(tmp_path / "inbox", [(1, 3, 4.0, NOON, NOON)])
    with patch.object(interrupted_job.counts, "upsert", stop), expect_stopped_query():
        interrupted_job.catch_up(inbox)
    assert collect_sorted_rows(make_job().counts.read()) == [
        ("Paper Moonrise (1995)", 2)
    ]
    recovered_df = make_job().catch_up(inbox).counts.read()
    assert collect_sorted_rows(recovered_df) == [
        ("Long Harbor (2001)", 1),
        ("Paper Moonrise (1995)", 1),
    ]


def test_late_event_merges_sessions_in_running_stream(spark, tmp_path):
    half_past_noon = NOON + timedelta(minutes=30)
    one_pm = NOON + timedelta(minutes=60)
    inbox = write_ratings_to_inbox(
        tmp_path / "inbox", [(1, 5, 3.0, NOON, one_pm), (1, 6, 4.0, one_pm, one_pm)]
    )
    late_file = (
        Path(
            write_ratings_to_inbox(
                tmp_path / "late", [(1, 7, 4.0, half_past_noon, one_pm)]
            )
        )
        / "load-0"
    )
    job = SessionTracker(spark, str(tmp_path / "job"))
    query = job.start(inbox, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.sessions.read().count() == 2
        (Path(inbox) / "load-1").hardlink_to(late_file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.sessions.read()) == [(1, NOON, one_pm, 3, 6, 4.0)]


@pytest.mark.parametrize("kind", ["parquet", "text"])
def test_file_with_old_mtime_is_processed_exactly_once(spark, tmp_path, kind):
    inbox = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")

    def write_input_file(file_index: int) -> None:
        if kind == "parquet":
            write_ratings_to_inbox(inbox, [(file_index, 1, 3.0, NOON, NOON)])
        else:
            write_text_files(
                inbox, {f"load-{file_index}": [f"{file_index}\tOld Film (1950)"]}
            )

    def restart_and_collect_counts() -> list[tuple]:
        if kind == "parquet":
            daily_df = (
                DailyRatingTracker(spark, job_dir).catch_up(str(inbox)).days.read()
            )
            return collect_sorted_rows(daily_df.select("rating_count"))
        counts_df = BucketTracker(spark, job_dir).catch_up(str(inbox)).counts.read()
        return collect_sorted_rows(counts_df.select("like_count"))

    write_input_file(0)
    assert restart_and_collect_counts() == [(1,)]
    write_input_file(1)
    one_year_ago = (datetime.now(UTC) - timedelta(days=365)).timestamp()
    os.utime(inbox / "load-1", (one_year_ago, one_year_ago))
    assert restart_and_collect_counts() == [(2,)]
    assert restart_and_collect_counts() == [(2,)]


@pytest.mark.parametrize(
    ("job_class", "name"), [(TrendingChart, "votes"), (SessionTracker, "sessions")]
)
def test_batch_scans_only_state_for_nearby_dates(spark, tmp_path, job_class, name):
    days = [NOON + timedelta(days=offset) for offset in range(400)]
    job = job_class(spark, str(tmp_path / "job"))
    table = getattr(job, name)
    history_rows = [
        (user_id, 1, 5.0, day, day) for user_id in range(25) for day in days
    ]
    with settings(spark, {"parquet.page.row.count.limit": 100}):
        job.catch_up(write_ratings_to_inbox(tmp_path / "inbox", history_rows))
    late_rows = [(1, 1, 5.0, day, day) for day in (days[20], days[380])]
    with patch.object(table, "_overlay", wraps=table._overlay) as overlay_spy:
        job.catch_up(write_ratings_to_inbox(tmp_path / "inbox", late_rows))
    overlay_spy.assert_called_once()
    pruned_df = table.read(before=1, near=overlay_spy.call_args.args[-1])
    assert 0 < count_scanned_rows(pruned_df) < len(history_rows) / 5


@pytest.mark.parametrize("name", ["like counts", "buckets", "trending", "sessions"])
def test_batch_reads_each_state_table_once(spark, odd_dir, tmp_path, name):
    case = STREAMING_JOB_CASES[name]
    inbox = tmp_path / "inbox"
    job = case.make(spark, str(tmp_path / "job"), odd_dir)
    for file_index in range(2):
        if case.source == "ratings":
            write_ratings_to_inbox(
                inbox, [(1, 1 + 2 * file_index, 4.0 + file_index, NOON, NOON)]
            )
        else:
            write_text_files(inbox, {f"load-{file_index}": ["1\tOld Film (1950)"]})
    original_overlay = KeyedTable._overlay
    with patch.object(
        KeyedTable, "_overlay", autospec=True, side_effect=original_overlay
    ) as overlay_spy:
        job.catch_up(str(inbox), files_per_batch=1)
    assert set(
        Counter(call.args[0].path for call in overlay_spy.call_args_list).values()
    ) == {1}


def test_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        TopPickTracker(spark, str(tmp_path / "job")).catch_up(str(tmp_path / "missing"))
