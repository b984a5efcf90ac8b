"""End-to-end CLI tests for jobs that read and write directories of text files."""

import os
import shutil
import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import pytest

from reeltally.cli import main
from reeltally.jobs import chain, favorites, popularity
from reeltally.sources.lines import read_lines
from reeltally.sources.sinks import write_tsv
from tests.samples import CATALOG_FILE, RATING_FILE, TEXT_TABLES
from tests.support import (
    QUERIES,
    SQL_STATEMENTS,
    assert_matches_sql,
    make_dataframe,
    collect_sorted_rows,
    settings,
    write_text_files,
    read_output_lines,
)

pytestmark = pytest.mark.usefixtures("spark")

PICKS = ["1\t20", "10\t10", "2\t20", "4\t40", "5\t50", "6\t99", "7\t60"]
NAMED_PICKS = [
    "10\tPaper Moonrise (1995),Comedy|Drama",
    '1\t"Long Harbor, The (2001)",Drama',
    '2\t"Long Harbor, The (2001)",Drama',
    "4\tBlank Reel (2015),(no genres listed)",
    "5\tUntitled Project,Documentary",
    "7\tPaper Moonrise (1995),Horror",
]
TITLE_COUNTS = [
    '"Long Harbor, The (2001)\t2',
    "Blank Reel (2015),(no genres listed)\t1",
    "Paper Moonrise (1995)\t2",
]
BUCKETS = [
    "1\tBlank Reel (2015),(no genres listed)",
    '2\t"Long Harbor, The (2001) Paper Moonrise (1995)',
]
PICK_COUNTERS = [
    "ratings\theader_skipped\t1",
    "ratings\tinvalid_lines\t3",
    "ratings\tinvalid_ratings\t1",
    "ratings\tvalid_lines\t12",
    "top_pick\toutput_records\t7",
    "top_pick\tno_max_found\t1",
]
NAME_COUNTERS = [
    "catalog\theader_skipped\t1",
    "catalog\tinvalid_lines\t1",
    "catalog\tvalid_lines\t6",
    "picks\tinvalid_lines\t0",
    "picks\tvalid_lines\t7",
    "join\toutput_records\t6",
    "join\tno_join\t2",
]
EXPECTED_CHAIN_OUTPUT = dict(
    zip(chain.STAGE_FOLDERS, [PICKS, NAMED_PICKS, TITLE_COUNTS, BUCKETS])
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def run_cli(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def ratings(tmp_path):
    return write_text_files(tmp_path / "ratings", {"ratings.csv": RATING_FILE})


@pytest.fixture
def catalog(tmp_path):
    return write_text_files(tmp_path / "catalog", {"movies.csv": CATALOG_FILE})


@pytest.fixture
def stale(tmp_path):
    return write_text_files(tmp_path / "out [1]", {"part-99999": ["left over"]})


def test_strict_job_requires_only_three_fields(tmp_path):
    files = {"a.csv": RATING_FILE[:-2], "b.csv": ["lost,10,5", "short"]}
    assert (
        run_cli(
            "pick-strict", write_text_files(tmp_path / "in", files), tmp_path / "out"
        )
        == 0
    )
    assert read_output_lines(tmp_path / "out") == [*PICKS, "8\t10", "9\t10"]


def test_strict_job_fails_on_invalid_rating_without_writing_output(ratings, tmp_path):
    command = [
        sys.executable,
        "-m",
        "reeltally",
        "pick-strict",
        ratings,
        str(tmp_path / "out"),
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 1
    assert "rating is not a number in ratings.csv: 11,10,abc,112" in result.stderr
    assert not (tmp_path / "out").exists()


def test_strict_job_fails_if_output_exists(ratings, stale, capsys):
    assert run_cli("pick-strict", ratings, stale) == 1
    assert "already exists" in capsys.readouterr().err
    assert read_output_lines(stale) == ["left over"]


def test_permissive_job_overwrites_output_and_reports_counters(ratings, stale, capsys):
    assert run_cli("pick", ratings, stale) == 0
    assert read_output_lines(stale) == PICKS
    (backup_dir,) = Path(stale).parent.glob("_*.replaced-*")
    assert read_output_lines(backup_dir) == ["left over"]
    assert capsys.readouterr().out.splitlines() == PICK_COUNTERS


def test_name_picks_sorts_by_movie_id_without_writing_it(
    spark, catalog, stale, tmp_path, capsys
):
    picks_dir = write_text_files(tmp_path / "picks", {"picks.tsv": PICKS})
    with settings(spark, NO_COALESCE_CONF):
        assert run_cli("name-picks", picks_dir, catalog, stale) == 0
    assert read_output_lines(stale) == NAMED_PICKS
    assert capsys.readouterr().out.splitlines() == NAME_COUNTERS


def test_name_favorites_retains_intermediate_picks(
    ratings, catalog, stale, tmp_path, capsys
):
    assert run_cli("name-favorites", ratings, catalog, stale, tmp_path / "named") == 0
    assert (read_output_lines(stale), read_output_lines(tmp_path / "named")) == (
        PICKS,
        NAMED_PICKS,
    )
    assert capsys.readouterr().out.splitlines() == PICK_COUNTERS + NAME_COUNTERS


def test_popularity_job_writes_counts_and_buckets(stale, tmp_path):
    named_picks_dir = write_text_files(tmp_path / "named", {"named.tsv": NAMED_PICKS})
    assert run_cli("popularity", named_picks_dir, tmp_path / "counts", stale) == 0
    assert (read_output_lines(tmp_path / "counts"), read_output_lines(stale)) == (
        TITLE_COUNTS,
        BUCKETS,
    )


def test_popularity_job_does_not_group_if_counting_fails(stale, tmp_path):
    assert run_cli("popularity", tmp_path / "missing", tmp_path / "counts", stale) == 1
    assert read_output_lines(stale) == ["left over"]


def test_buckets_sort_numerically_and_support_pagination(spark, tmp_path):
    lines = ["z\t10", "c\t9", "a\t9", "b\t9", "b\t9", "d\t9", "y\t-1"]
    counts_dir = write_text_files(tmp_path / "counts", {"counts.tsv": lines})
    with settings(spark, NO_COALESCE_CONF):
        assert run_cli("group-titles", counts_dir, tmp_path / "whole") == 0
        assert (
            run_cli(
                "group-titles", counts_dir, tmp_path / "paged", "--titles-per-line", 2
            )
            == 0
        )
    assert read_output_lines(tmp_path / "whole") == ["-1\ty", "9\ta b b c d", "10\tz"]
    assert read_output_lines(tmp_path / "paged") == [
        "-1\ty",
        "9\ta b",
        "9\tb c",
        "9\td",
        "10\tz",
    ]


@pytest.mark.parametrize(
    "arguments",
    [[], ["pick", "a"], ["name-picks", "a", "b"], ["popularity", "a", "b", "c", "d"]],
    ids=" ".join,
)
def test_wrong_argument_count_is_usage_error(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert "usage:" in capsys.readouterr().err


@pytest.mark.parametrize(
    "output", [".", "ratings", "ratings/../ratings/", "ratings/inside"]
)
def test_rejects_output_path_overlapping_input(spark, ratings, tmp_path, output):
    for source in (ratings, f"{tmp_path}/rat*"):
        with pytest.raises(ValueError, match="overlaps"):
            favorites.pick_permissively(spark, source, f"file:{tmp_path}/{output}")
    assert os.listdir(ratings) == ["ratings.csv"]


def test_rejects_overlapping_output_paths(spark, ratings, stale):
    with pytest.raises(ValueError, match="overlaps"):
        popularity.rank_popularity(spark, ratings, stale, stale)


def test_tsv_round_trip_preserves_lines(spark, tmp_path):
    rows = [("", '"quoted"'), ("a,b", ""), ("\N{BYTE ORDER MARK}marked", " é ")]
    output_dir = str(tmp_path / "out")
    with settings(spark, NO_COALESCE_CONF):
        write_tsv(
            make_dataframe(spark, rows, "key string, value string"),
            output_dir,
            ["key", "value"],
            ["key"],
        )
    assert collect_sorted_rows(read_lines(spark, output_dir).select("line")) == [
        ("\t".join(row),) for row in rows
    ]


@pytest.mark.parametrize(
    ("command", "source", "query", "rejects"),
    [
        ("load-ratings", "rating_lines", "ingest_ratings", 17),
        ("load-catalog", "movie_lines", "ingest_catalog_clean", 8),
    ],
)
def test_loads_are_idempotent_and_row_counts_reconcile(
    spark, odd_dir, tmp_path, command, source, query, rejects
):
    input_dir = write_text_files(tmp_path / "in", TEXT_TABLES[source])
    for _ in range(2):
        assert (
            run_cli(command, input_dir, tmp_path / "table", tmp_path / "quarantine")
            == 0
        )
    loaded_df = spark.read.parquet(str(tmp_path / "table"))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_matches_sql(loaded_df, SQL_STATEMENTS[query], odd_dir)
    assert quarantine_df.columns == ["file_name", "line", "reason"]
    assert quarantine_df.count() == rejects
    header_count = 2
    assert header_count + loaded_df.count() + rejects == sum(
        map(len, TEXT_TABLES[source].values())
    )


@pytest.mark.parametrize(
    ("command", "source", "statement"),
    [
        (["check-strict"], "rating_lines", SQL_STATEMENTS["strict_file_check"]),
        (["compare-readers"], "rating_lines", SQL_STATEMENTS["reader_disagreements"]),
        (["load-catalog-names"], "movie_lines", SQL_STATEMENTS["dedupe_catalog"]),
        (
            ["list-rejected", "pick_lines"],
            "pick_lines",
            f"FROM ({SQL_STATEMENTS['rejected_lines']}) WHERE source = 'pick_lines'",
        ),
    ],
    ids=["check-strict", "compare-readers", "load-catalog-names", "list-rejected"],
)
def test_text_files_and_line_tables_produce_same_results(
    spark, odd_dir, tmp_path, command, source, statement
):
    input_dir = write_text_files(tmp_path / "in", TEXT_TABLES[source])
    assert run_cli(*command, input_dir, tmp_path / "out") == 0
    assert_matches_sql(spark.read.parquet(str(tmp_path / "out")), statement, odd_dir)


def test_query_command_writes_parquet(spark, odd_dir, tmp_path):
    assert run_cli("query", "lost_likes", odd_dir, tmp_path / "out") == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), SQL_STATEMENTS["lost_likes"], odd_dir
    )


def test_query_command_writes_artifacts_to_keep_in_dir(spark, odd_dir, tmp_path):
    keep_in_args = ["--keep-in", tmp_path / "kept"]
    assert (
        run_cli(
            "query", "approx_genre_reach", odd_dir, tmp_path / "reach", *keep_in_args
        )
        == 0
    )
    assert not spark.read.parquet(f"{tmp_path}/kept/sketches").isEmpty()
    assert (
        run_cli(
            "query", "top_pick_per_user", odd_dir, tmp_path / "picks", *keep_in_args
        )
        == 1
    )


def test_overwrite_export_backs_up_existing_output(spark, odd_dir):
    part, *_ = QUERIES["export_tsv_overwrite"](spark, odd_dir).inputFiles()
    output_dir = Path(urlparse(part).path).parent
    (backup_dir,) = output_dir.parent.glob(f"_{output_dir.name}.replaced-*")
    assert read_output_lines(backup_dir) and read_output_lines(
        backup_dir
    ) != read_output_lines(output_dir)


@pytest.fixture
def root(spark, tmp_path):
    write_text_files(tmp_path / "ratings", {"ratings.csv": RATING_FILE})
    write_text_files(tmp_path / "catalog", {"movies.csv": CATALOG_FILE})
    assert get_rewritten_stages(tmp_path) == list(chain.STAGE_FOLDERS)
    return tmp_path


def get_rewritten_stages(
    root: Path, *options, ratings="ratings", status=0
) -> list[str]:
    existing_parts = set(root.glob("out/*/part-*"))
    assert (
        run_cli("chain", root / ratings, root / "catalog", root / "out", *options)
        == status
    )
    rewritten = {
        part.parent.name for part in set(root.glob("out/*/part-*")) - existing_parts
    }
    return [name for name in chain.STAGE_FOLDERS if name in rewritten]


def read_stage_outputs(root: Path) -> dict[str, list[str]]:
    return {
        name: read_output_lines(root / "out" / name) for name in chain.STAGE_FOLDERS
    }


def test_chain_writes_all_stages_and_skips_them_on_rerun(root):
    assert get_rewritten_stages(root) == []
    assert read_stage_outputs(root) == EXPECTED_CHAIN_OUTPUT


def test_chain_reruns_incomplete_stage_and_downstream_stages(root):
    (root / "out/title_counts/_SUCCESS").unlink()
    write_text_files(
        root / "out/title_counts", {"part-99999": ["Half Written (2000)\t1"]}
    )
    assert get_rewritten_stages(root) == ["title_counts", "buckets"]
    assert read_stage_outputs(root) == EXPECTED_CHAIN_OUTPUT


def test_new_catalog_file_reruns_all_stages_except_picks(root):
    write_text_files(root / "catalog", {"more.csv": ["99,Found Again (2020),Drama"]})
    assert get_rewritten_stages(root) == ["named_picks", "title_counts", "buckets"]
    assert read_stage_outputs(root)["buckets"][0] == f"{BUCKETS[0]} Found Again (2020)"


def test_changed_ratings_rerun_all_stages_regardless_of_mtime(root):
    for dir_name in ("other", "ratings"):
        write_text_files(root / dir_name, {"old.csv": ["77,20,5.0,1"]})
        for path in (root / dir_name / "old.csv", root / dir_name):
            os.utime(path, (1, 1))
    assert get_rewritten_stages(root) == list(chain.STAGE_FOLDERS)
    assert get_rewritten_stages(root, ratings="other") == list(chain.STAGE_FOLDERS)
    assert read_stage_outputs(root)["picks"] == ["77\t20"]


def test_changed_option_reruns_stage_and_missing_input_fails(root):
    assert get_rewritten_stages(root, ratings="mistyped", status=1) == []
    assert get_rewritten_stages(root, "--titles-per-line", 1) == ["buckets"]
    assert len(read_stage_outputs(root)["buckets"]) == len(TITLE_COUNTS)


def test_chain_resumes_from_own_stage_output_without_upstream_outputs(spark, root):
    shutil.copytree(root / "out/title_counts", root / "again/title_counts")
    assert run_cli("chain", root / "ratings", root / "catalog", root / "again") == 0
    assert sorted(path.name for path in (root / "again").iterdir()) == [
        "buckets",
        "title_counts",
    ]
    assert read_output_lines(root / "again/buckets") == BUCKETS


def test_external_stage_output_requires_resume_from(tmp_path):
    external_files = {"part-00000": ["Huge Hit (2000)\t5000000000"], "_SUCCESS": []}
    write_text_files(tmp_path / "out/title_counts", external_files)
    assert get_rewritten_stages(tmp_path, status=1) == []
    assert get_rewritten_stages(tmp_path, "--resume-from", "picks", status=1) == []
    assert get_rewritten_stages(tmp_path, "--resume-from", "title_counts") == [
        "buckets"
    ]
    assert read_stage_outputs(tmp_path)["buckets"] == ["5000000000\tHuge Hit (2000)"]


def test_stage_failure_skips_downstream_stages(tmp_path):
    write_text_files(tmp_path / "ratings", {"ratings.csv": RATING_FILE})
    # Force a read failure with a synthetic file: plain text with a .gz extension.
    write_text_files(tmp_path / "catalog", {"movies.csv.gz": CATALOG_FILE})
    assert get_rewritten_stages(tmp_path, status=1) == ["picks"]
