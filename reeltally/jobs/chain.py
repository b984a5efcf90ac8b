"""End-to-end pipeline from raw ratings to buckets that persists the output of every stage."""

import json
import logging
import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from reeltally.filesystem import (
    create_file,
    escape,
    compute_fingerprint,
    get_completion_time,
    read_file,
)
from reeltally.jobs.favorites import name_picks, pick_permissively
from reeltally.jobs.popularity import count_title_likes, group_titles, read_buckets
from reeltally.jobs.result import Counters, JobResult
from reeltally.sources.sinks import validate_output_paths

logger = logging.getLogger(__name__)

STAGE_FOLDERS = ("picks", "named_picks", "title_counts", "buckets")

# Written to each completed stage's directory. The first line is the stage's lineage; the second
# is the fingerprint of the upstream directory it read, if any.
LINEAGE_FILE = "_ORIGIN"


@dataclass(frozen=True)
class _Stage:
    """A job whose inputs are the ``previous`` stage's output, if any, then its ``sources``."""

    job: Callable[..., JobResult]
    previous: list[str]
    sources: list[str]
    output: str
    options: dict[str, object]


def run_chain(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    output_path: str,
    *,
    titles_per_line: int | None = None,
    resume_from: str | None = None,
) -> JobResult:
    """Write picks, named picks, title counts and buckets, resuming after the last completed stage.

    A stage is complete if its output has Spark's success marker and was built from the same input
    files (by path, size and modification time) with the same options. ``resume_from`` instead names
    a stage whose output is reused without a lineage check, so its upstream inputs need not exist.
    The returned counters cover only the stages that ran.
    """
    stage_paths = [posixpath.join(output_path, name) for name in STAGE_FOLDERS]
    validate_output_paths(spark, [ratings_path, catalog_path], stage_paths)
    picks_path, named_picks_path, title_counts_path, buckets_path = stage_paths
    # Read the pipeline's own counts as bigint, or the most-liked title could overflow 32 bits
    # and be dropped.
    group_options = {"count_type": "bigint", "titles_per_line": titles_per_line}
    stages = [
        _Stage(pick_permissively, [], [ratings_path], picks_path, {}),
        _Stage(name_picks, [escape(picks_path)], [catalog_path], named_picks_path, {}),
        _Stage(
            count_title_likes, [escape(named_picks_path)], [], title_counts_path, {}
        ),
        _Stage(
            group_titles, [escape(title_counts_path)], [], buckets_path, group_options
        ),
    ]
    if resume_from is not None:
        resume_index = STAGE_FOLDERS.index(resume_from)
        if get_completion_time(spark, stage_paths[resume_index]) is None:
            raise FileNotFoundError(
                f"there is no finished folder at {stage_paths[resume_index]}"
            )
        stages = stages[resume_index + 1 :]

    plan = list(zip(stages, _compute_lineage(spark, stages), strict=True))
    counters: Counters = {}
    for stage, lineage in plan[_count_completed_stages(spark, plan) :]:
        logger.info("writing %s", stage.output)
        paths = [*stage.previous, *stage.sources, stage.output]
        counters |= stage.job(spark, *paths, **stage.options).counters
        record = "\n".join(
            [lineage, *(compute_fingerprint(spark, path) for path in stage.previous)]
        )
        create_file(spark, posixpath.join(stage.output, LINEAGE_FILE), record.encode())
    return JobResult(read_buckets(spark, buckets_path), counters)


def _compute_lineage(spark: SparkSession, stages: list[_Stage]) -> Iterator[str]:
    """Yield each stage's lineage as JSON: all input fingerprints and options it depends on."""
    lineage = []
    for stage in stages:
        for path in stage.sources:
            if (fingerprint := compute_fingerprint(spark, path)) is None:
                raise FileNotFoundError(f"there is no input at {path}")
            lineage.append(fingerprint)
        lineage.append(stage.options)
        yield json.dumps(lineage)


def _count_completed_stages(spark: SparkSession, plan: list[tuple[_Stage, str]]) -> int:
    """Return the number of leading stages that can be skipped.

    An upstream output may be missing, but one that has changed invalidates all downstream stages.
    """
    num_completed = 0
    for stage_number, (stage, lineage) in enumerate(plan, start=1):
        record = read_file(spark, posixpath.join(stage.output, LINEAGE_FILE)) or b""
        stored_lineage, *stored_fingerprints = record.decode().split("\n")
        if (
            stored_lineage == lineage
            and get_completion_time(spark, stage.output) is not None
        ):
            if any(
                compute_fingerprint(spark, path) not in (None, *stored_fingerprints)
                for path in stage.previous
            ):
                break
            num_completed = stage_number
    return num_completed
