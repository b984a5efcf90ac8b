"""Stored like counts, updated incrementally as users' ratings change."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reeltally.incremental.picks import open_pick_table
from reeltally.incremental.ratings import open_current_rating_table, current_ratings
from reeltally.operators.picks import top_picks
from reeltally.scratch import materialize, scratch_scope
from reeltally.sources.stored import KeyedTable


class LikeCountStore:
    """Three tables in one directory: current ``ratings``, the derived ``picks``, and ``counts``.

    Picks are based on current ratings rather than the full history, so lowering a rating can move
    a pick to the user's next best movie or remove it.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.ratings = open_current_rating_table(
            spark, posixpath.join(base_path, "ratings")
        )
        self.picks = open_pick_table(spark, posixpath.join(base_path, "picks"))
        self.counts = KeyedTable(
            spark,
            posixpath.join(base_path, "like_counts"),
            "movie_id bigint, like_count bigint",
            ["movie_id"],
        )

    def apply(self, new_ratings: DataFrame) -> None:
        """Upsert ratings, updating only the affected users' picks and the affected like counts.

        The counts are committed last and determine the version, so an interrupted run is redone.
        """
        version = self.counts.next_version()
        with scratch_scope(new_ratings.sparkSession):
            existing = self.ratings.revise(
                version, current_ratings(new_ratings), current_ratings
            )
            updated = self.ratings.written_at(version)
            current = existing.join(updated, self.ratings.keys, "anti").unionByName(
                updated
            )
            old_picks = materialize(
                self.picks.rows_like(updated, ["user_id"], before=version)
            )
            self.picks.replace(version, old_picks, top_picks(current))
            apply_like_deltas(
                self.counts,
                version,
                compute_like_deltas(old_picks, self.picks.written_at(version)),
            )

    def changes_since(self, version: int) -> DataFrame:
        """Return each movie's likes before ``version`` and now, and the likes gained and lost."""
        pick_changes = (
            self.picks.read(before=version)
            .select("user_id", col("movie_id").alias("lost"))
            .join(
                self.picks.read().withColumnRenamed("movie_id", "gained"),
                "user_id",
                "full",
            )
            .where(~col("gained").eqNullSafe(col("lost")))
            .unpivot([], ["gained", "lost"], "figure", "movie_id")
            .where(col("movie_id").isNotNull())
            .withColumn("like_count", lit(1))
        )
        return (
            pick_changes.unionByName(
                self.counts.read(version).withColumn("figure", lit("likes_before"))
            )
            .unionByName(self.counts.read().withColumn("figure", lit("likes_after")))
            .groupBy("movie_id")
            .pivot("figure", ["likes_before", "likes_after", "gained", "lost"])
            .sum("like_count")
            .fillna(0)
        )


def compute_like_deltas(old_picks: DataFrame, new_picks: DataFrame) -> DataFrame:
    """Return the net change in each movie's ``like_count`` when new picks replace the old ones."""
    return (
        old_picks.select("movie_id", lit(-1).alias("shift"))
        .union(new_picks.select("movie_id", lit(1)))
        .groupBy("movie_id")
        .agg(F.sum("shift").alias("like_count"))
        .where(col("like_count") != 0)
    )


def apply_like_deltas(counts: KeyedTable, version: int, deltas: DataFrame) -> None:
    """Add signed deltas to a table's ``like_count`` and delete the rows that reach zero."""
    counts.merge(
        version, sum_likes(deltas), sum_likes, remove_if=col("like_count") == 0
    )


def sum_likes(counts: DataFrame) -> DataFrame:
    """Sum ``like_count``, grouping by all other columns."""
    keys = counts.drop("like_count").columns
    return counts.groupBy(*keys).agg(F.sum("like_count").alias("like_count"))
