"""Queries that initialize a persisted table, apply incremental loads, and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reeltally.incremental.catalog import open_catalog_table, upsert_catalog_files
from reeltally.incremental.likes import LikeCountStore
from reeltally.incremental.picks import compare_picks, merge_picks, open_pick_table
from reeltally.incremental.ratings import open_current_rating_table, upsert_ratings
from reeltally.plans import definitions as sql
from reeltally.scratch import scratch_path
from reeltally.sources.lines import read_lines
from reeltally.sources.tables import read_rating_updates, read_ratings, table_path

_ALL_LOADS = """all_loads AS (
    FROM (SELECT *, false AS is_update FROM ratings UNION ALL SELECT *, true FROM rating_updates)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)
)"""

_CURRENT_ROW = """row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, loaded_at DESC, rating DESC
) = 1"""


def merge_top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rating updates into the pick table and label each pick as new, moved or same.

    The merge processes only the new loads; historical ratings are not rescanned.
    """
    table = open_pick_table(spark, scratch_path(spark, "picks"))
    merge_picks(table, read_ratings(spark, data_dir))
    initial_picks = table.read()
    merge_picks(table, read_rating_updates(spark, data_dir))
    return compare_picks(initial_picks, table.read())


MERGE_TOP_PICKS_SQL = f"""
WITH {_ALL_LOADS}
SELECT user_id, merged.movie_id, merged.rating,
       CASE WHEN start.movie_id IS NULL THEN 'new'
            WHEN start.movie_id = merged.movie_id THEN 'same'
            ELSE 'moved' END AS status
FROM ({sql.best_per_user_sql("all_loads")}) merged
LEFT JOIN ({sql.best_per_user_sql("(FROM all_loads WHERE NOT is_update)")}) start USING (user_id)
"""


def upsert_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rating updates and return the latest rating per user and movie.

    Event time takes precedence over load time, so a late-arriving row cannot overwrite a newer one.
    """
    table = open_current_rating_table(spark, scratch_path(spark, "ratings"))
    upsert_ratings(table, read_ratings(spark, data_dir))
    upsert_ratings(table, read_rating_updates(spark, data_dir))
    return table.read()


UPSERT_LATEST_RATINGS_SQL = f"""
WITH {_ALL_LOADS} SELECT * EXCLUDE (is_update) FROM all_loads QUALIFY {_CURRENT_ROW}
"""


def refresh_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rating updates to the stored like counts and return the change per movie.

    Only current ratings count, so lowering the rating of a pick can retract its like. Only users
    present in the updates are recomputed.
    """
    store = LikeCountStore(spark, scratch_path(spark, "likes"))
    store.apply(read_ratings(spark, data_dir))
    store.apply(read_rating_updates(spark, data_dir))
    return store.changes_since(version=1)


REFRESH_LIKE_COUNTS_SQL = f"""
WITH {_ALL_LOADS}, old_rows AS (
    FROM all_loads WHERE NOT is_update QUALIFY {_CURRENT_ROW}
), new_rows AS (
    FROM all_loads QUALIFY {_CURRENT_ROW}
)
SELECT movie_id, count(o.rating) AS likes_before, count(n.rating) AS likes_after,
       count(*) FILTER (o.rating IS NULL) AS gained, count(*) FILTER (n.rating IS NULL) AS lost
FROM ({sql.best_per_user_sql("old_rows")}) o
FULL JOIN ({sql.best_per_user_sql("new_rows")}) n USING (user_id, movie_id)
GROUP BY movie_id
"""


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first catalog file, upsert the remaining files, and return the resulting table.

    Each id takes its name from the last file that contains it, rather than the greatest name, so
    corrections overwrite earlier values.
    """
    lines = read_lines(spark, table_path(data_dir, "movie_lines"), offsets=True)
    (first_file,) = lines.agg(F.min("file_name")).first()
    table = open_catalog_table(spark, scratch_path(spark, "catalog"))
    upsert_catalog_files(table, lines.where(col("file_name") == first_file))
    upsert_catalog_files(table, lines.where(col("file_name") != first_file))
    return table.read()


UPSERT_CATALOG_SQL = f"""
WITH {sql.CATALOG_ROWS}
SELECT movie_id, last(movie_name ORDER BY file_name, byte_offset) AS movie_name,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM catalog_rows GROUP BY movie_id
"""
