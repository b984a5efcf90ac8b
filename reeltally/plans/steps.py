"""Individual steps of the file jobs exposed as queries: readers, filters, the join and writers."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.filesystem import escape
from reeltally.jobs.favorites import NAMED_PICK_COLUMNS, PICK_COLUMNS
from reeltally.jobs.popularity import COUNT_COLUMNS
from reeltally.operators import catalog, picks
from reeltally.operators.likes import count_likes
from reeltally.operators.ordering import number_rows
from reeltally.plans import definitions as sql
from reeltally.scratch import scratch_path
from reeltally.sources import formats
from reeltally.sources.lines import read_lines
from reeltally.sources.sinks import write_tsv
from reeltally.sources.tables import read_ratings, table_path


def drop_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating lines with each file's optional header removed."""
    lines = read_lines(spark, table_path(data_dir, "rating_lines"), offsets=True)
    return formats.drop_headers(lines, formats.RATINGS_HEADER_WORD).drop("is_first")


DROP_FILE_HEADERS_SQL = f"""
WITH {sql.RATING_ROWS}
SELECT file_name, byte_offset, line FROM permissive_lines WHERE status <> 'header'
"""


def ingest_ratings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rating export files, failing on any non-numeric rating."""
    return formats.parse_strict_ratings(
        read_lines(spark, table_path(data_dir, "rating_export_lines"))
    )


INGEST_RATINGS_STRICT_SQL = f"""
WITH {sql.strict_lines_cte("rating_export_lines")}
SELECT user_id, movie_id, rating FROM strict_lines WHERE byte_offset <> 0 AND len(f) >= 3
"""


def ingest_ratings_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rating files, skipping malformed lines."""
    parsed = formats.parse_ratings(
        read_lines(spark, table_path(data_dir, "rating_lines"))
    )
    return formats.select_valid_rows(parsed, "user_id", "movie_id", "rating")


INGEST_RATINGS_PERMISSIVE_SQL = f"""
WITH {sql.RATING_ROWS} SELECT user_id, movie_id, rating FROM rating_rows
"""


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the movie id and raw name from each valid catalog line."""
    parsed = formats.parse_catalog(
        read_lines(spark, table_path(data_dir, "movie_lines"))
    )
    return formats.select_valid_rows(parsed, "movie_id", "movie_name")


INGEST_CATALOG_SQL = (
    f"WITH {sql.CATALOG_ROWS} SELECT movie_id, movie_name FROM catalog_rows"
)


def ingest_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the user id and movie id from each valid pick line."""
    parsed = formats.parse_picks(read_lines(spark, table_path(data_dir, "pick_lines")))
    return formats.select_valid_rows(parsed, *PICK_COLUMNS)


INGEST_PICKS_SQL = (
    f"WITH {sql.pick_rows_cte('pick_lines')} SELECT user_id, movie_id FROM pick_rows"
)


def ingest_named_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the user id and movie name from each valid named pick line."""
    parsed = formats.parse_named_picks(
        read_lines(spark, table_path(data_dir, "named_pick_lines"))
    )
    return formats.select_valid_rows(parsed, *NAMED_PICK_COLUMNS)


INGEST_NAMED_PICKS_SQL = (
    f"WITH {sql.named_pick_rows_cte('named_pick_lines')} FROM named_pick_rows"
)


def ingest_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the title and like count from each valid count line."""
    lines = read_lines(spark, table_path(data_dir, "title_count_lines"))
    return formats.select_valid_rows(formats.parse_title_counts(lines), *COUNT_COLUMNS)


INGEST_TITLE_COUNTS_SQL = f"WITH {sql.COUNT_ROWS} FROM count_rows"


def eligible_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the typed ratings to those eligible to be a top pick."""
    eligible = picks.eligible_ratings(read_ratings(spark, data_dir))
    return eligible.select("user_id", "movie_id", "rating")


ELIGIBLE_RATINGS_SQL = (
    f"WITH {sql.PICKS} SELECT user_id, movie_id, rating FROM eligible"
)


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user id and extracted title of each named pick, dropping those with no title."""
    return catalog.extract_titles(ingest_named_picks(spark, data_dir))


EXTRACT_TITLES_SQL = (
    f"WITH {sql.named_pick_rows_cte('named_pick_lines')} FROM titled_picks"
)


def join_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join picks to the catalog on movie id to add the movie name."""
    return catalog.join_names(
        ingest_picks(spark, data_dir), ingest_catalog(spark, data_dir)
    )


JOIN_NAMES_SQL = f"""
WITH {sql.pick_rows_cte("pick_lines")}, {sql.CATALOG_ROWS}
SELECT movie_id, user_id, movie_name FROM pick_rows JOIN catalog_names USING (movie_id)
"""


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union picks and catalog entries, keyed by movie id and tagged with their source.

    The payload is a user id in ``U`` rows and a movie name in ``M`` rows. No rows are joined or
    dropped, so all records for an id can be inspected together.
    """
    return catalog.tagged_union(
        ingest_picks(spark, data_dir), ingest_catalog(spark, data_dir)
    )


TAGGED_UNION_SQL = f"""
WITH {sql.pick_rows_cte("pick_lines")}, {sql.CATALOG_ROWS}
SELECT movie_id, 'U' AS source, user_id AS payload FROM pick_rows
UNION ALL SELECT movie_id, 'M', movie_name FROM catalog_rows
"""


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return picked movie ids missing from the catalog, and catalog ids with no picks.

    The name job only counts these unmatched join keys; listing them helps fill gaps in the catalog.
    """
    return catalog.unmatched_keys(
        ingest_picks(spark, data_dir), ingest_catalog(spark, data_dir)
    )


UNMATCHED_KEYS_SQL = f"""
WITH {sql.pick_rows_cte("pick_lines")}, {sql.CATALOG_ROWS}
SELECT movie_id, 'missing_name' AS reason, count(*) AS pick_count
FROM pick_rows ANTI JOIN catalog_names USING (movie_id) GROUP BY movie_id
UNION ALL SELECT movie_id, 'unpicked', 0 FROM catalog_names ANTI JOIN pick_rows USING (movie_id)
"""


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named picks with each row's ``position`` in the name job's output order."""
    return number_rows(join_names(spark, data_dir), [], ["movie_id", "user_id"])


ORDER_BY_KEY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY movie_id, user_id) AS position FROM ({JOIN_NAMES_SQL})
"""


def export_tsv_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid picks as TSV to a new directory and return the written lines."""
    output_dir = scratch_path(spark, "picks")
    write_tsv(
        ingest_picks(spark, data_dir), output_dir, PICK_COLUMNS, order=["user_id"]
    )
    return read_lines(spark, escape(output_dir)).select("line")


EXPORT_TSV_CREATE_SQL = (
    f"SELECT user_id || chr(9) || movie_id AS line FROM ({INGEST_PICKS_SQL})"
)


def export_tsv_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an existing TSV export with the validated counts and return the written lines.

    The output directory is first populated with the like counts of the named picks.
    """
    output_dir = scratch_path(spark, "title_counts")
    initial_counts = count_likes(ingest_named_picks(spark, data_dir))
    write_tsv(initial_counts, output_dir, COUNT_COLUMNS, order=["title"])
    counts = ingest_title_counts(spark, data_dir)
    write_tsv(counts, output_dir, COUNT_COLUMNS, order=["title"], replace=True)
    return read_lines(spark, escape(output_dir)).select("line")


EXPORT_TSV_OVERWRITE_SQL = f"""
SELECT title || chr(9) || like_count AS line FROM ({INGEST_TITLE_COUNTS_SQL})
"""
