"""Queries that run the file-based jobs and their audits on the raw text tables."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import audit, chain, counters, favorites, ingest, popularity
from reeltally.plans import definitions as sql
from reeltally.scratch import scratch_path
from reeltally.sources.lines import read_lines
from reeltally.sources.tables import table_path

TITLES_PER_PAGE = 100


def favorite_ids_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's highest-rated movie id from the export files, failing on invalid ratings.

    Intended for clean exports, where an invalid rating indicates a corrupt file. The first line of
    every file is dropped, and only three fields are required.
    """
    ratings_path = table_path(data_dir, "rating_export_lines")
    return favorites.pick_strictly(
        spark, ratings_path, scratch_path(spark, "picks")
    ).rows


FAVORITE_IDS_STRICT_SQL = f"""
WITH {sql.strict_lines_cte("rating_export_lines")}
SELECT user_id, movie_id FROM ({sql.best_per_user_sql("(FROM strict_lines WHERE byte_offset <> 0)")})
"""


def favorite_ids_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's highest-rated movie id from the rating files, skipping malformed lines.

    Intended for files known to contain bad records. A valid line has four fields and a numeric
    rating; the job reports how many lines and users it skipped.
    """
    ratings_path = table_path(data_dir, "rating_lines")
    return favorites.pick_permissively(
        spark, ratings_path, scratch_path(spark, "picks")
    ).rows


FAVORITE_IDS_PERMISSIVE_SQL = f"""
WITH {sql.RATING_ROWS} SELECT user_id, movie_id FROM ({sql.best_per_user_sql("rating_rows")})
"""


def favorite_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the pick files to the catalog, replacing each movie id with its name.

    Picks with no catalog match are dropped and duplicate picks are preserved. An id with several
    names resolves to the greatest in byte order.
    """
    return favorites.name_picks(
        spark,
        table_path(data_dir, "pick_lines"),
        table_path(data_dir, "movie_lines"),
        scratch_path(spark, "named_picks"),
    ).rows


FAVORITE_NAMES_SQL = f"""
WITH {sql.pick_rows_cte("pick_lines")}, {sql.CATALOG_ROWS}
SELECT user_id, movie_name FROM pick_rows JOIN catalog_names USING (movie_id)
"""


def favorite_names_from_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of each user's highest-rated movie from the rating and catalog files.

    Runs the pick job, then the name job on its output. A user whose pick is not in the catalog is
    dropped, with no fallback to their next-best movie.
    """
    return favorites.name_favorites(
        spark,
        table_path(data_dir, "rating_lines"),
        table_path(data_dir, "movie_lines"),
        scratch_path(spark, "picks"),
        scratch_path(spark, "named_picks"),
    ).rows


FAVORITE_NAMES_FROM_RATINGS_SQL = f"""
WITH {sql.RATING_ROWS}, {sql.pick_rows_cte("written_picks")}, {sql.CATALOG_ROWS}
SELECT user_id, movie_name FROM pick_rows JOIN catalog_names USING (movie_id)
"""


def like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the named picks per title.

    This is the first stage of the popularity job, whose output is persisted for later runs. Users
    are not deduplicated, so every line counts.
    """
    named_picks_path = table_path(data_dir, "named_pick_lines")
    return popularity.count_title_likes(
        spark, named_picks_path, scratch_path(spark, "counts")
    ).rows


LIKE_COUNTS_SQL = (
    f"WITH {sql.named_pick_rows_cte('named_pick_lines')} FROM title_counts"
)


def titles_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the titles in the persisted count files by like count.

    Runs only the second stage of the popularity job. Counts must be 32-bit integers and are not
    summed. Titles within a group are sorted in ascending order and joined with spaces.
    """
    counts_path = table_path(data_dir, "title_count_lines")
    return popularity.group_titles(
        spark, counts_path, scratch_path(spark, "buckets")
    ).rows


TITLES_BY_COUNT_SQL = f"WITH {sql.COUNT_ROWS} {sql.buckets('count_rows')}"


def paged_titles_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles by like count, paginating buckets that are too large for a single row.

    Each bucket is split into as many rows as needed, with up to 100 titles per row.
    """
    return popularity.group_titles(
        spark,
        table_path(data_dir, "title_count_lines"),
        scratch_path(spark, "buckets"),
        titles_per_line=TITLES_PER_PAGE,
    ).rows


PAGED_TITLES_BY_COUNT_SQL = f"""
WITH {sql.COUNT_ROWS}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY like_count ORDER BY title) AS position FROM count_rows
)
SELECT like_count, string_agg(title, ' ' ORDER BY title) AS titles
FROM numbered GROUP BY like_count, (position - 1) // {TITLES_PER_PAGE}
"""


def popularity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles by like count, starting from the named picks.

    Shows which titles are equally popular. Runs both stages of the popularity job and writes the
    output of each.
    """
    return popularity.rank_popularity(
        spark,
        table_path(data_dir, "named_pick_lines"),
        scratch_path(spark, "counts"),
        scratch_path(spark, "buckets"),
    ).rows


POPULARITY_BUCKETS_SQL = f"""
WITH {sql.named_pick_rows_cte("named_pick_lines")} {sql.buckets("title_counts")}
"""


def popularity_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles by like count by running the full pipeline on the raw files.

    Each stage reads the previous stage's output, so the pipeline can resume from any persisted
    output. A pick is dropped between stages if an id or name is empty, or the name contains a tab.
    """
    return chain.run_chain(
        spark,
        table_path(data_dir, "rating_lines"),
        table_path(data_dir, "movie_lines"),
        scratch_path(spark, "chain"),
    ).rows


POPULARITY_FROM_FILES_SQL = f"""
WITH written_names AS (
    SELECT user_id || chr(9) || movie_name AS line FROM ({FAVORITE_NAMES_FROM_RATINGS_SQL})
), {sql.named_pick_rows_cte("written_names")} {sql.buckets("title_counts")}
"""


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files into a typed table.

    Lets downstream jobs skip parsing. Rejected lines are quarantined, and timestamps that are not
    in epoch seconds become null.
    """
    return ingest.load_ratings(
        spark,
        table_path(data_dir, "rating_lines"),
        scratch_path(spark, "ratings"),
        scratch_path(spark, "quarantine"),
    ).rows


INGEST_RATINGS_SQL = f"""
WITH {sql.RATING_ROWS}
SELECT file_name, user_id, movie_id, rating,
       CASE WHEN regexp_full_match(seconds, '[0-9]{{1,10}}') THEN to_timestamp(seconds::BIGINT)
       END AS rated_at
FROM (SELECT *, {sql.trim_sql("f[4]")} AS seconds FROM rating_rows)
"""


def ingest_catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog into a table with unquoted titles, release years and genre lists.

    Intended for consumers that need parsed titles rather than raw names. Lines that do not have
    exactly three CSV fields, or lack an id or title, are quarantined.
    """
    return ingest.load_clean_catalog(
        spark,
        table_path(data_dir, "movie_lines"),
        scratch_path(spark, "catalog"),
        scratch_path(spark, "quarantine"),
    ).rows


_CSV_FIELD = '("(?:[^"]|"")*"|[^,"]*)'

INGEST_CATALOG_CLEAN_SQL = rf"""
WITH {sql.CATALOG_ROWS}, records AS (
    SELECT regexp_extract({sql.trim_sql("line")}, '^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}$',
                          ['id', 'title', 'genres']) AS record,
           [record['id'], record['title'], record['genres']] AS quoted,
           [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x) FOR x IN quoted] AS unquoted,
           [{sql.trim_sql("x")} FOR x IN unquoted] AS f
    FROM catalog_body
)
SELECT f[1] AS movie_id, f[2] AS title,
       regexp_extract_all(f[2], '\(([0-9]{{4}})\)', 1)[-1]::INT AS release_year,
       list_sort(list_distinct(
           [g FOR g IN string_split(f[3], '|') IF g NOT IN ('', '(no genres listed)')]
       )) AS genres
FROM records WHERE f[1] <> '' AND f[2] <> ''
"""


def dedupe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog to one name per id, with counts of lines and distinct names.

    A ``name_count`` above 1 marks an id with conflicting names that the name job has to resolve.
    """
    catalog_path = table_path(data_dir, "movie_lines")
    return ingest.load_catalog_names(
        spark, catalog_path, scratch_path(spark, "catalog")
    ).rows


DEDUPE_CATALOG_SQL = f"""
WITH {sql.CATALOG_ROWS}
SELECT movie_id, max(movie_name) AS movie_name, count(*) AS line_count,
       count(DISTINCT movie_name) AS name_count
FROM catalog_rows GROUP BY movie_id
"""


def quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, skipped and unmatched records at each stage of the pick and name jobs.

    Use as a data quality check before a production run. All thirteen counters are returned,
    including those that are zero.
    """
    return counters.quality_counters(
        read_lines(spark, table_path(data_dir, "rating_lines")),
        read_lines(spark, table_path(data_dir, "movie_lines")),
    )


QUALITY_COUNTERS_SQL = f"""
WITH {sql.RATING_ROWS}, {sql.pick_rows_cte("written_picks")}, {sql.CATALOG_ROWS}
SELECT 'ratings' AS stage, 'header_skipped' AS counter, count(*) AS n
FROM permissive_lines WHERE status = 'header'
UNION ALL SELECT 'ratings', 'invalid_lines', count(*)
FROM permissive_lines WHERE status = 'field_count'
UNION ALL SELECT 'ratings', 'invalid_ratings', count(*)
FROM permissive_lines WHERE status = 'bad_number'
UNION ALL SELECT 'ratings', 'valid_lines', count(*) FROM rating_rows
UNION ALL SELECT 'top_pick', 'output_records', count(*) FROM written_picks
UNION ALL SELECT 'top_pick', 'no_max_found',
                 count(DISTINCT user_id) - (SELECT count(*) FROM written_picks)
FROM rating_rows
UNION ALL SELECT 'catalog', 'header_skipped', count(*) - (SELECT count(*) FROM catalog_body)
FROM movie_lines
UNION ALL SELECT 'catalog', 'invalid_lines', count(*) FROM catalog_body WHERE line NOT LIKE '%,%'
UNION ALL SELECT 'catalog', 'valid_lines', count(*) FROM catalog_rows
UNION ALL SELECT 'picks', 'invalid_lines', count(*) - (SELECT count(*) FROM pick_rows)
FROM written_picks
UNION ALL SELECT 'picks', 'valid_lines', count(*) FROM pick_rows
UNION ALL SELECT 'join', 'output_records', count(*)
FROM pick_rows JOIN catalog_names USING (movie_id)
UNION ALL SELECT 'join', 'no_join', count(DISTINCT movie_id)
FROM pick_rows FULL JOIN catalog_names USING (movie_id) WHERE user_id IS NULL OR movie_name IS NULL
"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that the jobs reject as malformed, with its location and the reason.

    Tells the data producer exactly what to fix. Header lines are excluded.
    """
    sources = {
        name: read_lines(spark, table_path(data_dir, name), offsets=True)
        for name in audit.PARSERS
    }
    return audit.rejected_lines(sources)


REJECTED_LINES_SQL = f"""
WITH {sql.RATING_ROWS}, {sql.CATALOG_ROWS}, {sql.COUNT_ROWS}
SELECT 'rating_lines' AS source, file_name, byte_offset, line, status AS reason
FROM permissive_lines WHERE status IN ('field_count', 'bad_number')
UNION ALL SELECT 'movie_lines', file_name, byte_offset, line, 'field_count'
FROM catalog_body WHERE line NOT LIKE '%,%'
UNION ALL SELECT 'pick_lines', file_name, byte_offset, line, 'field_count'
FROM pick_lines WHERE len({sql.split_fields_sql("line", "chr(9)")}) < 2
UNION ALL SELECT 'named_pick_lines', file_name, byte_offset, line,
                 if(len(f) <> 2, 'field_count', 'no_title')
FROM (SELECT *, string_split({sql.trim_sql("line")}, chr(9)) AS f FROM named_pick_lines)
WHERE len(f) <> 2 OR NOT contains(f[2], ')')
UNION ALL SELECT 'title_count_lines', file_name, byte_offset, line,
                 if(len(f) <> 2, 'field_count', 'bad_number')
FROM count_lines WHERE len(f) <> 2 OR like_count IS NULL
"""


def strict_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each rating file would fail the strict job.

    Finds all invalid files in one run, whereas the job fails on the first. ``loses_data_row`` flags
    files whose first line is a rating that the job would drop as a header.
    """
    lines = read_lines(spark, table_path(data_dir, "rating_lines"), offsets=True)
    return audit.strict_file_check(lines)


STRICT_FILE_CHECK_SQL = f"""
WITH {sql.strict_lines_cte("rating_lines")}
SELECT file_name,
       count(*) FILTER (byte_offset <> 0 AND rating IS NOT NULL) AS good_lines,
       count(*) FILTER (byte_offset <> 0 AND len(f) < 3) AS short_lines,
       count(*) FILTER (byte_offset <> 0 AND len(f) >= 3 AND rating IS NULL) AS bad_lines,
       min(byte_offset) FILTER (byte_offset <> 0 AND len(f) >= 3 AND rating IS NULL)
       AS first_bad_offset,
       bool_or(byte_offset = 0 AND rating IS NOT NULL) AS loses_data_row
FROM strict_lines GROUP BY file_name
"""


def reader_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose pick differs between strict and permissive parsing of the same files.

    Shows who is affected by switching between the two jobs, which differ in header handling and
    required field count. A missing pick is null.
    """
    return audit.reader_disagreements(
        read_lines(spark, table_path(data_dir, "rating_lines"))
    )


READER_DISAGREEMENTS_SQL = f"""
WITH {sql.RATING_ROWS}, {sql.strict_lines_cte("rating_lines")}
SELECT user_id, s.movie_id AS strict_movie_id, p.movie_id AS permissive_movie_id
FROM ({sql.best_per_user_sql("(FROM strict_lines WHERE byte_offset <> 0)")}) s
FULL JOIN ({sql.best_per_user_sql("rating_rows")}) p USING (user_id)
WHERE s.movie_id IS DISTINCT FROM p.movie_id
"""
