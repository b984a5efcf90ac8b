"""Common table expressions (CTEs) shared by the DuckDB reference queries."""


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing characters up to U+0020."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def split_fields_sql(expr: str, separator: str) -> str:
    """Return SQL that splits a string into fields, dropping trailing empty fields."""
    return f"string_split(rtrim({expr}, {separator}), {separator})"


def number(expr: str) -> str:
    """Return SQL that parses a numeric field, yielding null if it is invalid.

    Hexadecimal floats are parsed manually because DuckDB does not support them.
    """
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    hex_pattern = r"[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP]([+-]?[0-9]+)[fFdD]?"
    digits, exponent = (
        f"regexp_extract({expr}, '{hex_pattern}', {group})" for group in (1, 2)
    )
    return f"""CASE
        WHEN regexp_full_match({expr}, '[+-]?(NaN|Infinity)') THEN CAST({expr} AS DOUBLE)
        WHEN regexp_full_match({expr}, '{decimal_pattern}') THEN CAST(rtrim({expr}, 'fFdD') AS DOUBLE)
        WHEN regexp_full_match({expr}, '{hex_pattern}')
        THEN if({expr} LIKE '-%', -1, 1) * CAST('0x' || replace({digits}, '.', '') AS BIGINT)
             * pow(2, CAST({exponent} AS INT) - 4 * length(split_part({digits}, '.', 2)))
    END"""


def best_per_user_sql(table: str, within: str = "") -> str:
    """Return SQL that selects each user's highest-rated row above the rating floor."""
    return f"""
    SELECT * FROM {table} WHERE rating > 4.9e-324 AND NOT isnan(rating)
    QUALIFY row_number() OVER (PARTITION BY user_id{within} ORDER BY rating DESC, movie_id) = 1"""


def buckets(counts_table: str) -> str:
    """Return SQL that groups titles by like count."""
    return f"""
    SELECT like_count, string_agg(title, ' ' ORDER BY title) AS titles
    FROM {counts_table} GROUP BY like_count"""


def strict_lines_cte(lines_table: str) -> str:
    """Return the ``strict_lines`` CTE, which parses rating lines in strict mode."""
    return f"""strict_lines AS (
    SELECT *, {trim_sql("f[1]")} AS user_id, {trim_sql("f[2]")} AS movie_id,
           {trim_sql("f[3]")} AS spelling, {number("spelling")} AS rating
    FROM (SELECT *, {split_fields_sql("line", "','")} AS f FROM {lines_table})
)"""


def pick_rows_cte(lines_table: str) -> str:
    """Return the ``pick_rows`` CTE, which parses the valid pick lines."""
    return f"""pick_rows AS (
    SELECT *, {trim_sql("f[1]")} AS user_id, {trim_sql("f[2]")} AS movie_id
    FROM (SELECT *, {split_fields_sql("line", "chr(9)")} AS f FROM {lines_table}) WHERE len(f) >= 2
)"""


def named_pick_rows_cte(lines_table: str) -> str:
    """Return the ``named_pick_rows``, ``titled_picks`` and ``title_counts`` CTEs."""
    return rf"""named_pick_rows AS (
    SELECT {trim_sql("f[1]")} AS user_id, {trim_sql("f[2]")} AS movie_name
    FROM (SELECT string_split({trim_sql("line")}, chr(9)) AS f FROM {lines_table}) WHERE len(f) = 2
), titled_picks AS (
    SELECT user_id, regexp_replace(movie_name, '[^)]*$', '') AS title
    FROM named_pick_rows WHERE contains(movie_name, ')')
), title_counts AS (
    SELECT title, count(*) AS like_count FROM titled_picks GROUP BY title
)"""


RATING_ROWS = f"""permissive_lines AS (
    SELECT *, {trim_sql("f[1]")} AS user_id, {trim_sql("f[2]")} AS movie_id,
           {trim_sql("f[3]")} AS spelling, {number("spelling")} AS rating,
           CASE WHEN byte_offset = 0 AND regexp_matches(line, '[uU][sS][eE][rR][iI][dD]')
                THEN 'header'
                WHEN len(f) < 4 THEN 'field_count'
                WHEN rating IS NULL THEN 'bad_number'
                ELSE 'valid' END AS status
    FROM (SELECT *, {split_fields_sql(trim_sql("line"), "','")} AS f FROM rating_lines)
), rating_rows AS (
    SELECT * FROM permissive_lines WHERE status = 'valid'
), written_picks AS (
    SELECT user_id || chr(9) || movie_id AS line FROM ({best_per_user_sql("rating_rows")})
)"""

CATALOG_ROWS = f"""catalog_body AS (
    SELECT * FROM movie_lines
    WHERE NOT (byte_offset = 0 AND regexp_matches(line, '[mM][oO][vV][iI][eE][iI][dD]'))
), catalog_rows AS (
    SELECT file_name, byte_offset, {trim_sql("split_part(line, ',', 1)")} AS movie_id,
           {trim_sql("regexp_replace(line, '^[^,]*,', '')")} AS movie_name
    FROM catalog_body WHERE contains(line, ',')
), catalog_names AS (
    SELECT movie_id, max(movie_name) AS movie_name FROM catalog_rows GROUP BY movie_id
)"""

COUNT_ROWS = f"""count_lines AS (
    SELECT *, {trim_sql("f[1]")} AS title, {trim_sql("f[2]")} AS spelling,
           if(regexp_full_match(spelling, '[+-]?[0-9]+'), TRY_CAST(spelling AS INT), NULL)::BIGINT
           AS like_count
    FROM (SELECT *, string_split({trim_sql("line")}, chr(9)) AS f FROM title_count_lines)
), count_rows AS (
    SELECT title, like_count FROM count_lines WHERE len(f) = 2 AND like_count IS NOT NULL
)"""

PICKS = f"""eligible AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating > 4.9e-324 AND NOT isnan(rating)
), picks AS ({best_per_user_sql("eligible")}
), likes AS (
    SELECT movie_id, count(*) AS like_count FROM picks GROUP BY movie_id
)"""

TOP_SETS = f"""{PICKS}, top_sets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS tie_size
    FROM (SELECT DISTINCT user_id, e.movie_id, rating
          FROM eligible e JOIN picks USING (user_id, rating))
)"""

SCORES = """on_scale AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
), scores AS (
    SELECT user_id, movie_id, max(rating) AS score FROM on_scale GROUP BY ALL
)"""

MOVIES = """names AS (
    SELECT movie_id, max(title) AS title FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id
), cut_titles AS (
    SELECT movie_id, regexp_replace(title, '[^)]*$', '') AS title
    FROM names WHERE contains(title, ')')
), genres AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre NOT IN ('', '(no genres listed)')
)"""

TITLE_LIKES = f"""{PICKS}, {MOVIES}, title_likes AS (
    SELECT title, count(*) AS like_count FROM picks JOIN cut_titles USING (movie_id) GROUP BY title
)"""
