"""Column expressions for filtering and ranking ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnan, least, lit, struct, when

# A rating must exceed the smallest positive double to become a pick.
RATING_FLOOR = 4.9e-324

# Bounds of the star scale, and the minimum rating that counts as high.
MIN_SCORE = 0.5
MAX_SCORE = 5.0
HIGH_RATING_THRESHOLD = 4.0

# Deduplication key: rows that match on these columns are duplicates, regardless of load time.
RATING_KEY_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")


def has_ids() -> Column:
    """Return whether both ``user_id`` and ``movie_id`` are non-null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def exceeds_rating_floor(
    rating: str = "rating", floor: float | None = RATING_FLOOR
) -> Column:
    """Return whether the rating exceeds the floor. Null and NaN never pass, even with no floor."""
    above_floor = col(rating).isNotNull() if floor is None else col(rating) > floor
    return above_floor & ~isnan(rating)


def is_eligible() -> Column:
    """Return whether the row is eligible to be its user's pick."""
    return has_ids() & exceeds_rating_floor()


def is_on_scale() -> Column:
    """Return whether the row has both ids and a rating on the star scale, so it can be averaged."""
    return has_ids() & col("rating").between(MIN_SCORE, MAX_SCORE)


def is_high_rating() -> Column:
    """Return whether the row has both ids and a rating of at least ``HIGH_RATING_THRESHOLD``."""
    return has_ids() & (col("rating") >= HIGH_RATING_THRESHOLD) & ~isnan("rating")


def clip_to_scale(rating: Column) -> Column:
    """Clip a rating to the bounds of the star scale."""
    return least(greatest(rating, lit(MIN_SCORE)), lit(MAX_SCORE))


def preference_sort_key(item: str = "movie_id", rating: str = "rating") -> Column:
    """Return a sort key that orders by rating descending, then by id ascending.

    Its minimum is an argmax that supports partial aggregation and is independent of row order.
    """
    return struct((-col(rating)).alias("negated_rating"), col(item).alias("item"))


def top_rated_movie(condition: Column) -> Column:
    """Aggregate the rows matching ``condition`` to the top-rated movie id, or null if none do."""
    return F.min(when(condition, preference_sort_key()))["item"]
