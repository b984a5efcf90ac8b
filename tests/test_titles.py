"""Test the grouping of title spelling variants. All titles are fictional."""

from reeltally.analytics.likes import title_variants
from reeltally.sources.tables import MOVIE_SCHEMA
from tests.support import assert_same_rows, make_dataframe

NFC_TITLE = "Caf\N{LATIN SMALL LETTER E WITH ACUTE} Lantern (1999)"
NFD_TITLE = "Cafe\N{COMBINING ACUTE ACCENT} Lantern (1999)"
EXTRA_WHITESPACE_TITLE = " " + NFC_TITLE.replace(" ", "\N{NO-BREAK SPACE}\t")


def test_groups_title_variants_but_distinguishes_accents_and_years(spark):
    titles = [
        NFC_TITLE,
        f"{NFC_TITLE} cut",
        NFD_TITLE,
        NFC_TITLE.upper(),
        EXTRA_WHITESPACE_TITLE,
    ]
    other_titles = [
        "Cafe Lantern (1999)",
        NFC_TITLE.replace("1999", "2000"),
        "no year",
        "NO YEAR",
        None,
    ]
    catalog = [
        (movie_id, title, None) for movie_id, title in enumerate(titles + other_titles)
    ]
    picked_movie_ids = [0, 1, 2, 3, 5, 7, 9, None]
    ratings = [
        (user_id, movie_id, 5.0) for user_id, movie_id in enumerate(picked_movie_ids)
    ]
    variants_df = title_variants(
        make_dataframe(
            spark, ratings * 2, "user_id bigint, movie_id bigint, rating double"
        ),
        make_dataframe(
            spark, [*catalog, (None, NFC_TITLE.lower(), None)], MOVIE_SCHEMA
        ),
    )
    expected_likes = {
        NFC_TITLE: 2,
        NFD_TITLE: 1,
        NFC_TITLE.upper(): 1,
        EXTRA_WHITESPACE_TITLE: 0,
    }
    assert_same_rows(
        variants_df,
        [(title, count, NFC_TITLE, 4) for title, count in expected_likes.items()],
    )
