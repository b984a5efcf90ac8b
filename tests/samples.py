"""Small test datasets covering edge cases. All titles, users and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from tests.support import make_line_rows

NAN = float("nan")
INFINITY = float("inf")

RATING_FILE = [
    "userId,movieId,rating,timestamp",
    "1,10,4.0,100",
    "1,20,5.0,101",
    "2,30,4.5,102",
    "2,20,4.5,103",
    "10,10,3.0,104",
    "3,10,0.0,105",
    "3,20,-1.0,106",
    "4,10,NaN,107",
    "4,40,0.5,108",
    "5,50,5.0,109",
    "6,99,5.0,110",
    " 7 , 60 , 2.5 ,111",
    "8,10,5.0",
    "9,10,5.0,",
    "11,10,abc,112",
    "oops",
]

CATALOG_FILE = [
    "movieId,title,genres",
    "10,Paper Moonrise (1995),Comedy|Drama",
    '20,"Long Harbor, The (2001)",Drama',
    "30,Quiet Engine (1988),Sci-Fi",
    "40,Blank Reel (2015),(no genres listed)",
    "50,Untitled Project,Documentary",
    "60,Paper Moonrise (1995),Horror",
    "70",
]

NUMERIC_RATING_LINES = [
    "12,10,2.0,1",
    "",
    ",,,",
    "01,30,4.5f,99999999999",
    "1,3,0x1.4p2,-5",
    ",10,4.0,1",
    "13,,4.0,1",
    "14,80,1e2, ,",
    "15,81,Infinity,1,extra",
    "16,10,4.9e-324,1",
    "17,82,1e-323,0007",
    "18\t19,20,+.5D,1",
    "\x0120\x1f,\t60,3.,x",
    "\N{NO-BREAK SPACE}21,83,-NaN,1",
    "\N{BYTE ORDER MARK}22,83,1e999,1",
    '"23","10",5,1',
    "24,10,5.0, ",
    "25,10,",
]

TEXT_TABLES = {
    "rating_lines": {
        "a.csv": RATING_FILE,
        "b.csv": NUMERIC_RATING_LINES,
        "c.csv": [
            "",
            "userId,movieId,rating,timestamp",
            "26,10,inf,1",
            "26,10,nan,1",
            "26,1,,1",
        ],
        "d.csv": [
            "x USERID,10,4.0,1",
            "27,10,0x10,1",
            "27,10,1_0,1",
            "27,10,٣,1",
            "27,10, ",
        ],
    },
    "rating_export_lines": {"a.csv": RATING_FILE[:-2], "b.csv": NUMERIC_RATING_LINES},
    "movie_lines": {
        "a.csv": CATALOG_FILE,
        "b.csv": [
            "30,Quiet Engine (1988),Sci-Fi",
            "movieId,title,genres",
            "20,A Later Name (2001),Drama",
            '20,"""Quoted"" (1999) (20001)"," Drama||Action|Drama "',
            "80,",
            ",No Id (2000),",
            "81,Tab\tInside (2002),Drama",
            "82, \N{GRINNING FACE} (1990) (2003) cut ,\N{FULLWIDTH TILDE}|\N{GRINNING FACE}",
            "83,\N{FULLWIDTH TILDE}\N{LINE SEPARATOR} (2004),",
            '84,"Broken (2005),Drama',
            '85, "Padded (2006)",Drama',
            "86,Four,Fields,Here",
            "",
        ],
        "c.csv": [
            " MOVIEID",
            "20,,",
            "30,Quiet Engine (1989),Sci-Fi",
            "30,Quiet (1987),Sci-Fi",
        ],
    },
    "pick_lines": {
        "a.tsv": [
            "1\t10",
            "1\t10",
            "2\t20\tx",
            "3\t",
            "\t30",
            "4\t ",
            "5\t99",
            "6\t99",
            "",
            "7",
        ],
        "b.tsv": [" 8 \t 80 ", "9\t\t10", "10\t010", "11\t10\t\t", "\t"],
    },
    "named_pick_lines": {
        "a.tsv": [
            "1\tA (1990),X",
            "1\tA (1990),X",
            "2\tA (1990),Y",
            "3\tE (F) (1999),X",
            "4\tD",
        ],
        "b.tsv": [
            "5\tA (1990)\tx",
            "\tA (1990)",
            "6\t",
            " 7 \t B (1991) \t",
            '8\t"C, The (1)",Z',
        ],
        "c.tsv": [
            "9\t\N{GRINNING FACE})",
            "10\t\N{FULLWIDTH TILDE})",
            "11\ta (1990)",
            "12\t)",
            "",
        ],
    },
    "title_count_lines": {
        "a.tsv": [
            "A\t3",
            "A\t3",
            "B\t+3",
            "C\t03",
            "D\t-3",
            "E\t3.0",
            "F\t2147483648",
            "G\t0",
        ],
        "b.tsv": [
            "H\t-2147483648",
            "I\tmany",
            "J",
            "K\t1\t2",
            " L \t 10 ",
            "M\t٣",
            "\t2",
            "N\t-0",
        ],
    },
}

MOVIE_ROWS = [
    (1, "Paper Moonrise (1995)", "Comedy|Drama"),
    (1, "Paper Moonrise (1995)", "Comedy|Drama"),
    (2, "Paper Moonrise (1995) remastered", "Horror||Horror"),
    (3, "Long Harbor (2001)", "Drama"),
    (3, "A Lesser Name (1970)", "Western"),
    (4, "Untitled Project", "Documentary"),
    (5, None, "Comedy"),
    (6, " Blank Reel (1950) (2015)", "(no genres listed)"),
    (7, "\N{GRINNING FACE} (20001)", None),
    (8, "\N{FULLWIDTH TILDE} (0005)", ""),
    (2**40, "Quiet Engine (1988)", "Sci-Fi|Drama"),
    (77, "Long Harbor (2001)", "Musical"),
    (None, "No Id (2000)", "Drama"),
]

RATED_MOVIES = [1, 2, 3, 4, 5, 6, 7, 8, 2**40, -9, 0, 11]


def make_edge_case_ratings(
    min_rows: int, seed: int, base_time: datetime
) -> list[tuple]:
    """Generate ratings for a small set of users and movies.

    Includes nulls, ties, duplicates, edge-case numeric values and late-arriving rows.
    """
    rng = random.Random(seed)
    user_ids = [*range(-2, 22), 2**45, None]
    typical_ratings = [0.5, 2.0, 3.3, 4.0, 4.0, 4.5, 5.0, 5.0]
    edge_case_ratings = [None, NAN, -INFINITY, 0.0, -0.0, -1.0, 4.9e-324, 0.25]
    delay_hours = [0, 1, 1, 1, 1, 168, 168.001, 900, -3]
    rows = []
    while len(rows) < min_rows:
        rated_at = base_time + timedelta(
            days=rng.choice([0, 0, 1, 6, 7, 8, 30, 31, 95]),
            minutes=rng.choice([-1, 0, 30, 61, 90]),
        )
        row = (
            rng.choice(user_ids),
            rng.choice([*RATED_MOVIES, 1, 1, 1, 1, None]),
            rng.choice(typical_ratings if rng.random() < 0.9 else edge_case_ratings),
            rated_at if rng.random() < 0.95 else None,
        )
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            rows.append((*row, rated_at + timedelta(hours=rng.choice(delay_hours))))
    return rows


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for all nine tables, keyed by table name."""
    start_time = datetime(2024, 9, 1, tzinfo=UTC)
    update_time = datetime(2025, 1, 8, tzinfo=UTC)
    extra_ratings = [
        (100, 1, 0.0, start_time, start_time),
        (101, None, 5.0, start_time, start_time),
        (102, 2, INFINITY, start_time, start_time),
        (102, 1, 100.0, update_time, update_time),
        (103, 4, 1e-323, None, start_time),
        (104, 5, 3.0, start_time, start_time),
        (105, 6, 3.0, start_time, start_time),
        (106, 7, 3.0, start_time, start_time),
        (109, 12, 5.0, start_time, start_time),
        (109, 3, 2.0, start_time, start_time),
        (107, 8, 3.0, datetime(1969, 12, 31, 23, 59, 59, 500, UTC), start_time),
    ]
    updates = [
        (100, 1, 1.0, None, update_time),
        (104, 5, 0.0, update_time, update_time),
        (108, 3, 4.0, update_time, update_time),
        (109, 12, 1.0, update_time, update_time),
    ]
    return {
        "ratings": make_edge_case_ratings(700, 1, start_time) + extra_ratings,
        "rating_updates": make_edge_case_ratings(
            150, 2, start_time + timedelta(days=30)
        )
        + updates,
        "movies": MOVIE_ROWS,
        **{name: make_line_rows(files) for name, files in TEXT_TABLES.items()},
    }


def make_fuzzed_tables() -> dict[str, list[tuple]]:
    """Generate raw line tables with random fields.

    Omits the rating export table because a malformed rating would fail the export.
    """
    rng = random.Random(8)
    fragments = [
        *'11250.-e "|)é\t\x01',
        "",
        "",
        '""',
        "(1999)",
        "NaN",
        "userId",
        "MOVIEID",
    ]

    def make_line(separator: str, num_columns: int) -> str:
        num_fields = rng.choice(
            [num_columns, num_columns, rng.randint(0, num_columns + 2)]
        )
        fields = (
            "".join(rng.choices(fragments, k=rng.choice([1, 1, 2, 4])))
            for _ in range(num_fields)
        )
        return separator.join(fields)

    layouts = {
        "rating_lines": (",", 4),
        "movie_lines": (",", 3),
        "pick_lines": ("\t", 2),
        "named_pick_lines": ("\t", 2),
        "title_count_lines": ("\t", 2),
    }
    return {
        name: make_line_rows(
            {
                f"{file_index}.txt": [make_line(*layout) for _ in range(40)]
                for file_index in range(100)
            }
        )
        for name, layout in layouts.items()
    }


def make_taste_tables(
    num_users: int = 900, num_genres: int = 8, movies_per_genre: int = 15
) -> dict[str, list]:
    """Generate ratings and movies with known genre preferences.

    ``id % num_genres`` gives a user's preferred genre and a movie's genre. Users mostly rate their
    preferred genre, and each rating is a global mean plus user bias, movie bias and noise.
    """
    rng = random.Random(3)
    movie_ids = range(num_genres * movies_per_genre)
    movie_biases = [rng.gauss(0, 0.4) for _ in movie_ids]
    ratings = []
    for user_id in range(num_users):
        user_bias = rng.gauss(0, 0.6)
        weights = [
            (30 if m % num_genres == user_id % num_genres else 1)
            / (3 + m // num_genres)
            for m in movie_ids
        ]
        for movie_id in rng.choices(movie_ids, weights, k=rng.randint(4, 16)):
            raw_rating = 3.9 + user_bias + movie_biases[movie_id] + rng.gauss(0, 0.3)
            rated_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(
                days=rng.uniform(0, 365)
            )
            ratings.append(
                (
                    user_id,
                    movie_id,
                    min(max(round(raw_rating * 2) / 2, 0.5), 5.0),
                    rated_at,
                    rated_at,
                )
            )
    rated_at = ratings[0][3]
    ratings += [
        (None, 1, 5.0, rated_at, rated_at),
        (1, None, 5.0, rated_at, rated_at),
        (1, 1, NAN, rated_at, rated_at),
        ratings[0],
    ]
    catalog = [
        (m, f"Movie {m} (2000)", f"Genre {m % num_genres}") for m in movie_ids if m % 10
    ]
    return {"ratings": ratings, "movies": catalog}
