"""Small invented tables that pin the rules of the rating and graph jobs.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from reelgraph.sources.tables import FOLLOWS_SCHEMA, MOVIES_SCHEMA, RATINGS_SCHEMA

T0 = dt.datetime(2006, 1, 1, 12, 0, 0)

# movie, user, rating, date
RATING_ROWS = [
    (1, 10, 5, "2004-03-01"),
    (1, 11, 4, "2004-07-09"),
    (1, 10, 4, "2005-01-15"),
    (2, 10, 3, "2005-02-02"),
    (3, 12, 2, "2003-12-31"),
    (4, 13, 5, "2005-05-05"),
    (4, 14, 4, "2005-05-06"),
    (10, 15, 1, "2004-01-01"),
]

# movie, year, title (ids 3, 4 and 6 share a year and title; 5 and 6 are unrated)
MOVIE_ROWS = [
    (1, 2003, "Salt, Sand and Sea"),
    (2, None, "Undated"),
    (3, 1999, "Twin"),
    (4, 1999, "Twin"),
    (5, 2001, "Unrated"),
    (6, 1999, "Twin"),
    (10, 2000, "Tenth"),
]

# followed user, follower: a repeated edge, a diamond, a cycle, a self-loop,
# a user six hops away (8), an unreachable follower (9) and a seed that
# follows nobody (14701391).
FOLLOW_ROWS = [
    (2, 1), (2, 1), (3, 1), (4, 2), (4, 3), (1, 4), (5, 4), (5, 5), (6, 5), (7, 6), (8, 7), (1, 9), (14701391, 2),
]


def ratings_df(spark, rows=RATING_ROWS):
    full = [(m, u, r, d, T0 + dt.timedelta(minutes=i)) for i, (m, u, r, d) in enumerate(rows)]
    return spark.createDataFrame(full, RATINGS_SCHEMA)


def movies_df(spark, rows=MOVIE_ROWS):
    return spark.createDataFrame(rows, MOVIES_SCHEMA)


def follows_df(spark, rows=FOLLOW_ROWS):
    return spark.createDataFrame(rows, FOLLOWS_SCHEMA)


def edges_follows(spark, pairs):
    """``follows`` rows for ``src -> dst`` edges."""
    return spark.createDataFrame([(d, s) for s, d in pairs], FOLLOWS_SCHEMA)
