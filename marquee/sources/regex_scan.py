"""Whole-line pattern scans of the three ``::``-delimited file drops.

Each input line gives exactly one output row.  A line that does not match its
pattern as a whole gives an all-NULL row (so counts still equal line counts),
and a captured field that is not exactly an optional minus sign and decimal
digits fitting the column type gives NULL for that field.

Two profiles exist for every drop:

* ``no_colon``: fields are runs of characters other than ':'.  It loses
  every title that contains a colon.
* ``anchored``: fields are digit runs (and ``M``/``F`` for gender).  It
  keeps titles with colons but loses zip codes that are not all digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.expressions import strict_integer
from marquee.operators._sql import whole_line_fields

# Line patterns per drop and profile.  Every pattern must match the whole line.
RATING_PATTERNS = {
    "no_colon": r"([^:]+)::([^:]+)::([^:]+)::([^:]+)",
    "anchored": r"^(\d+)::(\d+)::(\d+)::(\d+)$",
}
MOVIE_PATTERNS = {
    "no_colon": r"([^:]+)::([^:]+)::(.+)",
    "anchored": r"^(\d+)::(.*)::(.*)$",
}
USER_PATTERNS = {
    "no_colon": r"([^:]+)::([^:]+)::([^:]+)::([^:]+)::(.+)",
    "anchored": r"^(\d+)::([MF])::(\d+)::(\d+)::(\d+)$",
}

RATING_FIELDS = [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "int"), ("timestamp_val", "bigint")]
MOVIE_FIELDS = [("movie_id", "bigint"), ("title", "string"), ("genres", "string")]
USER_FIELDS = [
    ("user_id", "bigint"),
    ("gender", "string"),
    ("age", "int"),
    ("occupation", "int"),
    ("zipcode", "string"),
]

# Profiles whose fields before the last one never contain ':', so that once
# the line has matched, splitting at the first separators yields the groups
# exactly.  Only the anchored movie pattern (a greedy title) needs the
# capture groups themselves.
_SPLITTABLE = {
    ("ratings", "no_colon"),
    ("ratings", "anchored"),
    ("users", "no_colon"),
    ("users", "anchored"),
    ("movies", "no_colon"),
}


def whole_line(pattern: str) -> str:
    """The pattern anchored to the complete input: no trailing line terminator
    is tolerated, unlike ``$``."""
    body = pattern[1:] if pattern.startswith("^") else pattern
    body = body[:-1] if body.endswith("$") else body
    return rf"^(?:{body})\z"


def parse_lines(
    lines: DataFrame,
    pattern: str,
    fields: list[tuple[str, str]],
    line_col: str = "line",
    splittable: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse a text column with a whole-line pattern into typed columns, after the
    columns ``keep`` as they are."""
    regex = whole_line(pattern)
    line = F.col(line_col)
    # Stage 1 matches and splits each line once; stage 2 only reads those
    # columns, so no pattern runs more than once per line.
    if splittable:
        groups = F.split(line, "::", len(fields))
    else:
        groups = F.array(*[F.regexp_extract(line, regex, i) for i in range(1, len(fields) + 1)])
    staged = lines.select(*keep, line.rlike(regex).alias("_matched"), groups.alias("_groups"))
    columns: list[Column] = []
    for index, (name, type_name) in enumerate(fields):
        raw = F.get(F.col("_groups"), index)
        value = raw if type_name == "string" else strict_integer(raw, type_name)
        columns.append(F.when(F.col("_matched"), value).cast(type_name).alias(name))
    return staged.select(*keep, *columns)


def _profile(patterns: dict[str, str], profile: str) -> str:
    if profile not in patterns:
        raise ValueError(f"unknown profile {profile!r}; expected one of {sorted(patterns)}")
    return patterns[profile]


def parse_ratings(lines: DataFrame, profile: str = "anchored", line_col: str = "line") -> DataFrame:
    """Typed ratings (user_id, movie_id, rating, timestamp_val), one row per line."""
    return parse_lines(
        lines, _profile(RATING_PATTERNS, profile), RATING_FIELDS, line_col, ("ratings", profile) in _SPLITTABLE
    )


def parse_movies(lines: DataFrame, profile: str = "anchored", line_col: str = "line") -> DataFrame:
    """Typed movies (movie_id, title, genres), one row per line.  Under
    ``anchored`` the title takes as much as possible, so the genres are the
    text after the last '::'."""
    return parse_lines(
        lines, _profile(MOVIE_PATTERNS, profile), MOVIE_FIELDS, line_col, ("movies", profile) in _SPLITTABLE
    )


def parse_users(
    lines: DataFrame, profile: str = "no_colon", line_col: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """Typed users (user_id, gender, age, occupation, zipcode), one row per line,
    after the columns ``keep``."""
    return parse_lines(
        lines, _profile(USER_PATTERNS, profile), USER_FIELDS, line_col, ("users", profile) in _SPLITTABLE, keep
    )


def read_text_lines(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Lines of text files as a ``line`` column, decoded from ``encoding``.

    Only a line feed ends a line, so carriage returns stay in the text and
    decide the match.  The text source keeps the raw bytes, which are decoded
    here rather than assumed to be UTF-8.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.decode(F.col("value").cast("binary"), encoding).alias("line"))


def read_ratings(spark: SparkSession, path: str, profile: str = "anchored", encoding: str = "ISO-8859-1") -> DataFrame:
    """Scan ``user::movie::rating::timestamp`` text files into typed ratings."""
    return parse_ratings(read_text_lines(spark, path, encoding), profile)


def read_movies(spark: SparkSession, path: str, profile: str = "anchored", encoding: str = "ISO-8859-1") -> DataFrame:
    """Scan ``movie::title::genres`` Latin-1 text files into typed movies."""
    return parse_movies(read_text_lines(spark, path, encoding), profile)


def read_users(spark: SparkSession, path: str, profile: str = "no_colon", encoding: str = "ISO-8859-1") -> DataFrame:
    """Scan ``user::gender::age::occupation::zip`` text files into typed users."""
    return parse_users(read_text_lines(spark, path, encoding), profile)


READ_RATINGS_SQL = whole_line_fields("rating_lines", RATING_PATTERNS["anchored"], RATING_FIELDS)
READ_MOVIES_SQL = whole_line_fields("movie_lines", MOVIE_PATTERNS["anchored"], MOVIE_FIELDS)
READ_USERS_SQL = whole_line_fields("user_lines", USER_PATTERNS["no_colon"], USER_FIELDS)
