"""Column expressions shared by the jobs."""

from marquee.functions.expressions import (
    AGE_GROUP_LABELS,
    age_group,
    genre_pieces,
    printf_round2,
    round_mean_half_away,
    strict_integer,
    user_bucket,
    utc_year,
)

__all__ = [
    "AGE_GROUP_LABELS",
    "age_group",
    "genre_pieces",
    "printf_round2",
    "round_mean_half_away",
    "strict_integer",
    "user_bucket",
    "utc_year",
]
