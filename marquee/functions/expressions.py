"""Column expressions: age labels, the two rounding rules, UTC years, user
hash buckets, strict integer parsing and genre splitting.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band code -> printed label.  Any other code, NULL included, is "56+".
AGE_GROUP_LABELS = [
    (1, "Under 18"),
    (18, "18-24"),
    (25, "25-34"),
    (35, "35-44"),
    (45, "45-49"),
    (50, "50-55"),
]
OTHER_AGE_LABEL = "56+"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_group(age: Column | str) -> Column:
    """Label of an age band code; unknown codes and NULL give '56+'."""
    age = _col(age)
    label = None
    for code, text in AGE_GROUP_LABELS:
        label = F.when(age == code, text) if label is None else label.when(age == code, text)
    return label.otherwise(OTHER_AGE_LABEL)


def round_mean_half_away(total: Column | str, count: Column | str) -> Column:
    """Mean ``total / count`` of whole numbers, rounded half away from zero to
    two decimals from the exact quotient (integer arithmetic, no binary
    rounding in between).  NULL when ``count`` is zero or NULL."""
    total, count = _col(total).cast("bigint"), _col(count).cast("bigint")
    hundredths = F.call_function("div", F.abs(total) * 200 + count, count * 2)
    signed = F.when(total < 0, -hundredths).otherwise(hundredths)
    return F.when(count > 0, signed / F.lit(100.0))


def printf_round2(value: Column | str) -> Column:
    """The double printed as ``%.2f`` and read back: round half to even on the
    exact binary value, as C and Python formatting do."""
    text = F.regexp_replace(F.format_number(_col(value).cast("double"), 2), ",", "")
    return text.try_cast("double")


def _utc_date(epoch_seconds: Column | str) -> Column:
    """UTC date of epoch seconds, independent of the session time zone."""
    ts = _col(epoch_seconds).cast("bigint")
    days = F.call_function("div", ts - F.pmod(ts, F.lit(SECONDS_PER_DAY)), F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(days.try_cast("int"))


def utc_year(epoch_seconds: Column | str) -> Column:
    """UTC calendar year of epoch seconds, independent of the session time zone."""
    return F.year(_utc_date(epoch_seconds))


def utc_month(epoch_seconds: Column | str) -> Column:
    """First day of the UTC calendar month of epoch seconds, as a date."""
    return F.trunc(_utc_date(epoch_seconds), "month")


def user_bucket(key: Column | str, num_buckets: int) -> Column:
    """1-based hash bucket of a 64-bit key: Spark's Murmur3 (seed 42) of the key
    as BIGINT, taken modulo ``num_buckets``.  This is the bucket Spark's own
    ``bucketBy`` assigns, so bucket ``b`` is bucket file ``b - 1``.  A NULL key
    has no bucket."""
    key = _col(key).cast("bigint")
    return F.when(key.isNotNull(), F.pmod(F.hash(key), F.lit(num_buckets)) + 1)


def strict_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """Text that is exactly an optional minus sign and decimal digits, cast to
    ``type_name``; anything else, or a value that does not fit, is NULL."""
    text = _col(text)
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(type_name))


def genre_pieces(genres: Column | str) -> Column:
    """Genre string split at every '|', keeping empty and repeated pieces
    untrimmed.  NULL stays NULL (and so explodes to no rows)."""
    return F.split(_col(genres), r"\|", -1)
