"""Tolerant split reader for ``::``-delimited rating lines, and the lines it
rejects.

The reader strips each line, skips blank lines and lines with too few fields,
ignores fields beyond the fourth, and keeps a line only when its ids are
integers and its rating is a number.  Numbers follow Python's ``int`` and
``float`` reading of decimal text: surrounding white space and a sign are
allowed, leading zeros too ('01' is 1), and the rating stays a double (4.5
stays 4.5).  Every non-blank line that is not kept shows up in
:func:`rejected_lines` with its reason, so kept rows, rejected rows and blank
lines account for every input line exactly once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators._sql import delimited_rows, int_value, num_value, strip

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

MUST_PARSE = 3
TOO_FEW_FIELDS = "too_few_fields"
BAD_VALUE = "bad_value"


WHITESPACE_CHARS = " \t\n\x0b\f\r"


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.trim(text, F.lit(WHITESPACE_CHARS))


def integer_value(text: Column) -> Column:
    """Decimal integer text (white space around it allowed) as BIGINT, else NULL."""
    return _integer(strip_whitespace(text))


def number_value(text: Column) -> Column:
    """Finite decimal number text (white space around it allowed) as DOUBLE, else NULL."""
    return _number(strip_whitespace(text))


def _integer(stripped: Column, type_name: str = "bigint") -> Column:
    return F.when(stripped.rlike(INTEGER_TEXT), stripped.try_cast(type_name))


def _number(stripped: Column) -> Column:
    return F.when(stripped.rlike(NUMBER_TEXT), stripped.try_cast("double"))


# Field order and types of a rating line.
RATING_FIELDS = [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "double"), ("timestamp_val", "bigint")]


def _classified(
    lines: DataFrame, fields: list[tuple[str, str]], min_fields: int, sep: str, line_col: str
) -> DataFrame:
    """Lines with their fields, typed values and status.

    Built in stages so that every expensive expression runs once per line:
    the split field array is one projection, the typed values a second one
    that only refers to it.  (Catalyst keeps the two apart because the array
    is referenced several times.)  Numbers may carry white space around
    them; text fields are kept as split.
    """
    staged = lines.select("*", F.split(strip_whitespace(F.col(line_col)), re.escape(sep), -1).alias("_f"))
    f = F.col("_f")
    typed = []
    for index, (_, type_name) in enumerate(fields):
        raw = F.get(f, index)
        if type_name == "string":
            value = raw
        elif type_name in ("double", "float"):
            value = _number(strip_whitespace(raw)).cast(type_name)
        else:
            value = _integer(strip_whitespace(raw), type_name)
        typed.append(value.alias(f"_v{index}"))
    parsed = staged.select("*", *typed)
    # The leading fields identify and rate; how many fields a line must have does
    # not change which of them have to parse.
    required = [F.col(f"_v{i}").isNull() for i in range(min(MUST_PARSE, len(fields)))]
    unparsable = required[0] if required else F.lit(False)
    for condition in required[1:]:
        unparsable = unparsable | condition
    blank = (F.size(f) == 1) & (F.get(f, 0) == "")
    status = (
        F.when(blank, F.lit(None))
        .when(F.size(f) < min_fields, F.lit(TOO_FEW_FIELDS))
        .when(unparsable, F.lit(BAD_VALUE))
        .otherwise(F.lit("ok"))
    )
    return parsed.select("*", status.alias("_status"))


def _keep(df: DataFrame, condition: Column, *columns: Column) -> DataFrame:
    """Rows meeting ``condition``, as a generator over a one-or-zero element
    array rather than a filter, so the condition is not pushed below the
    staged projections (which would evaluate them again inside it)."""
    row = F.struct(*columns)
    return df.select(F.inline(F.when(condition, F.array(row)).otherwise(F.array().cast(T.ArrayType(row_type(df, columns))))))


def row_type(df: DataFrame, columns) -> T.StructType:
    """The struct type of ``columns`` over ``df``."""
    return df.select(F.struct(*columns).alias("r")).schema["r"].dataType


def read_split(
    lines: DataFrame,
    fields: list[tuple[str, str]],
    min_fields: int,
    sep: str = "::",
    line_col: str = "line",
) -> DataFrame:
    """Tolerant split reader for any field layout.

    Each line is stripped and split at ``sep``; blank lines and lines with
    fewer than ``min_fields`` fields are dropped, fields beyond ``fields``
    are ignored, and a line is kept only if its first ``min_fields`` fields
    parse as their types (later fields are NULL when absent or unparsable).
    ``fields`` lists (name, type) with types string, int, bigint or double.
    """
    parsed = _classified(lines, fields, min_fields, sep, line_col)
    return _keep(parsed, F.col("_status") == "ok", *[F.col(f"_v{i}").alias(name) for i, (name, _) in enumerate(fields)])


def read_delimited(lines: DataFrame, min_fields: int = 3, sep: str = "::", line_col: str = "line") -> DataFrame:
    """Rating rows (user_id BIGINT, movie_id BIGINT, rating DOUBLE,
    timestamp_val BIGINT) from the lines the tolerant reader keeps."""
    return read_split(lines, RATING_FIELDS, min_fields, sep, line_col)


def read_delimited_file(
    spark, path: str, min_fields: int = 3, sep: str = "::", encoding: str = "ISO-8859-1"
) -> DataFrame:
    """:func:`read_delimited` over text files (decoded from ``encoding``)."""
    from marquee.sources.regex_scan import read_text_lines

    return read_delimited(read_text_lines(spark, path, encoding), min_fields, sep)


def rejected_lines(
    lines: DataFrame,
    min_fields: int = 3,
    sep: str = "::",
    line_col: str = "line",
    id_col: str = "line_no",
    fields: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """Non-blank lines the tolerant reader drops: ``line_no, line, reason``
    with reason ``too_few_fields`` or ``bad_value``.  Values are unstripped."""
    parsed = _classified(lines, fields or RATING_FIELDS, min_fields, sep, line_col)
    return _keep(
        parsed,
        F.col("_status").isin(TOO_FEW_FIELDS, BAD_VALUE),
        F.col(id_col).alias("line_no"),
        F.col(line_col).alias("line"),
        F.col("_status").alias("reason"),
    )

READ_DELIMITED_SQL = f"SELECT user_id, movie_id, rating, timestamp_val FROM {delimited_rows()}"

REJECTED_LINES_SQL = f"""
SELECT line_no, line, CASE WHEN len(f) < 3 THEN 'too_few_fields' ELSE 'bad_value' END AS reason
FROM (SELECT line_no, line, s, string_split(s, '::') AS f FROM (SELECT line_no, line, {strip('line')} AS s FROM rating_lines))
WHERE s <> '' AND (len(f) < 3 OR {int_value('f[1]')} IS NULL OR {int_value('f[2]')} IS NULL OR {num_value('f[3]')} IS NULL)
"""
