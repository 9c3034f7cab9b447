"""SQL fragments for the DuckDB statements that state what each job returns.

The statements are used as independent checks of the Spark jobs: they are
written from the definition of each result, not from the Spark plan.
"""

from __future__ import annotations


def round_mean(total: str, count: str) -> str:
    """Exact mean of whole numbers rounded half away from zero to two decimals."""
    return (
        f"(CASE WHEN {count} > 0 THEN CAST((CASE WHEN {total} < 0 THEN -1 ELSE 1 END) * "
        f"((200 * abs({total}) + {count}) // (2 * {count})) AS DOUBLE) / 100 END)"
    )


def printf2(value: str) -> str:
    """A double printed as %.2f and read back."""
    return f"CAST(printf('%.2f', CAST({value} AS DOUBLE)) AS DOUBLE)"


AGE_GROUP = (
    "CASE {age} WHEN 1 THEN 'Under 18' WHEN 18 THEN '18-24' WHEN 25 THEN '25-34' "
    "WHEN 35 THEN '35-44' WHEN 45 THEN '45-49' WHEN 50 THEN '50-55' ELSE '56+' END"
)


def age_group(age: str) -> str:
    return AGE_GROUP.format(age=age)


MOVIE_GENRES = "(SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)"

# Whole-line tolerant reading of rating_lines (see marquee.sources.delimited).
_WS = r"[ \t\n\x0B\f\r]"
STRIP = r"regexp_replace({x}, '^" + _WS + r"+|" + _WS + r"+\z', '', 'g')"
INT_TEXT = r"'^[+-]?[0-9]+\z'"
NUM_TEXT = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z'"


def strip(x: str) -> str:
    return STRIP.format(x=x)


def int_value(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_matches({s}, {INT_TEXT}) THEN TRY_CAST({s} AS BIGINT) END)"


def num_value(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_matches({s}, {NUM_TEXT}) THEN TRY_CAST({s} AS DOUBLE) END)"


def delimited_rows(min_fields: int = 3, table: str = "rating_lines") -> str:
    """Subquery with the kept rows of the tolerant reader plus line_no."""
    return f"""(
  SELECT line_no, user_id, movie_id, rating, timestamp_val FROM (
    SELECT line_no, len(f) AS nf, s,
           {int_value('f[1]')} AS user_id,
           {int_value('f[2]')} AS movie_id,
           {num_value('f[3]')} AS rating,
           {int_value('f[4]')} AS timestamp_val
    FROM (SELECT line_no, s, string_split(s, '::') AS f
          FROM (SELECT line_no, {strip('line')} AS s FROM {table}))
  ) WHERE s <> '' AND nf >= {min_fields} AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
)"""


def spark_bucket_ctes(source: str, key: str, buckets: int, out: str = "bucket") -> str:
    """CTE chain adding ``out``: the 1-based bucket of ``key`` under Spark's
    Murmur3 (x86_32, seed 42) of the 8-byte little-endian BIGINT, modulo
    ``buckets``; NULL for a NULL key.  Ends with a relation named ``b_out``."""
    m = "4294967296"

    return f"""b_k AS (SELECT *, CAST({key} AS HUGEINT) AS _k FROM {source}),
b_w AS (SELECT *, ((_k % {m}) + {m}) % {m} AS _lo FROM b_k),
b_w2 AS (SELECT *, (((_k - _lo) // {m}) % {m} + {m}) % {m} AS _hi FROM b_w),
b_a1 AS (SELECT *, (_lo * 3432918353) % {m} AS _a FROM b_w2),
b_a2 AS (SELECT *, (((_a << 15) | (_a >> 17)) % {m} * 461845907) % {m} AS _a2 FROM b_a1),
b_h1 AS (SELECT *, xor(_a2, 42::HUGEINT) AS _h FROM b_a2),
b_h2 AS (SELECT *, ((((_h << 13) | (_h >> 19)) % {m}) * 5 + 3864292196) % {m} AS _h2 FROM b_h1),
b_c1 AS (SELECT *, (_hi * 3432918353) % {m} AS _c FROM b_h2),
b_c2 AS (SELECT *, (((_c << 15) | (_c >> 17)) % {m} * 461845907) % {m} AS _c2 FROM b_c1),
b_g1 AS (SELECT *, xor(_c2, _h2) AS _g FROM b_c2),
b_g2 AS (SELECT *, ((((_g << 13) | (_g >> 19)) % {m}) * 5 + 3864292196) % {m} AS _g2 FROM b_g1),
b_f1 AS (SELECT *, xor(_g2, 8::HUGEINT) AS _f FROM b_g2),
b_f2 AS (SELECT *, (xor(_f, _f >> 16) * 2246822507) % {m} AS _f2 FROM b_f1),
b_f3 AS (SELECT *, (xor(_f2, _f2 >> 13) * 3266489909) % {m} AS _f3 FROM b_f2),
b_f4 AS (SELECT *, xor(_f3, _f3 >> 16) AS _f4 FROM b_f3),
b_out AS (SELECT * EXCLUDE (_k, _lo, _hi, _a, _a2, _h, _h2, _c, _c2, _g, _g2, _f, _f2, _f3, _f4),
       CASE WHEN _k IS NULL THEN NULL ELSE CAST(((((CASE WHEN _f4 >= 2147483648 THEN _f4 - {m} ELSE _f4 END) % {buckets}) + {buckets}) % {buckets}) + 1 AS INTEGER) END AS {out}
  FROM b_f4)"""


# Java's '.' never matches a line terminator; RE2's only excludes '\n'.
ANY_BUT_TERMINATOR = r"[^\n\r\x{85}\x{2028}\x{2029}]"


def whole_line_fields(table: str, pattern: str, fields: list[tuple[str, str]]) -> str:
    """DuckDB statement for a whole-line pattern scan: one row per line,
    all-NULL when the line does not match; integer fields must be exactly
    an optional minus sign and digits."""
    regex = pattern.replace(".", ANY_BUT_TERMINATOR)
    regex = "^" + regex.lstrip("^").rstrip("$") + "$"
    cols = []
    for i, (name, type_name) in enumerate(fields, start=1):
        raw = f"regexp_extract(line, '{regex}', {i})"
        if type_name == "string":
            value = raw
        else:
            value = f"CASE WHEN regexp_matches({raw}, '^-?[0-9]+$') THEN TRY_CAST({raw} AS {type_name.upper()}) END"
        cols.append(f"CASE WHEN regexp_matches(line, '{regex}') THEN {value} END AS {name}")
    return f"SELECT {', '.join(cols)} FROM {table}"
