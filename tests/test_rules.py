"""The rounding rules and the bucket hash checked against exact arithmetic
and against the DuckDB statements, on many generated values."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from marquee.functions.expressions import printf_round2, round_mean_half_away, user_bucket
from marquee.operators._sql import spark_bucket_ctes


def _half_away(total: int, count: int) -> float:
    exact = Fraction(total, count)
    sign = -1 if exact < 0 else 1
    hundredths = int((abs(exact) * 100 + Fraction(1, 2)) // 1)
    return sign * hundredths / 100


def test_round_mean_matches_exact_arithmetic(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10_000_000, 50_000_000), rng.randint(1, 10_000_000)) for _ in range(3000)]
    pairs += [(33, 8), (41, 40), (-33, 8), (1, 200), (-1, 200), (0, 5), (5, 2), (107, 40)]
    df = spark.createDataFrame(pairs, "s bigint, c bigint")
    got = df.select("s", "c", round_mean_half_away("s", "c").alias("r")).collect()
    assert all(row.r == _half_away(row.s, row.c) for row in got)


def test_printf_rule_matches_python_formatting(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(0, 5_000_000), rng.randint(1, 1_000_000)) for _ in range(3000)] + [(33, 8), (41, 40)]
    df = spark.createDataFrame(pairs, "s bigint, c bigint")
    got = df.select("s", "c", printf_round2(F.col("s") / F.col("c")).alias("r")).collect()
    assert all(row.r == float(f"{row.s / row.c:.2f}") for row in got)
    # The two rules disagree exactly where the binary value sits below a tie.
    assert float(Decimal(33 / 8).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) == 4.13


def test_bucket_statement_matches_spark_hash(spark):
    import duckdb

    ids = [0, 1, 2, 7, 42, 2**31 - 1, 2**31, 2**32 + 5, 2**40 + 123, 2**63 - 1, -1, -2, -(2**31), -(2**40) - 7, -(2**63)]
    rng = random.Random(3)
    ids += [rng.randint(-(2**63), 2**63 - 1) for _ in range(200)]
    rows = spark.createDataFrame([(i,) for i in ids] + [(None,)], "user_id bigint")
    for n in (2, 8, 10):
        expected = {r.user_id: r.b for r in rows.select("user_id", user_bucket("user_id", n).alias("b")).collect()}
        con = duckdb.connect()
        con.execute("CREATE TABLE ids (user_id BIGINT)")
        con.executemany("INSERT INTO ids VALUES (?)", [(i,) for i in ids] + [(None,)])
        got = dict(con.sql(f"WITH {spark_bucket_ctes('ids', 'user_id', n)} SELECT user_id, bucket FROM b_out").fetchall())
        assert got == expected
