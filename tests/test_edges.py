"""Edge cases of parsing, rounding, splitting and labelling."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions.expressions import age_group, printf_round2, round_mean_half_away, utc_year
from marquee.operators import reports
from marquee.sources import delimited, regex_scan
from tests.golden import lines_frame


def _one(spark, column):
    return spark.range(1).select(column.alias("v")).collect()[0].v


def test_two_rounding_rules(spark):
    assert _one(spark, round_mean_half_away(F.lit(33), F.lit(8))) == 4.13
    assert _one(spark, printf_round2(F.lit(33) / F.lit(8))) == 4.12
    assert _one(spark, round_mean_half_away(F.lit(41), F.lit(40))) == 1.03
    assert _one(spark, printf_round2(F.lit(41) / F.lit(40))) == 1.02
    assert _one(spark, round_mean_half_away(F.lit(-33), F.lit(8))) == -4.13
    assert _one(spark, round_mean_half_away(F.lit(5), F.lit(0))) is None


def test_utc_year_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert _one(spark, utc_year(F.lit(978307200))) == 2001
        assert _one(spark, utc_year(F.lit(978307199))) == 2000
        assert _one(spark, utc_year(F.lit(None).cast("bigint"))) is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_age_labels(spark):
    df = spark.createDataFrame([(1,), (18,), (56,), (99,), (None,)], "age int")
    assert [r.g for r in df.select(age_group("age").alias("g")).collect()] == ["Under 18", "18-24", "56+", "56+", "56+"]


def test_movie_line_profiles(spark):
    lines = lines_frame(spark, ["2::B: Two (1991)::X", "x::C::Y", "3::D::", "4::E::F::G", "", "5::T (1990)::Drama\r"])
    anchored = [tuple(r) for r in regex_scan.parse_movies(lines, "anchored").collect()]
    no_colon = [tuple(r) for r in regex_scan.parse_movies(lines, "no_colon").collect()]
    none = (None, None, None)
    assert anchored == [(2, "B: Two (1991)", "X"), none, (3, "D", ""), (4, "E::F", "G"), none, none]
    assert no_colon == [none, (None, "C", "Y"), none, (4, "E", "F::G"), none, none]


def test_rating_line_profiles(spark):
    lines = lines_frame(spark, ["1::10::5::978307199", "1::10::4", "1::10::bad::0", " 1::10::5::0", "1::10::5::0\r", "01::10::5::0"])
    anchored = [tuple(r) for r in regex_scan.parse_ratings(lines, "anchored").collect()]
    no_colon = [tuple(r) for r in regex_scan.parse_ratings(lines, "no_colon").collect()]
    none = (None, None, None, None)
    assert anchored == [(1, 10, 5, 978307199), none, none, none, none, (1, 10, 5, 0)]
    assert no_colon == [(1, 10, 5, 978307199), none, (1, 10, None, 0), (None, 10, 5, 0), (1, 10, 5, None), (1, 10, 5, 0)]


def test_user_line_profiles(spark):
    lines = lines_frame(spark, ["2::M::25::12::12345-6789", "3::f::25::0::20000", "4::::25::0::20000"])
    no_colon = [tuple(r) for r in regex_scan.parse_users(lines, "no_colon").collect()]
    anchored = [tuple(r) for r in regex_scan.parse_users(lines, "anchored").collect()]
    none = (None,) * 5
    assert no_colon == [(2, "M", 25, 12, "12345-6789"), (3, "f", 25, 0, "20000"), none]
    assert anchored == [none, none, none]


def test_tolerant_reader_and_rejections(spark):
    raw = ["1::10::4", "1::10", "1::10::bad::0", "1::10::4.5::0", "   ", "", "01::7::3::x::extra", "1\t10\t4\t0"]
    lines = lines_frame(spark, raw)
    kept = [tuple(r) for r in delimited.read_delimited(lines).collect()]
    assert kept == [(1, 10, 4.0, None), (1, 10, 4.5, 0), (1, 7, 3.0, None)]
    rejected = {(r.line_no, r.reason) for r in delimited.rejected_lines(lines).collect()}
    assert rejected == {(2, "too_few_fields"), (3, "bad_value"), (8, "too_few_fields")}
    # Every line is kept, rejected or blank exactly once.
    assert len(kept) + len(rejected) + 2 == len(raw)


def test_fractional_rating_truncates_in_distribution(spark):
    rows = delimited.read_delimited(lines_frame(spark, ["1::10::4.5::0", "1::11::9::0"]))
    got = {r.rating: (r.num_ratings, r.pct) for r in reports.rating_distribution(rows).collect()}
    assert got[4] == (1, 50.0) and got[5] == (0, 0.0)


def test_split_reader_for_other_layouts(spark):
    lines = lines_frame(spark, ["10::Alpha (1990)::Action|Drama", "x::B::C", "20:: Spaced ::", "30::Short", "  "])
    movies = delimited.read_split(lines, [("movie_id", "bigint"), ("title", "string"), ("genres", "string")], 3)
    assert [tuple(r) for r in movies.collect()] == [(10, "Alpha (1990)", "Action|Drama"), (20, " Spaced ", "")]
    reasons = {r.line_no: r.reason for r in delimited.rejected_lines(lines, fields=[("movie_id", "bigint"), ("title", "string"), ("genres", "string")]).collect()}
    assert reasons == {2: "bad_value", 4: "too_few_fields"}
