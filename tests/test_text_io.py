"""Text files in and out: Latin-1 drops, result folders and the catalogue."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.utils import AnalysisException

from marquee.operators.aggregates import movie_rating_stats
from marquee.sources import catalog, delimited, regex_scan, result_tsv
from tests.golden import MOVIE_LINES, RATING_LINES, USER_LINES, lines_frame


def _write_latin1(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as out:
        out.write("".join(line + "\n" for line in lines).encode("latin-1"))
    return path


def test_latin1_drops_round_trip(spark, scratch_dir):
    movies = regex_scan.read_movies(spark, _write_latin1(scratch_dir, "movies.dat", MOVIE_LINES)).collect()
    assert [r.title for r in movies][1] == "Café Beta (1991)"
    assert [r.title for r in movies][2] == "Gamma: Part II (1992)"
    ratings = regex_scan.read_ratings(spark, _write_latin1(scratch_dir, "ratings.dat", RATING_LINES))
    assert ratings.count() == len(RATING_LINES) and ratings.where("rating IS NULL").count() == 0
    users = regex_scan.read_users(spark, _write_latin1(scratch_dir, "users.dat", USER_LINES)).collect()
    assert users[1].zipcode == "12345-6789"


def test_carriage_return_stays_in_the_line(spark, scratch_dir):
    path = _write_latin1(scratch_dir, "cr.dat", ["1::10::5::978307199\r", "2::10::4::978307199"])
    rows = [tuple(r) for r in regex_scan.read_ratings(spark, path).collect()]
    assert rows == [(None, None, None, None), (2, 10, 4, 978307199)]


def test_result_folder_round_trip_and_refusal(spark, scratch_dir):
    rows = delimited.read_delimited(lines_frame(spark, RATING_LINES))
    stats = movie_rating_stats(rows)
    path = os.path.join(scratch_dir, "avg")
    result_tsv.write_result_tsv(stats, path)
    text = sorted(r.value for r in spark.read.text(path).collect())
    assert "10\t3.75\t4" in text and "99\t4.00\t1" in text
    with pytest.raises(AnalysisException):
        result_tsv.write_result_tsv(stats, path)
    back = {tuple(r) for r in result_tsv.read_result_tsv(spark, path).collect()}
    assert back == {tuple(r) for r in stats.select("movie_id", "avg_rating", "num_ratings").collect()}


def test_register_replace_and_keep(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a")], "movie_id bigint, title string")
    first = catalog.store_table_files(df, os.path.join(scratch_dir, "m1"))
    listing = catalog.register_tables(spark, {"movies_case": first}, database="case_db")
    assert [tuple(r) for r in listing.collect()] == [("movies_case", False)]
    second = catalog.store_table_files(df.union(df), os.path.join(scratch_dir, "m2"))
    catalog.register_tables(spark, {"movies_case": second}, database="case_db")
    assert spark.table("case_db.movies_case").count() == 1
    catalog.register_tables(spark, {"movies_case": second}, database="case_db", replace=True)
    assert spark.table("case_db.movies_case").count() == 2
    assert os.path.isdir(first) and spark.read.parquet(first).count() == 1


def test_delimited_file_reader(spark, scratch_dir):
    path = _write_latin1(scratch_dir, "r.dat", RATING_LINES + ["", "1::2"])
    assert delimited.read_delimited_file(spark, path).count() == len(RATING_LINES)


def test_text_layout_with_control_separator(spark):
    from marquee.operators.layout import write_layout

    df = spark.createDataFrame([(1, 10, 5, 0), (2, 11, None, 1)], "user_id bigint, movie_id bigint, rating int, timestamp_val bigint")
    stored = write_layout(df, "ratings_text_case", partition_by="rating", format="csv", options={"sep": "\x01"})
    assert sorted(tuple(r) for r in stored.select("user_id", "movie_id", "rating", "timestamp_val").collect()) == [
        (1, 10, 5, 0), (2, 11, None, 1)
    ]
