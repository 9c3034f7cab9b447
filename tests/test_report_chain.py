"""The end-to-end report run on the small made-up drops."""

from __future__ import annotations

import os

from marquee.plans.report_chain import report_chain
from tests.golden import MOVIE_LINES, RATING_LINES, USER_LINES, lines_frame


def _texts(spark, folder):
    return sorted(r.value for r in spark.read.text(folder).collect())


def test_report_chain_writes_everything_and_reruns_identically(spark, scratch_dir):
    drops = [lines_frame(spark, lines) for lines in (RATING_LINES, MOVIE_LINES, USER_LINES)]
    first, second = os.path.join(scratch_dir, "run1"), os.path.join(scratch_dir, "run2")
    summary = report_chain(spark, *drops, first, database="chain_case")
    assert tuple(summary.collect()[0]) == (6, 13, 5, 2, 2)
    results = ["avg_ratings", "top_movies", "cooccurrence"]
    reports = ["top_popular", "top_rated", "rating_distribution", "top_genres_by_votes", "activity_by_age",
               "gender_summary", "user_demographics", "dataset_summary"]
    assert all(os.path.isdir(os.path.join(first, "results", name)) for name in results)
    assert all(os.path.isdir(os.path.join(first, "reports", name)) for name in reports)
    again = report_chain(spark, *drops, second, database="chain_case")
    assert summary.collect() == again.collect()
    for name in results:
        assert _texts(spark, os.path.join(first, "results", name)) == _texts(spark, os.path.join(second, "results", name))


def test_report_chain_counts_what_the_tolerant_reader_keeps(spark, scratch_dir):
    # Made-up lines that the whole-line patterns reject: half stars, padding, three fields.
    more = ["5::60::4.5::965000000", " 5 :: 50 :: 4 :: 965000000 ", "5::40::3", "5::40::bad::965000000"]
    drops = [lines_frame(spark, lines) for lines in (RATING_LINES + more, MOVIE_LINES, USER_LINES)]
    run = os.path.join(scratch_dir, "run")
    assert tuple(report_chain(spark, *drops, run, database="tolerant_case").collect()[0]) == (6, 16, 5, 2, 3)
    assert "60\t4.50\t1" in _texts(spark, os.path.join(run, "results", "avg_ratings"))
