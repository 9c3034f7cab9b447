"""Which raw rating lines are kept, and how rejected ones are stored.

The lines are made up for the test."""

from __future__ import annotations

import pytest

from marquee.plans.batch import movie_stats_batch
from marquee.sources.delimited import read_delimited

LINES = ["1::10", "1::10::4", "1::10::4::77", "1::10::4::late", "1::x::4::77", "1\t10\t4\t77", ""]


@pytest.mark.parametrize(("min_fields", "kept"), [(2, [None, 77, None]), (3, [None, 77, None]), (4, [77, None])])
def test_ids_and_rating_must_parse_whatever_the_field_count(spark, min_fields, kept):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_no long, line string")
    rows = read_delimited(lines, min_fields=min_fields).collect()
    assert [r.timestamp_val for r in rows] == kept
    assert {(r.user_id, r.movie_id, r.rating) for r in rows} == {(1, 10, 4)}


def test_rejected_lines_with_tabs_keep_their_reason(spark, scratch_dir):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_no long, line string")
    movie_stats_batch(spark, lines, f"{scratch_dir}/stats", f"{scratch_dir}/rejected")
    rejected = {r.line: r.reason for r in spark.read.parquet(f"{scratch_dir}/rejected").collect()}
    assert set(rejected) == {"1::10", "1::x::4::77", "1\t10\t4\t77"} and all(rejected.values())
