"""Incremental ingestion survives restarts without loss or duplication."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from marquee.sources.regex_scan import parse_ratings
from marquee.streaming.ingest import ingest_rating_files
from tests.golden import RATING_LINES, lines_frame


def test_restarts_write_every_line_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    table = os.path.join(scratch_dir, "table")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    # Made-up arrivals: the golden lines plus a bad and a repeated line, in three drops.
    lines = RATING_LINES + ["not a rating", RATING_LINES[0]]
    drops = [lines[:5], lines[5:9], lines[9:]]
    for drop in drops:
        lines_frame(spark, drop).coalesce(1).write.mode("append").parquet(landing)
        result = ingest_rating_files(spark, landing, table, checkpoint, max_files_per_trigger=1)
    again = ingest_rating_files(spark, landing, table, checkpoint)
    expected = Counter(tuple(r) for r in parse_ratings(lines_frame(spark, lines)).collect())
    assert Counter(tuple(r) for r in result.collect()) == expected
    assert Counter(tuple(r) for r in again.collect()) == expected


def test_a_batch_that_breaks_off_is_written_once(spark, scratch_dir):
    landing, table, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "table", "checkpoint"))
    lines_frame(spark, RATING_LINES).repartition(3).write.parquet(landing)
    # Made-up damage: one file of the batch is unreadable at first, and complete later.
    late = os.path.join(landing, "late.parquet")
    with open(late, "wb") as file:
        file.write(b"cut off")
    with pytest.raises(StreamingQueryException):
        ingest_rating_files(spark, landing, table, checkpoint)
    lines_frame(spark, ["9::9::9::9"]).coalesce(1).write.parquet(os.path.join(scratch_dir, "whole"))
    whole = next(f for f in os.listdir(os.path.join(scratch_dir, "whole")) if f.endswith(".parquet"))
    with open(os.path.join(scratch_dir, "whole", whole), "rb") as complete, open(late, "wb") as file:
        file.write(complete.read())
    result = ingest_rating_files(spark, landing, table, checkpoint)
    expected = Counter(tuple(r) for r in parse_ratings(lines_frame(spark, [*RATING_LINES, "9::9::9::9"])).collect())
    assert Counter(tuple(r) for r in result.collect()) == expected
