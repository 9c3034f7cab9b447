"""The per-movie statistics batch: tolerant read, statistics, result folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.aggregates import movie_rating_stats
from marquee.sources.delimited import read_delimited, rejected_lines
from marquee.sources.result_tsv import read_result_tsv, write_result_tsv


def movie_stats_batch(
    spark: SparkSession,
    rating_lines: DataFrame,
    output_dir: str,
    rejected_dir: str,
    min_fields: int = 3,
) -> DataFrame:
    """Read rating lines tolerantly, write the rejected lines (with reasons)
    as Parquet to ``rejected_dir`` and the per-movie mean and count as a headerless
    tab-separated folder ``output_dir``; return that folder read back.

    Both folders must not exist yet: a write never replaces an earlier
    result.  A rerun goes to new folders, or to these once they have been
    cleared.
    """
    rows = read_delimited(rating_lines, min_fields=min_fields)
    # Raw lines can hold tabs, so they are not written as tab-separated text.
    rejected_lines(rating_lines, min_fields=min_fields).write.parquet(rejected_dir)
    write_result_tsv(movie_rating_stats(rows), output_dir)
    return read_result_tsv(spark, output_dir)
