"""Ingest arriving rating-line files into a typed ratings table.

A Structured Streaming query reads new files of a landing folder with a
declared schema, parses every line with the whole-line rating pattern and
appends the rows to a Parquet table.  The file sink commits each batch in
its metadata log together with the checkpointed source offsets, so a query
stopped at any point and started again from the same checkpoint resumes
where it stopped: every line is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.sources.regex_scan import parse_ratings

LINE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])


def ingest_rating_files(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    profile: str = "anchored",
    source_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file now in ``landing_dir`` and return the table.

    Runs one ``availableNow`` trigger: all files present are processed (in
    batches of ``max_files_per_trigger`` when given) and the query stops.
    Calling it again later picks up only files that arrived since.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).format(source_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parsed = parse_ratings(reader.load(landing_dir), profile)
    query = (
        parsed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_dir)
    )
    query.awaitTermination()
    return spark.read.parquet(table_dir)
