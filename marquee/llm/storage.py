"""Intermediate results kept as tables in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marquee.session import fresh_path


def stored(rows: DataFrame, name: str, folders_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a new folder and read them back: the steps before it
    run once, and a lost executor takes nothing with it.  Each value of the
    columns ``folders_by`` gets a folder of its own."""
    path = fresh_path(rows.sparkSession, name)
    rows.write.partitionBy(*folders_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
