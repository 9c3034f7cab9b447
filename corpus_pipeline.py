"""From raw documents to training shards.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last adds the shard.  ``run`` stores
the result of every stage in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, language, mixing, near_duplicates, sharding
from marquee.llm.storage import stored

SHARDS = 8


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as ``doc``, with a ``key`` of its id and text: ids can be missing,
    or stand for several texts."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("doc"))


def _texts(rows: DataFrame) -> DataFrame:
    """Keyed rows as documents of their own, named by their keys."""
    return rows.select(F.col("key").alias("doc_id"), "doc.text", "doc.source")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: without any letter, or with a
    probability below the model's rejection score."""
    model = language.fit_language_model(docs)
    return language.identify_languages(docs, model, keep=docs.columns).where("accepted").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep one row, of the smallest id.  Rows
    without an id come last."""
    rows = _keyed(docs)
    groups = near_duplicates.near_duplicates(_texts(rows)).select(F.col("doc_id").alias("key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    named = groups.join(rows.select("key", "doc.doc_id").distinct(), "key")
    kept = named.groupBy("component_id").agg(F.min(order).alias("first")).select("first.key")
    return rows.dropDuplicates(["key"]).join(kept, "key", "left_semi").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = _keyed(docs)
    hit = decontamination.decontaminate(_texts(rows), items).where("n_hit > 0").select(F.col("doc_id").alias("key"))
    return rows.join(hit, "key", "left_anti").select("doc.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    rows = _keyed(docs)
    taken = mixing.mix_sources(_texts(rows)).groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies"))
    mixed = rows.join(taken.where("copies > 0"), "key")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def put_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``shard``; copies of a document share it."""
    return docs.withColumn("shard", sharding.jump_shard(F.col("doc_id"), SHARDS))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_by_source),
    ("sharding", put_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
