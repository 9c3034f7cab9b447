"""Runnable jobs over a folder with the tables ``documents``, ``labels``,
``pages``, ``benchmark`` and ``embeddings`` as Parquet.

Each job reads its whole tables, applies one operator with its standard
parameters and returns one row per input row, or per query and neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    collocations,
    decontamination,
    extraction,
    filter_audit,
    kneser_ney,
    language,
    mixing,
    near_duplicates,
    nearest,
    quality,
    sharding,
    url_reputation,
    warc,
)
from marquee.session import fresh_path

ALLOWED = ("org/", "com/fr/")
BLOCKED = ("example.org/es/", "example.org/en/1", "com/de/")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """One fold of the documents, by a checksum of their ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new web archives, and list what the archives hold:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``."""
    path = fresh_path(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.archived_pages(warc.read_archives(spark, path, payloads=False))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by rules and by the reputation of its host."""
    return url_reputation.judge_urls(_table(spark, data_dir, "pages"), ALLOWED, BLOCKED)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into eight shards."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"), 8)


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds:
    ``doc_id, held_out, lang_pred, score, accepted``."""
    docs = _table(spark, data_dir, "documents")
    held_out = _held_out(4, 2)
    found = language.identify_languages(docs, language.fit_language_model(docs.where(~held_out)))
    return found.select("doc.doc_id", F.col("language").alias("lang_pred"), "score", "accepted").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract_main_text(_table(spark, data_dir, "pages"), extraction.train_extractor())


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word sequences."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), n=4, percent=85)


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix with source weights 5, 2, 1, ... takes each document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: ``doc_id, n_words, n_hit, n_items,
    items_sha256, contaminated, near_item_ids``, with a digest of the sorted item
    ids."""
    found = decontamination.decontaminate(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_item_ids",
    )


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two of three folds:
    ``doc_id, held_out, score, predicted``."""
    docs, held_out = _table(spark, data_dir, "documents"), _held_out(3, 1)
    model = quality.fit_quality_model(docs, _table(spark, data_dir, "labels").where(~held_out))
    return quality.classify_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def score_document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six of seven folds:
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Pairs of words are counted, not triples, which would take more than twice the
    disk space.
    """
    docs, held_out = _table(spark, data_dir, "documents"), _held_out(7, 2)
    model = kneser_ney.train_ngram_model(docs.where(~held_out), order=2)
    return kneser_ney.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.words).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
