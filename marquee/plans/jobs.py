"""Runnable jobs over a dataset folder.

Each job takes a session and the folder holding the source tables as Parquet
(``ratings``, ``movies``, ``users``, ``rating_lines``, ``movie_lines``,
``user_lines``), runs one analysis with its standard parameters and returns
the result DataFrame.  Jobs that store tables write them into the session's
current database; jobs that write folders put them in a new folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marquee.operators import (
    aggregates,
    analyses,
    cohorts,
    collaborative_all,
    content_all,
    evaluate,
    layout,
    learned,
    recommend,
    related,
    reports,
    sampling,
)
from marquee.plans import curation, register, user_buckets
from marquee.plans.batch import movie_stats_batch as _movie_stats_batch
from marquee.plans.report_chain import report_chain as _report_chain
from marquee.plans.sources import load_and_register_sources as _load_and_register
from marquee.plans.sources import parse_sources
from marquee.plans.tables import load_table
from marquee.session import fresh_path
from marquee.sources import catalog, delimited, regex_scan, result_tsv
from marquee.streaming import rising


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerantly read rating rows of the raw rating drop."""
    return delimited.read_delimited(_t(spark, data_dir, "rating_lines"))


# ---- analyses ------------------------------------------------------------


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.movie_genres(_t(spark, data_dir, "movies"))


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_rated_movies(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.genre_ratings(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def age_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.age_behavior(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "users"))


def gender_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.gender_activity(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "users"))


def controversial_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.controversial_movies(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def most_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.most_popular_movies(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def genre_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.genre_by_age(
        _t(spark, data_dir, "ratings"), _t(spark, data_dir, "users"), _t(spark, data_dir, "movies")
    )


def genre_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.genre_by_gender(
        _t(spark, data_dir, "ratings"), _t(spark, data_dir, "users"), _t(spark, data_dir, "movies")
    )


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.most_active_users(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "users"))


def best_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.best_genres(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def top_genres_per_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_genres_per_age(
        _t(spark, data_dir, "ratings"), _t(spark, data_dir, "users"), _t(spark, data_dir, "movies")
    )


def genre_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.genre_gender_gap(
        _t(spark, data_dir, "ratings"), _t(spark, data_dir, "users"), _t(spark, data_dir, "movies")
    )


# ---- per-movie and per-user statistics from the raw rating drop ----------


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.movie_rating_stats(_rows(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.user_activity(_rows(spark, data_dir))


def genre_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.genre_movie_counts(_t(spark, data_dir, "movie_lines"))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return aggregates.leaderboard(aggregates.movie_rating_stats(rows), aggregates.user_activity(rows))


def ranked_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.ranked_top_movies(aggregates.movie_rating_stats(_rows(spark, data_dir)))


def mean_rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.mean_rating_bands(aggregates.movie_rating_stats(_rows(spark, data_dir)))


def genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.genre_share(aggregates.genre_movie_counts(_t(spark, data_dir, "movie_lines")))


def movie_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.movie_cooccurrence(_rows(spark, data_dir))


def rising_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings as a stream of files, and rank the months' risers."""
    run = fresh_path(spark, "rising")
    # As a pattern, the path can be a table in a single file as well as a folder.
    landing = f"{data_dir.rstrip('/')}/ratings.parquet*"
    counts = rising.follow_ratings(spark, landing, f"{run}/counts", f"{run}/progress")
    return rising.rising_movies(counts, _t(spark, data_dir, "movies"))


def curate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [_t(spark, data_dir, name) for name in ("ratings", "movies", "users")]
    return curation.curate_ratings(spark, *tables, fresh_path(spark, "curated"))


def apply_user_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the raw user lines to the typed register."""
    return register.apply_user_delivery(_t(spark, data_dir, "users"), _t(spark, data_dir, "user_lines"), fresh_path(spark, "register"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_cohorts(_t(spark, data_dir, "ratings"))


# ---- recommendations -----------------------------------------------------


def recommend_collaborative_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collaborative lists for all users, worked off in ten user buckets."""
    ratings, movies = _t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies")
    return user_buckets.recommend_by_bucket(spark, ratings, movies, fresh_path(spark, "buckets"))


def recommend_content_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_all.recommend_content_all_users(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def evaluate_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hide every user's latest like, and look for it in their lists."""
    ratings, movies = _t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies")
    hidden = fresh_path(spark, "hidden-likes")
    evaluate.latest_liked(ratings, movies).write.parquet(hidden)
    return evaluate.evaluate_recommenders(ratings, movies, spark.read.parquet(hidden))


def learned_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn to predict ratings, test it, and recommend movies to every user."""
    ratings, movies = _t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies")
    return learned.learned_recommendations(ratings, movies, fresh_path(spark, "learned"))


def related_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return related.related_movies(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def user_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.user_favorites(_t(spark, data_dir, "ratings"))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.similar_users(_t(spark, data_dir, "ratings"))


def recommend_collaborative(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_collaborative(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def preferred_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.preferred_genre(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_content(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_for_users(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def recommend_collaborative_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return collaborative_all.recommend_collaborative_all_users(
        _t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies")
    )


# ---- report tables -------------------------------------------------------


def report_top_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = aggregates.movie_rating_stats(_rows(spark, data_dir))
    return reports.report_top_popular(stats, _t(spark, data_dir, "movies"))


def report_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = aggregates.movie_rating_stats(_rows(spark, data_dir))
    return reports.report_top_rated(stats, _t(spark, data_dir, "movies"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_distribution(_rows(spark, data_dir))


def top_genres_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_genres_by_votes(_rows(spark, data_dir), _t(spark, data_dir, "movies"))


def activity_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.activity_by_age(_rows(spark, data_dir), _t(spark, data_dir, "users"))


def gender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gender_summary(_rows(spark, data_dir), _t(spark, data_dir, "users"))


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_demographics(_t(spark, data_dir, "users"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_summary(_rows(spark, data_dir), _t(spark, data_dir, "movies"), _t(spark, data_dir, "users"))


# ---- stored layouts and queries on them ----------------------------------


def partition_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.partition_by_rating(_t(spark, data_dir, "ratings"))


def partition_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.partition_by_gender(_t(spark, data_dir, "users"))


def partition_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.partition_by_year(_t(spark, data_dir, "ratings"))


def bucket_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.bucket_ratings(_t(spark, data_dir, "ratings"))


def bucket_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.bucket_users(_t(spark, data_dir, "users"))


def partition_and_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.partition_and_bucket(_t(spark, data_dir, "ratings"))


def write_sorted_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.write_sorted_orc(_t(spark, data_dir, "ratings"))


def build_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.build_layouts(spark, _t(spark, data_dir, "ratings"), _t(spark, data_dir, "users"))


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    layout.partition_by_rating(_t(spark, data_dir, "ratings"))
    return layout.list_partitions(spark, "ratings_partitioned")


def layout_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    layout.partition_and_bucket(_t(spark, data_dir, "ratings"))
    return layout.layout_stats(spark, "ratings_optimized")


def reconcile_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = _t(spark, data_dir, "ratings")
    layout.partition_by_rating(ratings)
    layout.bucket_ratings(ratings)
    layout.partition_and_bucket(ratings)
    return layout.reconcile_layouts(
        spark, ratings, "ratings", ["ratings_partitioned", "ratings_bucketed", "ratings_optimized"]
    )


def count_with_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.count_with_rating(layout.partition_by_rating(_t(spark, data_dir, "ratings")))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.age_histogram(layout.partition_by_gender(_t(spark, data_dir, "users")))


def count_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.count_in_year(layout.partition_by_year(_t(spark, data_dir, "ratings")))


def bucket_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.bucket_sample(_t(spark, data_dir, "ratings"))


def bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.bucket_means(_t(spark, data_dir, "ratings"))


def demographic_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    rb = layout.bucket_ratings(_t(spark, data_dir, "ratings"))
    ub = layout.bucket_users(_t(spark, data_dir, "users"))
    return sampling.demographic_ratings(rb, ub)


def rating_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.rating_year_trend(layout.partition_by_year(_t(spark, data_dir, "ratings")))


def sampled_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.sampled_top_items(layout.partition_and_bucket(_t(spark, data_dir, "ratings"), n=8), y=8, stored_buckets=8)


# ---- readers, writers and the catalogue ----------------------------------


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return regex_scan.parse_ratings(_t(spark, data_dir, "rating_lines"))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return regex_scan.parse_movies(_t(spark, data_dir, "movie_lines"))


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return regex_scan.parse_users(_t(spark, data_dir, "user_lines"))


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited.rejected_lines(_t(spark, data_dir, "rating_lines"))


def write_result_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-movie statistics to a new folder, check that a second
    write there fails, and return the folder read back as text."""
    path = fresh_path(spark, "movie-stats")
    stats = aggregates.movie_rating_stats(_rows(spark, data_dir))
    result_tsv.write_result_tsv(stats, path)
    try:
        result_tsv.write_result_tsv(stats, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
    else:
        raise RuntimeError(f"a second write into {path} did not fail")
    return result_tsv.read_result_tsv(spark, path)


def movie_stats_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_path(spark, "movie-stats-batch")
    return _movie_stats_batch(spark, _t(spark, data_dir, "rating_lines"), f"{run}/avg_ratings", f"{run}/rejected")


def _lines(spark: SparkSession, data_dir: str):
    return (
        _t(spark, data_dir, "rating_lines"),
        _t(spark, data_dir, "movie_lines"),
        _t(spark, data_dir, "user_lines"),
    )


def load_and_register_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_and_register(spark, *_lines(spark, data_dir), fresh_path(spark, "sources"))


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the parsed drops, register them (keeping entries that already
    exist) and list them."""
    storage = fresh_path(spark, "registered")
    parsed = parse_sources(*_lines(spark, data_dir))
    locations = {name: catalog.store_table_files(df, f"{storage}/{name}") for name, df in parsed.items()}
    return catalog.register_tables(spark, locations)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.preview(_t(spark, data_dir, "movies"), 5, order_by=["movie_id"])


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.table_counts({name: _t(spark, data_dir, name) for name in ("ratings", "movies", "users")})


def report_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_chain(spark, *_lines(spark, data_dir), fresh_path(spark, "report"))
