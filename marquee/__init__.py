"""marquee: ratings analytics on Spark.

Reads star ratings, a movie catalogue and a user register (typed tables or raw
``::``-delimited text drops), lays them out as partitioned and bucketed tables,
samples them by user hash bucket, aggregates them by movie, user, genre and
demographic, and recommends movies.  Every job is a function from DataFrames to
a DataFrame, so Catalyst plans the whole chain.
"""

from marquee.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
