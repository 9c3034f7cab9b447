"""How many users come back to rate, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.expressions import utc_month


def retention_cohorts(ratings: DataFrame) -> DataFrame:
    """Users by the month of their first rating, and how many of them rate in each
    later month: ``cohort_month, months_since, cohort_size, active_users,
    retention``.

    Any rating with a user and a time counts.  Months in which nobody of a cohort
    rates have no row.  Rows shrink to one for each user and month before a user's
    first month is sought, so a very active user weighs no more than others.
    """
    dated = ratings.where("user_id IS NOT NULL AND timestamp_val IS NOT NULL")
    active = dated.select("user_id", utc_month("timestamp_val").alias("month")).distinct()
    # A user has at most as many months as the service is old.
    months = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (
        months.select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("active_users").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention")
    )


RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(timestamp_val * 1000000)) AS DATE) AS month
           FROM ratings WHERE user_id IS NOT NULL AND timestamp_val IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY user_id),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since, n.cohort_size,
       count(*) AS active_users, count(*) / n.cohort_size AS retention
FROM a JOIN c ON a.user_id = c.user_id JOIN n ON n.cohort_month = c.cohort_month GROUP BY 1, 2, 3
"""
