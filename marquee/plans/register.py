"""Apply a delivery of user lines to the user register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.regex_scan import READ_USERS_SQL, parse_users

FIELDS = ("gender", "age", "occupation", "zipcode")


def apply_user_delivery(users: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the new register to ``output_dir/users`` and the rejected lines,
    unchanged, to ``output_dir/rejected``; return the register: ``user_id, gender,
    age, occupation, zipcode, change``.

    The last line of a user (by ``line_no``) replaces their whole record, fields
    that it lacks included.  ``change`` is ``new``, ``updated`` or ``kept``; a
    record that is delivered as it was is kept.  Lines that name no user are
    rejected.  Nobody is removed, and applying a delivery again changes nothing.
    """
    base, read = output_dir.rstrip("/"), users.sparkSession.read
    parse_users(lines, keep=["line_no", "line"]).write.parquet(f"{base}/delivered")
    delivered = read.parquet(f"{base}/delivered")
    delivered.where("user_id IS NULL").select("line_no", "line").write.parquet(f"{base}/rejected")

    record = F.struct(*FIELDS)
    latest = delivered.where("user_id IS NOT NULL").groupBy("user_id").agg(F.max_by(record, "line_no").alias("new"))
    both = users.select("user_id", record.alias("old")).join(latest, "user_id", "full")
    change = F.when(F.col("old").isNull(), "new").when(
        F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old")), "updated"
    )
    both.select(
        "user_id", F.coalesce("new", "old").alias("record"), F.coalesce(change, F.lit("kept")).alias("change")
    ).select("user_id", "record.*", "change").write.parquet(f"{base}/users")
    return read.parquet(f"{base}/users")


_LINES = READ_USERS_SQL.replace("SELECT ", "SELECT line_no, ", 1)

APPLY_USER_DELIVERY_SQL = f"""
WITH d AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM ({_LINES}) WHERE user_id IS NOT NULL),
n AS (SELECT * FROM d WHERE rn = 1)
SELECT n.user_id, n.gender, n.age, n.occupation, n.zipcode,
       CASE WHEN u.user_id IS NULL THEN 'new'
            WHEN (n.gender, n.age, n.occupation, n.zipcode) IS DISTINCT FROM (u.gender, u.age, u.occupation, u.zipcode) THEN 'updated'
            ELSE 'kept' END AS change
FROM n LEFT JOIN users u ON u.user_id = n.user_id
UNION ALL
SELECT user_id, gender, age, occupation, zipcode, 'kept' FROM users WHERE user_id NOT IN (SELECT user_id FROM n)
"""
