"""Stored layouts can be written again by a later application that shares the
warehouse folder but not the catalogue of the first one."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from marquee.operators import layout

folder, warehouse = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.sql.warehouse.dir", warehouse).getOrCreate())
ratings, users = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("ratings", "users"))
for _ in range(2):
    counts = {r.table_name: r.row_count for r in layout.build_layouts(spark, ratings, users).collect()}
year = layout.with_year_rated(ratings).where("year_rated IS NOT NULL").first().year_rated
batch = ratings.where(f"year(timestamp_seconds(timestamp_val)) = {year}")
assert layout.refresh_year_partitions(batch).count() == counts["ratings"]
print("stored", len(counts), counts["ratings"], counts["users"])
"""


def test_layouts_are_written_by_two_applications_in_turn(data_root, scratch_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": f"{root}:{os.environ.get('PYTHONPATH', '')}"}
    command = [sys.executable, "-c", SCRIPT, os.path.join(data_root, "sf0.001"), f"{scratch_dir}/warehouse"]
    said = []
    for _ in range(2):
        run = subprocess.run(command, env=env, cwd=scratch_dir, capture_output=True, text=True, timeout=600)
        assert run.returncode == 0, run.stderr[-2000:]
        said.append(run.stdout.strip().splitlines()[-1])
    assert said[0].startswith("stored 9 ") and said[0] == said[1]
