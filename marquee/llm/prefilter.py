"""Leave out rows that have no partner in a join before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 8 MB, whatever the number of values.
MAP_BITS = 1 << 26


def likely_among(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """All rows whose ``column`` is a value of the only column of ``values``, and a
    few others.  Null is no value.

    The values are marked in a bit map of ``MAP_BITS`` bits that every task gets, so
    ``rows`` are filtered where they are read.  Rows whose value shares a bit with
    another pass too, the more the fuller the map; an exact join must follow.
    """
    place = F.pmod(F.xxhash64(values.columns[0]), F.lit(MAP_BITS))
    marked = values.dropna().select(F.bitmap_bucket_number(place).alias("map_no"), F.bitmap_bit_position(place).alias("bit"))
    maps = marked.groupBy("map_no").agg(F.bitmap_construct_agg("bit").alias("map"))

    own = F.pmod(F.xxhash64(rows[column]), F.lit(MAP_BITS))
    bit = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring(maps["map"], (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(maps), F.bitmap_bucket_number(own) == maps["map_no"])
    return found.where(rows[column].isNotNull() & (F.getbit(byte, bit % 8) == 1)).select(*[rows[name] for name in rows.columns])
