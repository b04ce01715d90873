"""Address labels from several sources, resolved to one tag per address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Source preference, best first.
SOURCE_ORDER = ["manual", "heuristic", "community"]


def address_tag_resolution(tags: DataFrame) -> DataFrame:
    """One row per lower-case address: best source, then latest time, then smallest tag; plus conflicts."""
    t = tags.withColumn("address", F.lower("address")).distinct()
    rank = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in SOURCE_ORDER]), F.col("source")),
                      F.lit(len(SOURCE_ORDER) + 1))
    best = F.min(F.struct(rank.alias("r"), (-F.unix_micros("tagged_at")).alias("t"), F.col("tag"),
                          F.col("source"), F.col("tagged_at")))
    return t.groupBy("address").agg(best.alias("b"), F.countDistinct("tag").alias("tag_count")).select(
        "address", "b.tag", "b.source", "b.tagged_at", "tag_count", (F.col("tag_count") > 1).alias("conflicting"))


ADDRESS_TAG_RESOLUTION_SQL = """
WITH t AS (SELECT DISTINCT lower(address) AS address, tag, source, tagged_at FROM address_tags)
SELECT address,
       arg_min(tag, (CASE source WHEN 'manual' THEN 1 WHEN 'heuristic' THEN 2 WHEN 'community' THEN 3 ELSE 4 END,
                     -epoch_us(tagged_at), tag)) AS tag,
       arg_min(source, (CASE source WHEN 'manual' THEN 1 WHEN 'heuristic' THEN 2 WHEN 'community' THEN 3 ELSE 4 END,
                        -epoch_us(tagged_at), tag)) AS source,
       arg_min(tagged_at, (CASE source WHEN 'manual' THEN 1 WHEN 'heuristic' THEN 2 WHEN 'community' THEN 3 ELSE 4 END,
                           -epoch_us(tagged_at), tag)) AS tagged_at,
       count(DISTINCT tag) AS tag_count, count(DISTINCT tag) > 1 AS conflicting
FROM t GROUP BY address
"""
