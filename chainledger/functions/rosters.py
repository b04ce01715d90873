"""Ordered text rosters such as ``'Wallet_2 (3 txns), Wallet_10 (1 txns)'``.

A roster is one string per group, so its final size is the group's size.
It is built in two levels: entries are sorted and joined in chunks of
consecutive wallet numbers (many tasks, each bounded by the chunk size), and
only the chunk strings - not individual entries - meet in the group's task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 4096


def ordered_roster(df: DataFrame, group: list[str], number: Column, text: Column, name: str,
                   chunk: int = CHUNK) -> DataFrame:
    """Per group, ``text`` of every row joined by ', ' in ascending ``number``."""
    entries = df.select(*group, number.alias("_n"), text.alias("_t")).withColumn(
        "_chunk", F.floor(F.col("_n") / chunk))
    pieces = entries.groupBy(*group, "_chunk").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_n", "_t"))), lambda e: e["_t"]),
                     ", ").alias("_piece"))
    return pieces.groupBy(*group).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "_piece"))),
                                 lambda e: e["_piece"]), ", ").alias(name))


def roster_entry(wallet_id: Column, count: Column) -> Column:
    return F.concat(wallet_id, F.lit(" ("), count.cast("string"), F.lit(" txns)"))
