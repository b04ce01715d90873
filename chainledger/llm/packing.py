"""Best-fit packing of tokenised documents into training sequences of fixed length.

A plan is made from the number of pieces of each length, at most one number
per token of capacity, so its size does not depend on the corpus.  Pieces over
a third of the capacity are matched first, largest with the largest that still
fits, at most two to a sequence; shorter pieces then go where the least room
is left over.  Each piece finds its place from its rank among the pieces of
its length.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter
from functools import cache

import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainledger.llm.batches import map_columns, running
from chainledger.llm.bpe import byte_letters
from chainledger.session import cut_lineage

CAPACITY = 2048
END_OF_DOCUMENT = 0
#: Tasks that number the pieces of one length.
SALTS = 64

#: How the vocabulary splits a text before merging bytes.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Runs without white space over this length go to the slower encoder, whose time grows less with their length.
LONG_RUN = 500


class ByteEncoder:
    """Ids of whole texts as little-endian 32-bit numbers.

    The vocabulary's ids follow the order of its merges, so they serve as the
    ranks of a faster encoder that gives the same ids.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        marks = {token.content: k for k, token in self.tokenizer.get_added_tokens_decoder().items()}
        of = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {bytes(of[c] for c in token): k for token, k in self.tokenizer.get_vocab().items() if token not in marks}
        self.fast = tiktoken.Encoding("corpus", pat_str=WORD, mergeable_ranks=ranks, special_tokens=marks)

    def text(self, text: str) -> bytes:
        if len(text) > LONG_RUN and max(map(len, text.split()), default=0) > LONG_RUN or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode(text, allowed_special="all")
        return struct.pack(f"<{len(ids)}I", *ids)


@cache
def encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def byte_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents, end each with ``END_OF_DOCUMENT`` and cut those over ``capacity``.

    All pieces of a long document but the first are full.
    """
    def cut(ids: list, texts: list) -> dict:
        running()
        e = encoder(vocabulary)
        out: dict = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32")}
        for doc_id, text in zip(ids, texts):
            tokens = e.text(text or "") + END_OF_DOCUMENT.to_bytes(4, "little")
            n = len(tokens) // 4
            start, end, piece = 0, n % capacity or capacity, 0
            while start < n:
                for k, v in zip(out, (doc_id, piece, start, end - start, zlib.crc32(tokens[4 * start:4 * end]))):
                    out[k].append(v)
                start, end, piece = end, end + capacity, piece + 1
        return out

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), cut,
                       "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Returns rows ``(length, first_rank, end_rank, per_sequence, first_sequence,
    offset)``: the pieces of that length with ranks in the range go to
    consecutive sequences, ``per_sequence`` to each, side by side from ``offset``.
    """
    left = Counter({n: c for n, c in counts.items() if c})
    # Groups of equal sequences by free room: (number of sequences, [(length, how many)]).
    rooms: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    free: list[int] = []

    def put(room: int, number: int, items: list[tuple[int, int]]) -> None:
        if room not in rooms:
            insort(free, room)
        rooms.setdefault(room, []).append((number, items))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        n = large[-1]
        fits = bisect_left(large, capacity - n + 1)
        if not fits:
            number, items = left[n], [(n, 1)]
            left[n] = 0
        elif (m := large[fits - 1]) == n:
            number, items = (left[n] // 2, [(n, 2)]) if left[n] > 1 else (1, [(n, 1)])
            if left[n] == 1 and fits > 1:
                m = large[fits - 2]
                items = [(n, 1), (m, 1)]
                left[m] -= 1
            left[n] -= number * items[0][1]
        else:
            number, items = min(left[n], left[m]), [(n, 1), (m, 1)]
            left[n] -= number
            left[m] -= number
        put(capacity - sum(a * b for a, b in items), number, items)
        large = [x for x in large if left[x]]

    for n in sorted((n for n in left if left[n]), reverse=True):
        while left[n]:
            k = bisect_left(free, n)
            if k == len(free):
                per = capacity // n
                put(capacity, -(-left[n] // per), [])
                continue
            room = free[k]
            number, items = rooms[room].pop()
            if not rooms[room]:
                del rooms[room], free[k]
            per = min(room // n, left[n])
            filled = min(number, left[n] // per)
            if number > filled:
                put(room, number - filled, items)
            put(room - per * n, filled, [*items, (n, per)])
            left[n] -= filled * per

    placed: Counter = Counter()
    rows, sequence = [], 0
    for number, items in (g for groups in rooms.values() for g in groups if g[1]):
        offset = 0
        for n, per in items:
            rows.append((n, placed[n], placed[n] + number * per, per, sequence, offset))
            placed[n] += number * per
            offset += n * per
        sequence += number
    return rows


def pack(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    A null or empty text is a document of its end mark alone; repeated rows
    are packed once for each repeat; an empty table gives no rows.
    """
    spark = documents.sparkSession
    cut = cut_lineage(pieces(documents, vocabulary, capacity).withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int")))
    # Full pieces fill a sequence each and need no rank.
    full, cut = cut.filter(F.col("length") == capacity), cut.filter(F.col("length") < capacity)
    # At most capacity x SALTS rows, whatever the size of the corpus.
    counts = cut.groupBy("length", "salt").count().collect()
    totals: Counter = Counter()
    before = []
    for row in sorted(counts):
        before.append((row["length"], row["salt"], totals[row["length"]]))
        totals[row["length"]] += row["count"]
    starts = spark.createDataFrame(before, "length long, salt int, before long")
    planned = plan(totals, capacity)
    sequences = max((sequence - (first - end) // per for _, first, end, per, sequence, _ in planned), default=0)
    places = spark.createDataFrame(
        planned,
        "length long, first_rank long, end_rank long, per long, first_sequence long, first_offset long")
    ranked = cut.withColumn("row", F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece"))).join(
        F.broadcast(starts), ["length", "salt"]).withColumn("rank", F.col("before") + F.col("row") - 1)
    p = places.withColumnRenamed("length", "of_length")
    nth = F.col("rank") - F.col("first_rank")
    packed = ranked.join(F.broadcast(p), (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("first_rank"))
                       & (F.col("rank") < F.col("end_rank"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("per"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per") * F.col("length")).cast("long").alias("offset"))
    return packed.unionByName(full.select("doc_id", "piece", "start", "length", "ids_crc32",
                                          (F.monotonically_increasing_id() + sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
