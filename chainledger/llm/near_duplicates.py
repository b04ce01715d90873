"""Near-duplicate documents by Order MinHash and banded alignment.

A text is a sequence of five-word shingles, each labelled with how often it
occurred before.  One sketch keeps the two labelled shingles with the smallest
hashes in the order they have in the text, so it is sensitive to edits and not
only to shared shingles.  Texts that agree on all sketches of a band meet in a
bucket.  There all are aligned with one of them within a band around the
diagonal, which joins most copies; then all that no link joins yet are aligned
with each other, unless a bound shows that they differ too much.  Links of 0.8
or more join texts into classes.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainledger.llm.batches import Memo, brief_shuffles, map_columns, running, salted_join, stored
from chainledger.operators.graph import connected_components
from chainledger.session import cut_lineage

WORDS = 5
SIMILARITY = 0.8
#: Two texts with 0.8 of their shingles in common miss each other with a chance of 0.1 %.
BANDS, ROWS = 24, 3
#: Bits of a text's marks: whether an odd number of its shingles falls on each.
MARKS = 1024
#: Texts on each side of one task's share of a bucket; larger buckets are compared block by block.
BLOCK = 256

_NOT_WORD = re.compile(r"\W+")
_FACTORS = np.random.default_rng(3).integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _word(raw: str) -> int:
    """Hash of a word without its punctuation and case; 0 if nothing is left."""
    word = _NOT_WORD.sub("", raw.lower())
    return xxhash.xxh64_intdigest(word) | 1 if word else 0


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return keys ^ (keys >> np.uint64(29))


def words(text: str, memo: Memo) -> np.ndarray:
    hashes = np.array([memo[w] for w in text.split()], np.uint64)
    return hashes[hashes != 0]


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Keys of the shingles in text order, equal ones told apart by their occurrence; a shorter text is one shingle."""
    n = max(1, len(hashes) - WORDS + 1) if len(hashes) else 0
    keys = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(hashes))):
        keys = _mixed(keys * _MIX + hashes[k:k + n])
    order = np.argsort(keys, kind="stable")
    first = np.ones(n, bool)
    first[1:] = keys[order[1:]] != keys[order[:-1]]
    if not first.all():
        at = np.arange(n)
        seen = np.empty(n, np.uint64)
        seen[order] = (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64)
        keys = _mixed(keys + seen * _MIX)
    return keys


def bands(keys: np.ndarray) -> list[int]:
    """One key for each band of ordered sketches."""
    sketches = np.empty(len(_FACTORS), np.uint64)
    step = max(1, 400_000 // len(keys))
    for a in range(0, len(_FACTORS), step):
        hashes = keys[None] * _FACTORS[a:a + step, None] >> np.uint64(20)
        row = np.arange(len(hashes))
        one = hashes.argmin(1)
        hashes[row, one] = np.uint64(1 << 63)
        two = hashes.argmin(1) if len(keys) > 1 else one
        sketches[a:a + step] = _mixed(keys[np.minimum(one, two)] * _MIX + keys[np.maximum(one, two)])
    out = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        out = _mixed(out * _MIX + sketches[k::ROWS])
    return out.view(np.int64).tolist()


def marks(keys: np.ndarray) -> list[int]:
    """Texts differ in at least as many shingles as their marks differ in bits."""
    odd = np.bincount(keys % np.uint32(MARKS), minlength=MARKS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Aligned shingles over all shingles of two texts.

    Texts that are alike enough to matter never drift apart by more than the
    band, so shingles further off the diagonal don't count.
    """
    if not len(a) or not len(b):
        return 0.0
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at - to) <= (1 - SIMILARITY) * max(len(a), len(b)) / SIMILARITY + 1
    to = to[near][np.argsort(at[near])]
    if (np.diff(to) > 0).all():
        aligned = len(to)
    else:
        ends: list[int] = []  # last place of the best chain of each length
        for x in to.tolist():
            k = bisect_left(ends, x)
            ends[k:k + 1] = [x]
        aligned = len(ends)
    return aligned / (len(a) + len(b) - aligned)


def _sketched(documents: DataFrame) -> DataFrame:
    memo = Memo(_word)

    def run(ids: list, texts: list) -> dict:
        running(memo)
        out: dict = {"doc_id": ids, "same": [], "bands": []}
        for text in texts:
            hashes = words(text or "", memo)
            keys = shingles(hashes)
            out["same"].append(xxhash.xxh3_128_hexdigest(hashes.tobytes() if len(hashes) else "text:" + (text or "")))
            out["bands"].append(bands(keys) if len(keys) else [])
        return out

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id long, same string, bands array<long>")


def _shingled(documents: DataFrame) -> DataFrame:
    """``(doc_id, shingles, keys, marks)``: the shingles of each document, four bytes each, their number and their marks."""
    memo = Memo(_word)

    def run(ids: list, texts: list) -> dict:
        running(memo)
        keys = [shingles(words(t or "", memo)).astype(np.uint32) for t in texts]
        return {"doc_id": ids, "shingles": [len(k) for k in keys], "keys": [k.tobytes() for k in keys], "marks": [marks(k) for k in keys]}

    return map_columns(documents, run, "doc_id long, shingles int, keys binary, marks array<long>")


def _aligned(pairs: DataFrame, shingled: DataFrame) -> DataFrame:
    """The ``pairs`` (u, v and the components that they join) whose texts are similar enough."""
    def run(us: list, vs: list, lows: list, highs: list, a: list, b: list) -> dict:
        alike = [row for *row, x, y in zip(us, vs, lows, highs, a, b)
                 if similarity(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) >= SIMILARITY]
        return dict(zip(("u", "v", "low", "high"), zip(*alike))) if alike else {"u": [], "v": [], "low": [], "high": []}

    keys = shingled.select("doc_id", "keys")
    both = pairs.join(keys.toDF("u", "a"), "u").join(keys.toDF("v", "b"), "v")
    return map_columns(both.select("u", "v", "low", "high", "a", "b"), run, "u long, v long, low long, high long").distinct()


def _may_be_alike() -> Column:
    """False only for texts ``m`` and ``l`` whose similarity is too small.

    Texts with n shingles between them that are alike enough differ in at most
    ``n (1 - SIMILARITY) / (1 + SIMILARITY)`` of them, and their marks differ in
    no more bits than that.
    """
    a, b = F.col("m.shingles"), F.col("l.shingles")
    bits = sum((F.bit_count(F.col("m.marks")[k].bitwiseXOR(F.col("l.marks")[k])) for k in range(MARKS // 64)), F.lit(0))
    return (F.least(a, b) >= SIMILARITY * F.greatest(a, b)) & (bits <= (a + b) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6)


def _pair() -> list[Column]:
    """Texts ``m`` and ``l`` and their components, each in ascending order."""
    return [F.least("m.doc_id", "l.doc_id").alias("u"), F.greatest("m.doc_id", "l.doc_id").alias("v"),
            F.least("m.component", "l.component").alias("low"), F.greatest("m.component", "l.component").alias("high")]


def _led(posted: DataFrame, parts: DataFrame, marked: DataFrame) -> DataFrame:
    """Each text with one text of each of its buckets.

    Every bucket picks its own, so a large group of copies is compared with many
    of its texts, and none of them becomes a hot key.
    """
    leads = posted.groupBy("bucket").agg(F.min_by("doc_id", F.xxhash64("doc_id", "bucket")).alias("lead"))
    pairs = posted.join(leads, "bucket").filter("doc_id != lead").select(
        F.least("doc_id", "lead").alias("u"), F.greatest("doc_id", "lead").alias("v")).distinct()
    texts = marked.join(parts, "doc_id")
    return pairs.join(texts.alias("m"), F.col("u") == F.col("m.doc_id")).join(
        texts.alias("l"), F.col("v") == F.col("l.doc_id")).filter(_may_be_alike()).select(*_pair())


def _apart(posted: DataFrame, parts: DataFrame, marked: DataFrame) -> DataFrame:
    """Every two texts of a bucket that no links join."""
    members = posted.join(parts, "doc_id")
    mixed = members.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n")).filter(
        "least < most").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    members = stored(members.join(mixed, "bucket").join(marked, "doc_id").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")), "members")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return members.withColumn("other", every).alias("m").join(
        members.withColumn("other", every).alias("l"),
        (F.col("m.bucket") == F.col("l.bucket")) & (F.col("m.block") == F.col("l.other")) & (F.col("m.other") == F.col("l.block"))
        & (F.col("m.doc_id") > F.col("l.doc_id")) & (F.col("m.component") != F.col("l.component")) & _may_be_alike()).select(*_pair())


def _joined(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts`` after ``links``; only the components that a link touches are joined, not all texts anew."""
    edges = links.select(F.col("low").alias("u"), F.col("high").alias("v")).distinct()
    ends = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    joined = connected_components(edges, ends).toDF("component", "joined")
    return stored(salted_join(parts, joined, "component", "doc_id", 4).select(
        "doc_id", F.coalesce("joined", "component").alias("component")), "components")


def _linked(posted: DataFrame, shingled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The component of each text, and the verified links, from the texts ``(bucket, doc_id)`` of each bucket.

    No two texts that met stay apart uncompared.
    """
    marked = shingled.select("doc_id", "shingles", "marks")
    parts = stored(posted.select("doc_id", F.col("doc_id").alias("component")).distinct(), "components")
    found = []
    for candidates in (_led, _apart):
        pairs = stored(candidates(posted, parts, marked).distinct(), "pairs")
        found.append(cut_lineage(_aligned(pairs, shingled)))
        if not found[-1].isEmpty():
            parts = _joined(parts, found[-1])
    return parts, found[0].unionByName(found[1])


def classes(documents: DataFrame) -> DataFrame:
    """``(doc_id, class_id, links)`` for every document; a class is named after its smallest id.

    Texts with the same words in the same order are copies whatever their case
    and punctuation.  Texts without any word, null counting as empty, are
    copies only of equal texts.  ``links`` is the number of verified links of
    the document's distinct text.  There is one row for each row of
    ``documents``; where an id has several texts, these may share its class.
    """
    with brief_shuffles(documents.sparkSession):
        return _classes(documents)


def _classes(documents: DataFrame) -> DataFrame:
    sketched = cut_lineage(_sketched(documents))
    # One row for each distinct text; copies are counted, not compared.
    texts = sketched.groupBy("same").agg(F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("t")).select("same", "t.*")
    texts = cut_lineage(texts)
    posted = texts.select("doc_id", F.posexplode("bands").alias("band", "key")).select(
        F.xxhash64("band", "key").alias("bucket"), "doc_id").distinct()
    crowded = posted.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    posted = cut_lineage(posted.join(crowded.select("bucket"), "bucket", "left_semi"))
    met = stored(posted.select("doc_id").distinct(), "met")
    shingled = stored(_shingled(documents.select(F.col("doc_id").cast("long"), "text").join(met, "doc_id", "left_semi")), "shingles")
    parts, links = _linked(posted, shingled)

    degree = links.select(F.explode(F.array("u", "v")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("links"))
    named = texts.select("same", "doc_id").join(parts, "doc_id", "left").join(degree, "doc_id", "left").select(
        "same", F.coalesce("component", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    return salted_join(sketched.select("doc_id", "same"), named, "same", "doc_id", 4).select("doc_id", "class_id", "links")
