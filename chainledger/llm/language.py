"""Language identification by fusing several kinds of evidence.

For each row, Bayes' rule combines the likelihood of the text under a model of
letter trigrams, the language that the markup declares, the language that the
address suggests, and a prior for the host.  Host priors are counts from a
grouped aggregation, smoothed towards the host's domain and that towards the
whole table.  How far declarations and addresses are trusted is also counted.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainledger.llm.batches import map_columns, salted_join
from chainledger.session import cut_lineage

#: Labelled texts of each language that the trigram model is fitted on.
TRAINING_ROWS = 1000
#: The class of texts that look like none of the known languages.
UNKNOWN = "und"
BUCKETS = 1 << 15
#: Weight of one trigram's evidence; neighbours overlap, so they aren't independent.
TRIGRAM_WEIGHT = 0.2
#: Rows of its parent that a host's prior is smoothed with.
PRIOR_ROWS = 20.0
#: Languages that country suffixes of addresses suggest.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en",
            "ie": "en", "it": "it", "pt": "pt", "br": "pt", "nl": "nl", "pl": "pl"}


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(1 << 16)])


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram around each character (0: not a letter), and where each text starts."""
    lowered = [t.lower() + "\n\n" for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in lowered])[:-1]]).astype(np.int64)
    codes = np.frombuffer(("\n" + "".join(lowered) + "\n").encode("utf-32-le"), np.uint32)
    codes = np.where(_letters()[codes & 0xFFFF], codes, 0)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    buckets = (mixed * np.uint32(0x27D4EB2F) >> np.uint32(17)) | np.uint32(1)
    return np.where(codes[1:-1] != 0, buckets, 0).astype(np.int32), starts


def fit(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Log-probability of each trigram bucket by language, from rows ``(text, language)``."""
    counts: dict[str, np.ndarray] = {}
    for text, language in examples.toLocalIterator():
        seen = np.bincount(trigrams([text or ""])[0], minlength=BUCKETS)
        counts[language] = counts.get(language, 0) + seen
    names = sorted(counts)
    table = np.array([counts[n] for n in names], float).reshape(len(names), BUCKETS) + 0.05
    table = np.log(table / table.sum(axis=1, keepdims=True)) if names else table
    table = np.vstack([table, np.full(BUCKETS, -math.log(BUCKETS / 2))])
    table[:, 0] = 0
    return [*names, UNKNOWN], table.astype(np.float32)


def _argmax(names: list[str], scores: list[Column]) -> Column:
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return F.coalesce(*(F.when(s == best, F.lit(n)) for n, s in zip(names, scores)), F.lit(UNKNOWN))


def _trust(scored: DataFrame, evidence: str, names: list[str]) -> list[Column]:
    """log P(evidence | language) for each language, counted over all rows (a table of at most |names|^2 numbers)."""
    counts = {(r[0], r[1]): r[2] for r in scored.groupBy(evidence, "top").count().collect()}
    values = sorted({v for v, _ in counts})
    out = []
    for name in names:
        total = sum(counts.get((v, name), 0) for v in values) + len(values)
        pairs = [x for v in values for x in (F.lit(v), F.lit(math.log((counts.get((v, name), 0) + 1) / total)))]
        out.append(F.create_map(*pairs)[F.col(evidence)] if pairs else F.lit(0.0))
    return out


def identify(rows: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Most likely language of each row ``(id, text, declared, address)``.

    ``declared`` is the markup's language code and ``address`` a URL or the
    name of a source; either may be null.  A null or empty text has only the
    other evidence and is ``und`` where its letters decide nothing.  Returns
    ``id, language, confidence, text_language, letters``, a row for each input
    row.
    """
    names, table = model
    columns = [f"s{k}" for k in range(len(names))]
    host = F.coalesce(F.lower(F.regexp_extract("address", r"^[a-zA-Z]+://([^/:?#]+)", 1)), F.lit(""))
    path = F.lower(F.regexp_extract("address", r"^[a-zA-Z]+://[^/]+/([a-zA-Z]{2})(?:[/?#]|$)", 1))
    suffix = F.create_map(*(F.lit(x) for pair in SUFFIXES.items() for x in pair))[F.regexp_extract(host, r"\.([a-z]+)$", 1)]
    known = lambda c: F.when(c.isin(*names), c).otherwise(F.when(c == "", "").otherwise("other"))
    evidence = rows.select(
        "id", "text", known(F.lower(F.substring(F.coalesce("declared", F.lit("")), 1, 2))).alias("declared"),
        known(F.coalesce(F.when(path.isin(*names), path), suffix, F.lit(""))).alias("marker"),
        F.when(host != "", host).otherwise(F.coalesce("address", F.lit(""))).alias("host"))

    def score(ids: list, texts: list, declared: list, marker: list, hosts: list) -> dict:
        out = {"id": ids, "declared": declared, "marker": marker, "host": hosts, "letters": []} | {c: [] for c in columns}
        first = 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size + len(texts[last] or "") < 1_000_000):
                size += len(texts[last] or "")
                last += 1
            buckets, starts = trigrams([t or "" for t in texts[first:last]])
            out["letters"] += np.add.reduceat((buckets != 0).astype(np.int64), starts).tolist()
            for c, logs in zip(columns, table):
                out[c] += np.add.reduceat(logs[buckets], starts, dtype=np.float64).tolist()
            first = last
        return out

    scored = map_columns(evidence, score, "id long, declared string, marker string, host string, letters long, "
                         + ", ".join(f"{c} double" for c in columns))
    scored = cut_lineage(scored.withColumn("top", F.when(F.col("letters") > 0, _argmax(names, [F.col(c) for c in columns]))
                                           .otherwise(UNKNOWN)))

    # Counts of each language by host, by domain and over all.
    n = [f"n{k}" for k in range(len(names))]
    hosts = scored.groupBy("host").agg(*(F.count_if(F.col("top") == name).alias(c) for name, c in zip(names, n)))
    hosts = hosts.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
    domains = hosts.groupBy("domain").agg(*(F.sum(c).alias(f"d{c}") for c in n))
    whole = domains.agg(*(F.sum(f"d{c}").alias(c) for c in n)).first()
    total = sum(whole[c] or 0 for c in n)
    shares = [((whole[c] or 0) + 1) / (total + len(n)) for c in n]
    size, domain_size = sum((F.col(c) for c in n), F.lit(0)), sum((F.col(f"d{c}") for c in n), F.lit(0))
    priors = hosts.join(domains, "domain").select("host", *(
        F.log((F.col(c) + PRIOR_ROWS * (F.col(f"d{c}") + PRIOR_ROWS * share) / (domain_size + PRIOR_ROWS)) / (size + PRIOR_ROWS))
        .alias(f"p{k}") for k, (c, share) in enumerate(zip(n, shares))))

    declared, marker = _trust(scored, "declared", names), _trust(scored, "marker", names)
    fused = [F.col(c) * TRIGRAM_WEIGHT + F.col(f"p{k}") + declared[k] + marker[k] for k, c in enumerate(columns)]
    joined = salted_join(scored, priors, "host", "id").select(
        "id", "letters", F.col("top").alias("text_language"), *(x.alias(f"f{k}") for k, x in enumerate(fused)))
    f = [F.col(f"f{k}") for k in range(len(names))]
    best = F.greatest(*f) if len(f) > 1 else f[0]
    return joined.select("id", _argmax(names, f).alias("language"),
                         (1 / sum((F.exp(x - best) for x in f), F.lit(0.0))).alias("confidence"), "text_language", "letters")
