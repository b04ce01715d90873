"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The lexicon is learnt: word beginnings that labelled toxic texts use far more
often than clean ones, so inflected forms count too.  Features are densities of
lexicon words, how near they stand to words of address, and rates of capitals,
punctuation and disguised spelling.  An isotonic regression on rows that the
trees haven't seen turns their output into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.llm.batches import Memo, map_columns, running, sample_of_each
from chainledger.session import cut_lineage

#: Labelled rows of each kind that the lexicon and the trees are fitted on, at most.
TRAINING_ROWS = 12_000
#: Word beginnings in the lexicon, the most frequent first.
LEXICON_SIZE = 4000
#: Least ratio of an entry's share of toxic texts to its share of clean ones, as a logarithm.
LEAST_LOG_RATIO = 3.0
#: Words of address in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split())
#: Signs that stand for letters in disguised words.
DISGUISES = str.maketrans("0134578@$!|", "oieastbasil")
EDGES = ".,;:!?\"'()[]{}*#%&$-_"
NEAR = 4
FEATURES = ["log_words", "weight_density", "hit_density", "log_hits", "log_distinct", "largest_weight", "near_person",
            "disguised_hits", "disguised_words", "capitals", "exclamations", "punctuation"]


def entries(word: str) -> list[str]:
    """Lexicon entries that a lower-case word can match: itself, marked, and its beginnings."""
    return [word + "$", *(word[:k] for k in (4, 5, 6) if len(word) >= k)]


def plain(word: str) -> str:
    """A word without punctuation at its edges and in lower case."""
    return word.strip(EDGES).lower()


def undisguised(word: str) -> str:
    """``plain`` with signs inside read as letters: ``1d!ot`` becomes ``idiot``."""
    word = re.sub(r"(?<=\w)[.*_-](?=\w)", "", word.strip(".,;:?\"'()[]{}#%&-_").lower())
    return re.sub(r"(.)\1{2,}", r"\1", word.translate(DISGUISES)) if any(c.isalpha() for c in word) else word


def learn_lexicon(examples: DataFrame, halves: tuple[int, ...]) -> dict[str, float]:
    """Weight of each entry, from the rows ``(text, toxic, half)`` of the given halves."""
    def count(texts: list, toxic: list) -> dict:
        found: Counter = Counter()
        for text, mark in zip(texts, toxic):
            found[(mark, "")] += 1
            found.update((mark, e) for e in {e for w in set((text or "").split()) for e in entries(plain(w))})
        return {"toxic": [k[0] for k in found], "entry": [k[1] for k in found], "n": list(found.values())}

    counts = map_columns(examples.filter(F.col("half").isin(*halves)).select("text", "toxic"), count,
                         "toxic int, entry string, n long")
    counts = counts.groupBy("entry").agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
                                         F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
    kept = counts.filter((F.col("entry") == "") | ((F.col("bad") >= 3) & (F.col("bad") > 2 * F.col("good"))))
    rows = {r["entry"]: (r["bad"], r["good"]) for r in kept.orderBy(F.desc("bad"), "entry").limit(LEXICON_SIZE + 1).collect()}
    bad, good = rows.pop("", (0, 0))
    ratio = lambda b, g: math.log((b + 0.5) / (bad + 1)) - math.log((g + 0.5) / (good + 1))
    return {e: w for e, (b, g) in rows.items() if e != "$" and (w := ratio(b, g)) >= LEAST_LOG_RATIO}


def _features(lexicons: list[dict[str, float]]):
    """A batch function: the features of each text, with the lexicon that its row names."""
    memos: list[Memo] = []

    def word(lexicon: dict, raw: str):
        """None for most words, else (weight, disguised, of address, entry)."""
        w = plain(raw)
        weight, entry = max(((lexicon[e], e) for e in entries(w) if e in lexicon), default=(0.0, ""))
        odd = not w.isalpha() and any(c.isalpha() for c in w) and bool(re.search(r"\w[0-9@$!|*]+\w", w))
        if not weight and (odd or re.search(r"(.)\1\1", w)):
            weight, entry = max(((lexicon[e], e) for e in entries(undisguised(raw)) if e in lexicon), default=(0.0, ""))
            odd = odd or weight > 0
        person = w in SECOND_PERSON
        return (weight, odd, person, entry) if weight or odd or person else None

    def run(ids: list, texts: list, books: list) -> dict:
        if not memos:
            memos.extend(Memo(lambda raw, x=x: word(x, raw)) for x in lexicons)
        out: dict = {"doc_id": ids} | {f: [] for f in FEATURES}
        running(*memos)
        for text, book in zip(texts, books):
            words = (text or "").split()
            marked = [(k, v) for k, v in enumerate(map(memos[book].__getitem__, words)) if v]
            hits = [(k, v) for k, v in marked if v[0]]
            people = np.array([k for k, v in marked if v[2]])
            near = 0
            if hits and len(people):
                at = np.array([k for k, _ in hits])
                place = np.searchsorted(people, at)
                gap = np.minimum(np.abs(people[np.minimum(place, len(people) - 1)] - at), np.abs(at - people[np.maximum(place - 1, 0)]))
                near = int((gap <= NEAR).sum())
            signs = np.bincount(np.frombuffer((text or "").encode(), np.uint8), minlength=128)
            n, chars = max(1, len(words)), max(1, len(text or ""))
            row = (math.log1p(len(words)), sum(v[0] for _, v in hits) / n, len(hits) / n, math.log1p(len(hits)),
                   math.log1p(len({v[3] for _, v in hits})), max((v[0] for _, v in hits), default=0.0), near / n,
                   float(sum(v[1] for _, v in hits)), sum(v[1] for _, v in marked) / n, signs[65:91].sum() / chars,
                   signs[33] / chars, (signs[33:48].sum() + signs[58:65].sum()) / chars)
            for f, x in zip(FEATURES, row):
                out[f].append(float(x))
        return out

    return run


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of ``(doc_id, text, toxic, weight, half)`` from documents with a label.

    Toxic and clean rows are drawn apart, so a rare kind stays as the table
    grows; ``weight`` is the number of labels that a row stands for.
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    weights = known.groupBy("toxic").agg(F.greatest(F.lit(1.0), F.count("*") / TRAINING_ROWS).alias("weight"))
    sample = F.broadcast(sample_of_each(known, "toxic", "doc_id", TRAINING_ROWS).join(F.broadcast(weights), "toxic"))
    return cut_lineage(documents.select("doc_id", "text").join(sample, "doc_id").withColumn(
        "half", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(2)).cast("int")))


def score(documents: DataFrame, examples: DataFrame) -> DataFrame:
    """``(doc_id, score)``: the probability that each document is toxic.

    ``examples`` are labelled texts as ``labelled_texts`` returns them.  Without
    examples of both kinds every score is 0.  A null text counts as empty and
    is scored like any other; repeated rows get equal scores.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    if examples.agg(F.count_distinct("toxic")).first()[0] < 2:
        return rows.select("doc_id", F.lit(0.0).alias("score"))
    # Training rows are described with the lexicon of the other half, so that none meets words learnt from itself.
    lexicons = [learn_lexicon(examples, (1,)), learn_lexicon(examples, (0,)), learn_lexicon(examples, (0, 1))]
    schema = "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    described = map_columns(examples.select(F.col("doc_id").cast("long"), "text", "half"), _features(lexicons), schema)
    training = cut_lineage(assemble.transform(described.join(F.broadcast(examples.select("doc_id", "toxic", "weight")), "doc_id"))
                           .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(4)))
                           .select("features", F.col("toxic").cast("double").alias("toxic"), "weight", "part").coalesce(4))
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=5).fit(training.filter("part > 0"))
    likely = lambda df: trees.transform(df).withColumn("raw_score", vector_to_array("probability")[1]).drop(
        "prediction", "rawPrediction", "probability", "features")
    calibrated = IsotonicRegression(labelCol="toxic", featuresCol="raw_score", predictionCol="score", weightCol="weight").fit(
        likely(training if training.filter("part = 0").agg(F.count_distinct("toxic")).first()[0] < 2 else training.filter("part = 0")))
    everything = map_columns(rows.withColumn("book", F.lit(2)), _features(lexicons), schema)
    return calibrated.transform(likely(assemble.transform(everything))).select("doc_id", "score")
