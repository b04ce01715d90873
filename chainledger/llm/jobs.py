"""Each operator applied to its whole table; every function takes ``(spark, base_folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm import (
    bpe, byte_bpe, centroids, inner_products, language, licences, near_duplicates, neighbours, packing, pages, private_data,
    toxicity, whitening)
from chainledger.llm.batches import sample_of_each


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in all documents, by paragraph."""
    return licences.scan(table(spark, base, "documents"))


def bpe_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, of every document."""
    return bpe.encode_documents(table(spark, base, "documents"), bpe.word_vocabulary())


def private_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds personal data, plain or disguised."""
    return private_data.find(table(spark, base, "documents"))


def held_out() -> F.Column:
    """Documents whose labels are never learnt from, so that scores can be judged on them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """The probability that a document is toxic, for every document."""
    documents = table(spark, base, "documents")
    examples = toxicity.labelled_texts(documents, table(spark, base, "labels").filter(~held_out()))
    return toxicity.score(documents, examples).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract(table(spark, base, "pages"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(table(spark, base, "documents"), packing.byte_vocabulary())


def language_model(documents: DataFrame) -> tuple:
    """The trigram model, fitted on a bounded sample of the documents of each known language."""
    known = sample_of_each(documents.select("doc_id", "text", "lang").filter("text is not null and lang is not null"),
                           "lang", "doc_id", language.TRAINING_ROWS)
    return language.fit(known.select("text", "lang"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, from its text and its source."""
    documents = table(spark, base, "documents")
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), "text", F.lit(None).cast("string").alias("declared"),
                            F.col("source").alias("address"))
    return language.identify(rows, language_model(documents)).withColumnRenamed("id", "doc_id")


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every page, from its text, its markup, its address and its host."""
    rows = table(spark, base, "pages").select(
        F.col("page_id").cast("long").alias("id"),
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"),
        F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([a-z]+)""", 1).alias("declared"), F.col("url").alias("address"))
    return language.identify(rows, language_model(table(spark, base, "documents"))).withColumnRenamed("id", "page_id")


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates.classes(table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """About the ten nearest vectors of every hundredth vector."""
    return neighbours.search(table(spark, base, "embeddings"), every=100, k=10)


def largest_inner_products(spark: SparkSession, base: str) -> DataFrame:
    """Exactly the twenty vectors with the largest inner product for every twentieth vector."""
    return inner_products.search(table(spark, base, "embeddings"), every=20, k=20)


def centroid_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The one of sixteen centroids that each vector of 64 components ends at."""
    return centroids.cluster(table(spark, base, "embeddings"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every vector on the eight leading principal components, at unit variance; deviations must fit 64 bits."""
    return whitening.whiten(table(spark, base, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def byte_bpe_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count, and digests of the byte-level ids and of the decoded bytes, of every document."""
    return byte_bpe.encode_documents(table(spark, base, "documents"), byte_bpe.rank_file())
