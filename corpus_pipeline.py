"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote.  All but the last return the
columns of ``documents``::

    from corpus_pipeline import run
    sequences = run(spark, "s3://bucket/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm import jobs, language, near_duplicates, packing, private_data, toxicity
from chainledger.llm.batches import stored



def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` isn't among the rejected ones."""
    return docs.join(stored(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language the model knows, empty ones among them."""
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.lit(None).cast("string").alias("declared"), F.col("source").alias("address"))
    unknown = language.identify(rows, jobs.language_model(docs)).filter(F.col("language") == language.UNKNOWN)
    return without(docs, unknown.withColumnRenamed("id", "doc_id"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    labels = jobs.table(spark, sf_dir, "labels").filter(~jobs.held_out())
    toxic = toxicity.score(docs, toxicity.labelled_texts(docs, labels)).filter("score >= 0.5")
    return without(docs, toxic)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    return without(docs, near_duplicates.classes(docs).filter("doc_id != class_id"))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows."""
    return private_data.mask(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the remaining documents in training sequences."""
    return packing.pack(docs, packing.byte_vocabulary())


STAGES = [
    ("language", identify_language),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, each written as Parquet and read by the next."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
