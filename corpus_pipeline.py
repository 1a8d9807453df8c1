"""From raw documents to training tokens, in stages that each pass over all documents.

Each stage takes the documents that the one before it kept and returns
documents again, the last returns token ids.  Between stages the documents are
written as Parquet to the folder that ``spark.checkpoint.dir`` names, so a lost
executor costs no more than the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.llm import byte_pairs, leakage, near_copies, secret_scan, toxicity
from glowgrid.llm.tables import stored
from glowgrid.sources.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    model = toxicity.train_from_labels(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that quote a benchmark item."""
    return leakage.without_passages(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the documents; all documents stay."""
    found = secret_scan.findings(docs)
    return secret_scan.masked(docs, secret_scan.train(found.withColumn("label", secret_scan.marked())))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and how many there are."""
    encoded = byte_pairs.encode(docs.select("doc_id", "text"), byte_pairs.vocabulary_text(None, "byte_bpe_50k.json"))
    return encoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
