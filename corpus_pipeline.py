"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept, and is written to
the cluster's shared folder before the next one starts, so a lost executor
never costs more than one stage. All but the last return the columns of the
documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import contamination, perplexity, pieces, secret_scan, simhash
from adlens.llm.scratch import save

OWN = ["doc_id", "lang", "text"]


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` as doc_id, lang, text and ``others``, so that no other column can clash with what an operator adds."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in OWN]
    return docs.select(*OWN, F.struct(F.lit(True).alias("packed"), *others).alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select(*[F.col(name) if name in OWN else F.col("others").getField(name).alias(name) for name in docs.columns])


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not read like trusted text in their language; empty ones go too."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _unpacked(perplexity.accepted(_packed(docs), labels), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest doc_id.

    Wholly equal rows become one. Documents without a doc_id stay. Of rows
    that share a doc_id but not their text, all stay if any is the first of
    its group.
    """
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    copies = groups.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copy")).where("copy")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns).distinct()


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also with other numbers, names or units."""
    leaks = contamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, access keys and long hexadecimal strings by a mark, and keep the documents."""
    found = secret_scan.find_secrets(_packed(docs).withColumn("body", F.col("text")))
    redacted = _unpacked(found.withColumn("text", secret_scan.redact(F.col("body"), F.col("found"))), docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return redacted


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its SentencePiece ids."""
    return pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text", "n_chars")


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs, _ = save(stage(spark, docs, sf_dir), "stage")
    return docs
