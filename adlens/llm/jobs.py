"""Training-data jobs over a folder of corpus tables.

Each takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``documents.parquet`` and the other tables a job names, and returns a
DataFrame. Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import centroids, contamination, exact_copies, neighbours, perplexity, pieces, repeated_passages, secret_scan, simhash, token_files, url_filter, warc
from adlens.llm.scratch import save
from adlens.session import work_dir

# Hosts and paths that a crawl may or may not use; the longest fitting rule wins.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id among its near duplicates."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=4, max_bits=4)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, and their places as ``kind:start:end``."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs)
    count = lambda kind: F.size(F.filter("found", lambda span: span.kind == kind)).cast("long")
    spans = F.array_join(F.transform("found", lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"),
    )


def quality_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that read like trusted text in their language, with their perplexity."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    return perplexity.accepted(docs, _table(spark, tables_dir, "labels")).drop("text")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its text."""
    model = _tokenizer("piece_bpe_32k.model")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    both = pieces.decode(pieces.encode(docs, model), model)
    return both.select("doc_id", F.size("ids").alias("n_ids"), (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"), "ids")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document before and after removing passages of 35 words or more that occur elsewhere too."""
    kept = repeated_passages.without_repeats(_table(spark, tables_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector, among all vectors."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), count=5)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers, names or units, and the items."""
    return contamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids, read them back, and return each document's place and checksum."""
    path = work_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, tables_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and return what the archives hold of each page."""
    path = work_dir(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    records = warc.read_archives(spark, path).where("problem is null")
    page = lambda name: F.regexp_extract(F.col("headers")[name], "page:(-?[0-9]+)", 1).try_cast("long")
    # a revisit has no payload of its own, only headers that describe it
    stored = F.col("headers")["warc-type"] == "response"
    return records.select(
        page("warc-record-id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("http")["content-length"].cast("long")).alias("payload_bytes"),
        F.when(stored, F.col("digest")).otherwise(F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"), page("warc-refers-to").alias("refers_to"),
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule that fits its url, or else by what holds for its other addresses."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_pages(_table(spark, tables_dir, "pages"), rules).drop("url")


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the one that stays of those with equal texts; the older half is remembered, the newer half looked up."""
    seen, _ = save(exact_copies.digests(_table(spark, tables_dir, "documents")), "digests")
    middle = F.lit(seen.agg(F.percentile_approx("doc_id", 0.5)).first()[0])
    older = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    marked = exact_copies.mark_copies(seen.where(older), seen.where(~older))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's cluster after five rounds with 40 centroids, and how tight the clusters are."""
    vectors = centroids.whole_vectors(_table(spark, tables_dir, "embeddings"), width=64, scale=256)
    assigned, last = centroids.cluster(vectors, centroids.draw_centroids(vectors, count=40, seed=2), rounds=5)
    digests = [(number, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()) for number, centroid in enumerate(last.tolist())]
    # a row for each centroid
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    sums = sums.withColumn("inertia", F.expr("sum(cluster_inertia) over ()"))
    return assigned.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
