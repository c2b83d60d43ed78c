"""Text quality by perplexity under a character n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over the characters as
they are written, in any script. It grows with the text it has seen, so it is
a table that Spark shards by n-gram and never gathers in one place. To score
documents, blocks of them look up the n-grams that they contain in one join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.scratch import remove, save, small_side
from adlens.session import ship_package

ORDER = 4
UNSEEN = 1 / 0x110000  # chance of a character about which nothing is known: one of all code points
TRUSTED_SHARE = 0.98  # share of the trusted texts of a language that its threshold accepts
BROADCAST_ROWS = 2_000_000  # trusted ids, and thresholds of languages, up to here are sent to every executor
PIECE = 1 << 20  # characters handled at a time
BLOCK = 1 << 24  # characters of the documents that look up their n-grams together
MODEL = "fold long, gram string, chance float, left float"


def _ranks(codes: np.ndarray) -> np.ndarray:
    """The place of each code among the different ones."""
    top = int(codes.max()) + 1
    if top > 1 << 24:
        return np.unique(codes, return_inverse=True)[1].astype(np.int32)
    there = np.zeros(top, bool)
    there[codes] = True
    return (np.cumsum(there, dtype=np.int32) - 1)[codes]


def text_grams(texts: Iterable[str | None], order: int = ORDER) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """The n-grams of ``texts``, a portion at a time; each text starts after blanks.

    A portion is a list of different n-grams and, for each character, which of
    them ends there and the number of its text.
    """

    def portion(parts: list[str], owners: list[int]) -> tuple[list[str], np.ndarray, np.ndarray]:
        joined = "".join(parts)
        lengths = np.array([len(part) for part in parts]) - order + 1
        # no n-gram may reach from one part into the next
        starts = np.arange(lengths.sum()) + np.repeat(np.arange(len(parts)) * (order - 1), lengths)
        chars = _ranks(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
        grams, size = chars[starts], int(chars.max()) + 1
        for i in range(1, order):
            grams = _ranks(grams.astype(np.int64) * size + chars[starts + i])
        place = np.zeros(int(grams.max()) + 1, np.int64)
        place[grams] = starts
        return [joined[i : i + order] for i in place.tolist()], grams, np.repeat(np.array(owners, np.int32), lengths)

    parts, owners, waiting = [], [], 0
    for owner, text in enumerate(texts):
        padded = " " * (order - 1) + (text or "")
        for start in range(0, len(text or ""), PIECE):
            parts.append(padded[start : start + PIECE + order - 1])
            owners.append(owner)
            waiting += len(parts[-1])
            if waiting >= PIECE:
                yield portion(parts, owners)
                parts, owners, waiting = [], [], 0
    if parts:
        yield portion(parts, owners)


def gram_counts(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """(fold, gram, n): how often each n-gram occurs in the texts of each fold, sharded by n-gram."""
    ship_package(texts.sparkSession)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch.column(0).to_numpy(zero_copy_only=False)
            for fold in np.unique(folds):
                for grams, places, _ in text_grams(batch.column(1).filter(pa.array(folds == fold)).to_pylist(), order):
                    yield pa.record_batch([pa.array(np.full(len(grams), fold)), pa.array(grams), pa.array(np.bincount(places))], ["fold", "gram", "n"])

    parts = texts.select(F.col("fold").cast("long"), "text").mapInArrow(of, "fold long, gram string, n long")
    return parts.groupBy("fold", "gram").agg(F.sum("n").alias("n"))


def _shares(counts: DataFrame) -> DataFrame:
    """(fold, context, gram, share, left): each n-gram's discounted share of its context, and what the context leaves to shorter n-grams."""
    sizes = counts.groupBy("fold").agg(*[F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4)])
    ratio = F.coalesce(F.col("n1") / F.nullif(F.col("n1") + 2 * F.col("n2"), F.lit(0)), F.lit(0.5))
    discount = lambda i: F.greatest(F.lit(0.0), F.least(F.lit(float(i)), i - (i + 1) * ratio * F.coalesce(F.col(f"n{i + 1}") / F.nullif(F.col(f"n{i}"), F.lit(0)), F.lit(0.0))))
    discounts = sizes.select("fold", *[discount(i).alias(f"d{i}") for i in (1, 2, 3)])
    taken = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    seen = counts.join(discounts, "fold").select("fold", F.expr("left(gram, length(gram) - 1)").alias("context"), "gram", "n", taken.alias("taken"))
    contexts = seen.groupBy("fold", "context").agg(F.sum("n").alias("total"), F.sum("taken").alias("taken_all"))
    return seen.join(contexts, ["fold", "context"]).select(
        "fold", "context", "gram", ((F.col("n") - F.col("taken")) / F.col("total")).alias("share"), (F.col("taken_all") / F.col("total")).alias("left")
    )


def train(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """The model of each ``fold`` of ``texts``, as (fold, gram, chance, left).

    ``chance`` is that of an n-gram's last character after the others, and
    ``left`` what the n-gram, as a context, leaves to shorter ones. Shorter
    n-grams count once for each different character before them.
    """
    levels = [save(gram_counts(texts, order), "grams")]
    for _ in range(order - 1):
        shorter = levels[-1][0].groupBy("fold", F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
        levels.append(save(shorter, "grams"))
    parts, known = [], None
    for level, _ in reversed(levels):
        shares, path = save(_shares(level), "shares")
        levels.append((shares, path))
        below = F.lit(UNSEEN)
        if known is not None:
            shorter = known.select("fold", F.col("gram").alias("shorter"), F.col("chance").alias("below"))
            shares = shares.withColumn("shorter", F.expr("substring(gram, 2)")).join(shorter, ["fold", "shorter"])
            below = F.col("below")
        known, path = save(shares.select("fold", "context", "gram", (F.col("share") + F.col("left") * below).alias("chance"), "left"), "chances")
        levels.append((known, path))
        parts += [known.select("fold", "gram", F.col("chance").cast("float")), known.select("fold", F.col("context").alias("gram"), F.col("left").cast("float")).distinct()]
    rows = texts.sparkSession.createDataFrame([], MODEL)
    for part in parts:
        rows = rows.unionByName(part, allowMissingColumns=True)
    model, _ = save(rows.groupBy("fold", "gram").agg(F.max("chance").alias("chance"), F.max("left").alias("left")), "model")
    for _, path in levels:
        remove(texts.sparkSession, path)
    return model


def _looked_up(grams: Iterable[str]) -> set[str]:
    """All entries that the chance of one of ``grams`` can depend on."""
    return {part[i:] for gram in grams for part in (gram, gram[:-1]) for i in range(len(part) + 1)}


def _costs(grams: list[str], entries: dict[str, tuple[float | None, float | None]]) -> np.ndarray:
    """The negative log probability of the last character of each of ``grams``."""

    @cache
    def chance(gram: str) -> float:
        if not gram:
            return UNSEEN
        known = entries.get(gram, (None, None))[0]
        if known is not None:
            return known
        left = entries.get(gram[:-1], (None, None))[1]
        return (1.0 if left is None else left) * chance(gram[1:])

    return -np.log(np.maximum([chance(gram) for gram in grams], 1e-12))


def with_perplexity(docs: DataFrame, model: DataFrame, fold: str, order: int = ORDER) -> DataFrame:
    """``docs`` with a column ``perplexity`` under the model that the expression ``fold`` names; null for an empty text.

    Documents are dealt into blocks. A block asks the sharded model for the
    n-grams it contains, each once, and its texts travel compressed.
    """
    ship_package(docs.sparkSession)
    blocks = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK + 1
    placed = docs.withColumn("fold of text", F.expr(fold).cast("long")).withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    text = docs.columns.index("text")
    schema = T.StructType([*docs.schema.fields, T.StructField("perplexity", T.DoubleType())])
    packed = T.StructType([T.StructField(f.name, T.BinaryType()) if f.name == "text" else f for f in placed.schema.fields])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            small = [None if t is None else zlib.compress(t.encode()) for t in batch.column(text).to_pylist()]
            yield pa.record_batch([pa.array(small, pa.binary()) if i == text else c for i, c in enumerate(batch.columns)], packed.names)

    def unpacked(rows: pa.Table | pa.RecordBatch) -> list[str | None]:
        return [None if t is None else zlib.decompress(t).decode() for t in rows.column(text).to_pylist()]

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], set[str]] = {}
        for batch in batches:
            texts, keys = unpacked(batch), list(zip(batch.column("block").to_pylist(), batch.column("fold of text").to_pylist()))
            for key in set(keys):
                for grams, _, _ in text_grams((t for t, k in zip(texts, keys) if k == key), order):
                    found.setdefault(key, set()).update(grams)
        for (block, fold), grams in found.items():
            asked = sorted(_looked_up(grams))
            yield pa.record_batch([pa.array([block] * len(asked)), pa.array([fold] * len(asked)), pa.array(asked)], ["block", "fold", "gram"])

    def score(rows: pa.Table, entries: pa.Table) -> pa.Table:
        models: dict[int, dict] = {}
        for fold, gram, chance, left in zip(*[entries.column(name).to_pylist() for name in ("fold", "gram", "chance", "left")]):
            models.setdefault(fold, {})[gram] = (chance, left)
        texts, folds = unpacked(rows), np.array(rows.column("fold of text").to_pylist())
        costs = np.zeros(len(texts))
        for fold in set(folds.tolist()):
            own = np.flatnonzero(folds == fold)
            for grams, places, owners in text_grams((texts[i] for i in own), order):
                costs[own] += np.bincount(owners, _costs(grams, models.get(fold, {}))[places], len(own))
        scores = [float(np.exp(cost / len(t))) if t else None for cost, t in zip(costs, texts)]
        columns = [pa.array(texts, pa.string()) if i == text else rows.column(i) for i in range(len(schema) - 1)]
        return pa.table([*columns, pa.array(scores, pa.float64())], schema.names)

    dealt = placed.mapInArrow(pack, packed).repartition(blocks, "block")
    entries = dealt.mapInArrow(wanted, "block long, fold long, gram string").join(model, ["fold", "gram"])
    return dealt.groupBy("block").cogroup(entries.groupBy("block")).applyInArrow(score, schema)


def accepted(docs: DataFrame, labels: DataFrame, share: float = TRUSTED_SHARE, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang and any others) that read like trusted text, with ``perplexity`` added.

    Trusted texts have quality 1 and toxic 0 in ``labels``. A language's
    threshold is the perplexity that ``share`` of its trusted texts stay
    under, each judged by a model that was trained on the other half of the
    trusted texts; the final model is trained on all. Languages without
    trusted texts, and null ones, use the threshold over all of them. Empty
    and null texts have no perplexity and are rejected. Without trusted texts
    nothing can be judged and every text that is not empty is accepted, with
    a null perplexity. Repeated rows are judged alike.
    """
    trusted = labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()
    own = docs.select("doc_id", "text", "lang").join(small_side(trusted, broadcast_rows), "doc_id", "left_semi").where("text <> ''").withColumn("half", F.expr("pmod(hash(doc_id), 2)"))
    halves = own.select("half").distinct().count()
    if not halves:
        return docs.where("text <> ''").withColumn("perplexity", F.lit(None).cast("double"))
    # model 2 is trained on everything, model 0 on half 1 and model 1 on half 0
    model = train(own.select(F.explode(F.array(1 - F.col("half"), F.lit(2))).alias("fold"), "text"))
    judged, _ = save(with_perplexity(own, model, "half" if halves == 2 else "2").select("lang", "perplexity"), "trusted")
    limit = F.percentile_approx("perplexity", share, 10_000)
    overall = judged.agg(limit).first()[0]
    by_lang = judged.where("lang is not null").groupBy("lang").agg(limit.alias("limit of lang"))
    scored = with_perplexity(docs, model, "2").join(small_side(by_lang, broadcast_rows), "lang", "left")
    return scored.where(F.col("perplexity") <= F.coalesce("limit of lang", F.lit(overall))).select(*docs.columns, "perplexity")
