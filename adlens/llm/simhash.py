"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A document's fingerprint has 64 bits, taken from the hashes of its word
shingles. Two fingerprints that differ in at most ``max_bits`` bits agree
wholly on one of ``max_bits + 1`` blocks of bits, so each fingerprint goes to
one bucket per block, and links are found inside buckets. A bucket sorts its
fingerprints by Gray rank, which puts fingerprints with few differing bits
side by side, and builds a tree over the runs: a node holds the bits on which
everything below it agrees. A search adds up differences on the way down and
drops a whole group as soon as they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.components import connected_components
from adlens.llm.scratch import remove, save
from adlens.session import ship_package

BITS = 64
SEED = 42
FAN = 16  # children of a tree node
BUCKET_ROWS = 20_000  # a larger bucket is divided by further blocks of bits
SEARCH_ROWS = 1 << 18  # (fingerprint, node) pairs held at a time


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of UTF-8 ``text``: a bit is set if over half of the shingle hashes have it."""
    words = text.lower().split()  # on bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - last].tolist(), (ends[last:] - 1).tolist())]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i : i + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of each row of ``docs``; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text or b"", shingle) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, bits long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (columns doc_id and text; others are ignored).

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id reachable over links, the
    document's own included. Documents without words have fingerprint zero and
    are linked like others. Rows that repeat a doc_id keep one result row each
    and tie together whatever their texts are linked to only through their
    fingerprints. A row without a doc_id keeps its fingerprint, takes no part
    in linking and has a null component.
    """
    prints, _ = save(fingerprints(docs, shingle), "fingerprints")
    distinct, path = save(prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct")
    groups = connected_components(_links(distinct.select("bits"), max_bits, bucket_rows))
    # a component is named by its smallest fingerprint so far; it is to be named by its smallest document
    named = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
    named = named.withColumn("component", F.coalesce("component", "bits"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    of_bits, _ = save(named.join(lowest, "component").select("bits", "component_id"), "components")
    remove(docs.sparkSession, path)
    return prints.join(of_bits, "bits", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def _blocks(free: int, parts: int) -> list[int]:
    """The set bits of ``free``, divided into ``parts`` masks of neighbouring bits."""
    places = [i for i in range(BITS) if free >> i & 1]
    return [sum(1 << int(i) for i in block) for block in np.array_split(places, parts) if len(block)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _links(distinct: DataFrame, max_bits: int, bucket_rows: int) -> DataFrame:
    """Links (a, b) that connect what all pairs of ``distinct`` fingerprints within ``max_bits`` would.

    A bucket is a mask and the bits under it. Buckets above ``bucket_rows``
    are divided by the same rule on the bits not yet under the mask, so a
    dense group of fingerprints spreads over many tasks and no link is lost.
    """
    spark = distinct.sparkSession
    ship_package(spark)
    full = (1 << BITS) - 1
    masks = _blocks(full, max_bits + 1)
    pending = distinct.select("bits", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    ready = None
    while True:
        pending = pending.withColumn("shared", F.col("bits").bitwiseAND(F.col("mask")))
        crowded = pending.groupBy("mask", "shared").count().where(F.col("count") > bucket_rows).select("mask", "shared")
        crowded, path = save(crowded, "crowded")
        if crowded.isEmpty():
            remove(spark, path)
            ready = pending if ready is None else ready.union(pending)
            break
        small = pending.join(crowded, ["mask", "shared"], "left_anti").select("bits", "mask", "shared")
        ready = small if ready is None else ready.union(small)
        finer = [(_signed(m), _signed(m | block)) for m in masks for block in _blocks(full & ~m, max_bits + 1)]
        masks = sorted({fine & full for _, fine in finer})
        divided = pending.join(crowded, ["mask", "shared"], "left_semi").join(spark.createDataFrame(finer, "mask long, finer long"), "mask")
        pending, _ = save(divided.select("bits", F.col("finer").alias("mask")).distinct(), "buckets")
    placed = ready.select("mask", "shared", "bits").repartition("mask", "shared").sortWithinPartitions("mask", "shared")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _buckets(batches):
            a, b = bucket_links(bucket.view(np.uint64), max_bits)
            if len(a):
                yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return placed.mapInArrow(of, "a long, b long")


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints of each bucket, from rows sorted by bucket."""
    rest = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        cuts = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        edges = [0, *cuts.tolist()]
        for start, end in zip(edges, edges[1:]):
            if end - start > 1:
                yield rows[2, start:end]
        rest = rows[:, edges[-1] :]
    if rest.shape[1] > 1:
        yield rest[2]


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the reflected Gray sequence, where neighbours differ in one bit."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def bucket_links(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each group of distinct ``bits`` connected within ``max_bits``: its members but one, and the smallest one."""
    bits = bits[np.argsort(gray_rank(bits), kind="stable")]
    label = np.concatenate(([0], np.cumsum(np.bitwise_count(bits[1:] ^ bits[:-1]) > max_bits)))
    if label[-1]:
        tree = _tree(bits)
        step = max(1, SEARCH_ROWS // max(FAN, len(tree[-1][0])))
        for start in range(0, len(bits), step):
            asked = np.arange(start, min(start + step, len(bits)))
            label = _merge(label, *_search(tree, bits, label, asked, max_bits))
            if not label.any():
                break
    order = np.lexsort((bits, label))
    first = np.flatnonzero(np.concatenate(([True], label[order][1:] != label[order][:-1])))
    lowest = np.repeat(bits[order][first], np.diff(np.append(first, len(bits))))
    linked = bits[order] != lowest
    return bits[order][linked], lowest[linked]


def _tree(bits: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from leaves up: a pattern for each node, and the mask of bits that it shares with all below it."""
    levels = [(bits, np.full(len(bits), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN:
        pattern, mask = levels[-1]
        starts = np.arange(0, len(pattern), FAN)
        first = pattern[starts]
        differ = np.bitwise_or.reduceat((pattern ^ np.repeat(first, FAN)[: len(pattern)]) | ~mask, starts)
        levels.append((first, ~differ))
    return levels


def _search(tree: list, bits: np.ndarray, label: np.ndarray, asked: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows within ``max_bits`` whose labels differ, one for each pair of labels at least."""
    below = [label]  # the label of all leaves under a node, or -1
    for _ in tree[1:]:
        starts = np.arange(0, len(below[-1]), FAN)
        low, high = np.minimum.reduceat(below[-1], starts), np.maximum.reduceat(below[-1], starts)
        below.append(np.where(low == high, low, -1))
    top = len(tree) - 1
    width = len(tree[top][0])
    stack = [(top, np.repeat(asked, width), np.tile(np.arange(width), len(asked)), None, None)]
    found_a, found_b = [], []
    while stack:
        level, row, node, known, differences = stack.pop()
        pattern, mask = tree[level]
        fresh = mask[node] if known is None else mask[node] & ~known
        count = np.bitwise_count((bits[row] ^ pattern[node]) & fresh).astype(np.int16)
        count = count if differences is None else count + differences
        keep = (count <= max_bits) & (below[level][node] != label[row])
        row, node, count = row[keep], node[keep], count[keep]
        if not level:
            pairs = np.unique(np.stack([label[row], label[node]]), axis=1)
            found_a.append(pairs[0])
            found_b.append(pairs[1])
            continue
        children = len(tree[level - 1][0])
        for start in range(0, len(row), SEARCH_ROWS // FAN):
            part = slice(start, start + SEARCH_ROWS // FAN)
            child = (node[part, None] * FAN + np.arange(FAN)).ravel()
            there = child < children
            stack.append((level - 1, np.repeat(row[part], FAN)[there], child[there], np.repeat(mask[node[part]], FAN)[there], np.repeat(count[part], FAN)[there]))
    return np.concatenate(found_a or [label[:0]]), np.concatenate(found_b or [label[:0]])


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups ``a`` and ``b``, row by row; the smaller label stays."""
    parent = np.arange(label.max() + 1)
    for x, y in zip(a.tolist(), b.tolist()):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        while parent[y] != y:
            parent[y] = y = parent[parent[y]]
        parent[max(x, y)] = min(x, y)
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return parent[label]
