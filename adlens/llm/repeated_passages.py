"""Removal of long passages that occur more than once in a corpus.

The corpus is read as a de Bruijn graph: its edges are windows of consecutive
words. A corpus has as many edges as words, so edges are first compacted.
Every window has an anchor, the short run of words in it with the lowest hash,
and neighbouring windows mostly share it; such a stretch of edges is a path.
Equal windows have equal anchors, so joins on anchors settle most paths whole:

* an anchor that occurs once belongs to windows that occur once;
* an anchor that is always inside the same path does not branch, and all
  edges of the path are repeated;
* only the paths of branching anchors are opened, and their edges compared
  one by one.

Places in the source documents say which edges of which document are repeated,
and words are removed there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.scratch import save
from adlens.session import ship_package

WINDOW = 35
ANCHOR = 5  # words in an anchor
KNOWN_WORDS = 1_000_000  # word hashes that a task remembers
PIECE = 1 << 20  # windows of a document handled at a time
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
SIZE_BITS = 6  # a path has fewer than 2^6 edges


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word) - (1 << 63)
        return value


_HASHES = _WordHashes()
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(count: int) -> list[np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2^64."""
    if len(_POWERS[0]) < count:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            _POWERS[i] = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(2 * count, base, np.uint64)]))
    return _POWERS


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Words:
    """The words of a text, with hashes of any stretch of them in constant time each."""

    def __init__(self, text: bytes):
        self.words = text.split()
        hashes = np.fromiter(map(_HASHES.__getitem__, self.words), np.int64, len(self.words)).view(np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(len(hashes))[0][: len(hashes)], dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """The hash of ``sizes`` words from each of ``starts``."""
        return _mixed((self.sums[starts + sizes] - self.sums[starts]) * _powers(len(self.sums))[1][starts] + np.uint64(BASE) * np.asarray(sizes, np.uint64))


def paths(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of edges, hash of the anchor and hash of all words of each path."""
    found = []
    place = np.uint64(PIECE * 2 - 1)
    for begin in range(0, len(words.words) - window + 1, PIECE):
        edges = min(PIECE, len(words.words) - window + 1 - begin)
        runs = words.hashes(np.arange(begin, begin + edges + window - ANCHOR), ANCHOR)
        lowest = (runs & ~place) | np.arange(len(runs), dtype=np.uint64)  # of equal runs, the first one
        width = window - ANCHOR + 1
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            covered += step
        at = (lowest & place).astype(np.int64)
        starts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        sizes = np.diff(np.append(starts, edges))
        found.append((starts + begin, sizes, runs[at[starts]], words.hashes(starts + begin, sizes + window - 1)))
    return tuple(np.concatenate(column) for column in zip(*found))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each row of ``docs`` (doc_id, text) without its repeated passages.

    A word is removed if it lies in ``window`` consecutive words that also
    start at any other place of the corpus, the same document included. All
    windows are judged on the texts as given. ``kept`` has the other words,
    joined by one space, as UTF-8. Null texts have no words; texts shorter
    than the window lose nothing. A repeated row is another copy of its text,
    so both lose their long passages; a null doc_id is returned as it is.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bound = window - ANCHOR + 1
    if not ANCHOR < window or bound >> SIZE_BITS:
        raise ValueError(f"a window needs {ANCHOR + 1} to {ANCHOR + (1 << SIZE_BITS) - 2} words")
    # rows are told apart by doc_id and, should that be repeated or missing, by a checksum of the text
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.hash("text"), F.lit(0)).alias("check"), "text")
    here = [F.coalesce("doc_id", F.lit(-1)).alias("doc"), F.col("check").alias("sum")]

    def path_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [[], [], [], [], []]
            for row, text in enumerate(batch.column(2).cast(pa.binary()).to_pylist()):
                words = Words(text or b"")
                if len(words.words) >= window:
                    start, size, anchor, body = paths(words, window)
                    for column, values in zip(held, (np.full(len(start), row), start << SIZE_BITS | size, anchor.view(np.int64), body.view(np.int64))):
                        column.append(values)
            if held[0]:
                rows, place, anchor, body = (np.concatenate(column) for column in held[:4])
                yield pa.record_batch([batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(place), pa.array(anchor), pa.array(body)], ["doc", "sum", "place", "anchor", "body"])

    found, _ = save(texts.select(*here, "text").mapInArrow(path_rows, "doc long, sum int, place long, anchor long, body long"), "paths")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("body").alias("low"), F.max("body").alias("high")).where("n > 1")
    # dealt out anew, a counted side lets adaptive joins split a very common anchor or edge
    anchors = anchors.selectExpr("anchor", "low <> high as branches").repartition("branches", "anchor")
    shared, _ = save(found.select("doc", "sum", "place", "anchor").join(anchors, "anchor").drop("anchor"), "shared")

    def edge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [[], [], [], []]
            for row, (text, places) in enumerate(zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("places"))):
                if places.is_valid:
                    starts = _edges(places.values.to_numpy())
                    words = Words(text)
                    first, second = words.hashes(starts, window // 2), words.hashes(starts + window // 2, window - window // 2)
                    for column, values in zip(held, (np.full(len(starts), row), starts, first.view(np.int64), second.view(np.int64))):
                        column.append(values)
            if held[0]:
                rows, start, first, second = (np.concatenate(column) for column in held)
                yield pa.record_batch([batch.column("doc").take(pa.array(rows)), batch.column("sum").take(pa.array(rows)), pa.array(start), pa.array(first), pa.array(second)], ["doc", "sum", "start", "first", "second"])

    # texts move once: each join below asks for the same exchange of them
    texts = texts.withColumns({"doc": here[0], "sum": here[1]})
    opened = shared.where("branches").groupBy("doc", "sum").agg(F.collect_list("place").alias("places"))
    edges = texts.join(opened, ["doc", "sum"], "left").mapInArrow(edge_rows, "doc long, sum int, start long, first long, second long")
    repeated = edges.groupBy("first", "second").count().where("count > 1").select("first", "second").repartition("second")
    single = edges.join(repeated, ["first", "second"]).select("doc", "sum", (F.col("start") * (1 << SIZE_BITS) + 1).alias("place"))
    covered = shared.where("not branches").select("doc", "sum", "place").union(single).groupBy("doc", "sum").agg(F.collect_list("place").alias("places"))

    def kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, places in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("places")):
                words = (text or b"").split()
                gone = np.zeros(len(words) + 1, np.int64)
                if places.is_valid:
                    place = places.values.to_numpy()
                    np.add.at(gone, place >> SIZE_BITS, 1)
                    np.add.at(gone, (place >> SIZE_BITS) + (place & (1 << SIZE_BITS) - 1) + window - 1, -1)
                stays = np.cumsum(gone)[:-1] == 0
                total.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(words if not removed[-1] else [words[i] for i in np.flatnonzero(stays).tolist()]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(covered, ["doc", "sum"], "left").mapInArrow(kept_rows, "doc_id long, n_words long, n_removed long, kept binary")


def _edges(places: np.ndarray) -> np.ndarray:
    """The start of every edge of the given paths."""
    sizes = places & ((1 << SIZE_BITS) - 1)
    return np.repeat((places >> SIZE_BITS) - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
