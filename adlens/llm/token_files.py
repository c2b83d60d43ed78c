"""Token ids of a corpus, stored in planes of bytes that compress well.

The ids of all documents, in the order of their doc_ids, form one long
sequence. It is stored in chunks of whole documents; a chunk cuts its ids into
blocks of fixed size and stores each block byte by byte: first the lowest byte
of every id, then the next one, and so on. High bytes vary little and nearly
vanish under zstandard. An index in each chunk gives the size of every plane,
so a reader can jump to any block.

Chunks are rows of a Parquet table, so Spark commits them only when their task
has succeeded, and they can live in any store that Spark writes to.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import ship_package

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20  # a chunk is closed once it has so many; one document is never divided
PLANES = 4  # bytes of an id
KNOWN_WORDS = 900_000  # encoded words that a process remembers
TEXTS = 500  # texts whose words are looked up together
ACCENTS = (b"\xcc", b"\xcd")  # first bytes of the accents that can join a letter of A-Z (U+0300 to U+037F)
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[]^_{|}~"
CHUNKS = "shard int, chunk int, first long, doc_ids array<long>, sizes array<int>, index array<int>, data binary"


class WordEncoder:
    """Ids of texts, as little-endian 32-bit integers; each distinct word is encoded once.

    Holds for tokenizers that never join text across white space or between a
    letter and punctuation, such as ``word_bpe_49k.json``, and that ignore the
    case of A-Z. Such a tokenizer composes accents before it lower-cases, so
    texts with separate accents, like those that spell out a special token,
    go to it whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        tokens = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = [*tokens, *ACCENTS]
        self.known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (encoding.ids for encoding in found)]

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of ``words``; a word with punctuation behind its last letter is put together from both."""
        joined = {}
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            if stem and stem != word and 97 <= stem[-1] <= 122:  # a to z; other letters can end in an accent once lower-cased
                joined[word] = stem, word[len(stem) :]
        plain = list(words.difference(joined).union(*joined.values()).difference(self.known))
        self.known.update(zip(plain, self._encode(plain)))
        self.known.update({word: self.known[stem] + self.known[rest] for word, (stem, rest) in joined.items()})

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each UTF-8 text."""
        for start in range(0, len(texts), TEXTS):
            portion = texts[start : start + TEXTS]
            words = [None if any(token in text for token in self.special) else text.lower().split() for text in portion]
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            self._learn(set().union(*filter(None, words)).difference(self.known))
            for text, own in zip(portion, words):
                yield self._encode([text])[0] if own is None else b"".join(map(self.known.__getitem__, own))


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; a Python process keeps it, and the words it knows, for its next tasks."""
    return _ENCODERS.get(path) or _ENCODERS.setdefault(path, WordEncoder(path))


def pack(ids: np.ndarray) -> tuple[list[int], bytes]:
    """The size of each compressed plane, block by block, and the planes."""
    packer = zstandard.ZstdCompressor(level=3)
    planes = []
    for start in range(0, len(ids), BLOCK_IDS):
        block = np.ascontiguousarray(ids[start : start + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, PLANES).T)
        planes += [packer.compress(plane.tobytes()) for plane in block]
    return [len(plane) for plane in planes], b"".join(planes)


def unpack(index: list[int], data: bytes) -> np.ndarray:
    """The ids that ``pack`` was given."""
    reader = zstandard.ZstdDecompressor()
    ends = np.cumsum([0, *index]).tolist()
    planes = [np.frombuffer(reader.decompress(data[a:b]), np.uint8) for a, b in zip(ends, ends[1:])]
    blocks = [np.stack(planes[i : i + PLANES], axis=1).ravel().view("<u4") for i in range(0, len(planes), PLANES)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode each text of ``docs`` (doc_id, text), add ``end_id``, and write all ids to the new folder ``path``.

    Documents are stored in ascending order of doc_id, those without one
    first and rows that repeat one in the order of their texts; a null text
    counts as empty. Texts are dealt out by ranges of doc_id, so each task
    writes its own part of the sequence.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk, first = TaskContext.get().partitionId(), 0, 0
        encode = encoder(tokenizer).encode
        doc_ids, parts, held = [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal chunk, first, doc_ids, parts, held
            index, data = pack(np.frombuffer(b"".join(parts), "<u4"))
            row = {"shard": shard, "chunk": chunk, "first": first, "doc_ids": doc_ids, "sizes": [len(p) // PLANES for p in parts], "index": index, "data": data}
            chunk, first, doc_ids, parts, held = chunk + 1, first + held, [], [], 0
            return pa.RecordBatch.from_pylist([row], SCHEMA)

        for batch in batches:
            texts = [text or b"" for text in batch.column(1).cast(pa.binary()).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(texts)):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                held += len(parts[-1]) // PLANES
                if held >= CHUNK_IDS:
                    yield close()
        if doc_ids:
            yield close()

    ranges = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ranges.mapInArrow(of, CHUNKS).write.parquet(path)


SCHEMA = pa.schema([
    ("shard", pa.int32()), ("chunk", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("sizes", pa.list_(pa.int32())), ("index", pa.list_(pa.int32())), ("data", pa.binary()),
])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document in ``path``: ids as little-endian 32-bit integers.

    ``start`` counts the ids of all documents before it.
    """
    ship_package(spark)
    chunks = spark.read.schema(CHUNKS).parquet(path)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, first, doc_ids, sizes, index, data = (batch.column(name)[row].as_py() for name in ("shard", "first", "doc_ids", "sizes", "index", "data"))
                raw = unpack(index, data).tobytes()
                ends = np.cumsum([0, *sizes]).tolist()
                yield pa.record_batch(
                    [pa.array([shard] * len(sizes), pa.int32()), pa.array(doc_ids, pa.int64()), pa.array([first + a for a in ends[:-1]], pa.int64()), pa.array(sizes, pa.int64()), pa.array([raw[PLANES * a : PLANES * b] for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["shard", "doc_id", "start", "n_tokens", "ids"],
                )

    docs = chunks.mapInArrow(of, "shard int, doc_id long, start long, n_tokens long, ids binary")
    # one row for each writing task: small enough to add up in order
    sizes = chunks.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    offsets = sizes.selectExpr("shard", "sum(n) over (order by shard) - n as offset")
    return docs.join(F.broadcast(offsets), "shard").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")
