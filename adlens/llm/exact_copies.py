"""Exact copies, found by looking up digests in a minimal perfect hash of those seen before.

The digests of earlier documents are stored in shards. A shard gives each of
its digests a slot of its own, without gaps: a digest goes to a place computed
from its bytes, and those that collide try again on the next level. The slot
holds the whole digest and the document that stays, so a lookup compares all
bytes, and a digest that is not known cannot pass for one that is. It takes
about 50 bytes for each known digest and no search.

Copies are added up by digest before anything is looked up or shuffled, so a
text that fills a third of a corpus weighs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.scratch import save
from adlens.session import ship_package

SHARD = 1 << 16  # digests in a shard, on average
COMMON = 1000  # a text is common if it makes up more than one in so many documents
NO_ID = -(1 << 63)
SLOT = np.dtype([("digest", "V32"), ("keep_id", "<i8"), ("group_size", "<i8")])
SHARDS = "shard long, levels array<int>, taken binary, slots binary"
GROUPS = "digest binary, keep_id long, group_size long"


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest goes on a level of ``size`` places."""
    first, second = digests.view("<u8").reshape(-1, 4)[:, :2].T
    return ((first + np.uint64(level) * (second | np.uint64(1))) >> np.uint64(16)) % np.uint64(size)


def assign_slots(digests: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """For each level which places are taken, and the slot of each of the distinct ``digests``, from 0 without gaps."""
    slots, levels, taken = np.empty(len(digests), np.int64), [], 0
    left = np.arange(len(digests))
    while len(left):
        places = _places(digests[left], len(levels), 2 * len(left))
        alone = np.bincount(places.astype(np.int64), minlength=2 * len(left)) == 1
        fits = alone[places]
        slots[left[fits]] = taken + (np.cumsum(alone) - 1)[places[fits]]
        taken += alone.sum()
        levels.append(alone)
        left = left[~fits]
    return levels, slots


def find_slots(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot that each digest would have, or -1; digests that were never assigned one can get any."""
    slots, taken = np.full(len(digests), -1), 0
    left = np.arange(len(digests))
    for level, alone in enumerate(levels):
        places = _places(digests[left], level, len(alone))
        fits = alone[places]
        slots[left[fits]] = taken + (np.cumsum(alone) - 1)[places[fits]]
        taken += alone.sum()
        left = left[~fits]
    return slots


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest): the SHA-256 of each whole text; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))


def groups(seen: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size): for each digest its largest doc_id and its number of documents."""
    return seen.groupBy("digest").agg(F.max(F.coalesce("doc_id", F.lit(NO_ID))).alias("keep_id"), F.count("*").alias("group_size"))


def remember(known: DataFrame) -> DataFrame:
    """A lookup table of ``known`` groups (see ``groups``), one row for each shard; write it to keep it for later documents."""
    ship_package(known.sparkSession)
    shards = max(1, known.count() // SHARD)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        own = np.frombuffer(b"".join(rows["digest"]), np.uint8).reshape(-1, 32)
        levels, places = assign_slots(own)
        slots = np.empty(len(rows), SLOT)
        slots["digest"][places] = own.view("V32").ravel()
        slots["keep_id"][places], slots["group_size"][places] = rows["keep_id"], rows["group_size"]
        return pd.DataFrame({"shard": rows["shard"][:1], "levels": [[len(level) for level in levels]], "taken": [np.packbits(np.concatenate(levels)).tobytes()], "slots": [slots.tobytes()]})

    return known.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(build, SHARDS)


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards))


def look_up(new: DataFrame, memory: DataFrame) -> DataFrame:
    """``new`` groups with known_id and known_size, the values that ``memory`` holds for the same digest, or null.

    Each shard is followed by the digests that belong to it, so a task holds
    one shard and one batch of digests at a time.
    """
    ship_package(new.sparkSession)
    shards = memory.agg(F.max("shard")).first()[0]
    shards = 1 if shards is None else shards + 1
    asked = memory.unionByName(new.withColumn("shard", _shard(shards)), allowMissingColumns=True)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, levels, slots = None, [], np.empty(0, SLOT)
        for batch in batches:
            numbers = batch.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
            for start, end in zip(cuts, cuts[1:]):
                rows = batch.slice(start, end - start)
                if rows.num_rows and rows.column("slots")[0].is_valid:
                    shard, sizes = numbers[start], rows.column("levels")[0].as_py()
                    taken = np.unpackbits(np.frombuffer(rows.column("taken")[0].as_py(), np.uint8), count=sum(sizes)).astype(bool)
                    levels, slots = np.split(taken, np.cumsum(sizes)[:-1]), np.frombuffer(rows.column("slots")[0].as_py(), SLOT)
                    rows = rows.slice(1)
                if not rows.num_rows:
                    continue
                own = np.frombuffer(b"".join(rows.column("digest").to_pylist()), np.uint8).reshape(-1, 32)
                found = find_slots(levels if shard == numbers[start] else [], own)
                known = found >= 0
                known[known] = slots["digest"][found[known]] == own.view("V32").ravel()[known]
                values = [pa.array(slots[name][found] if len(slots) else np.zeros(len(own), np.int64), mask=~known) for name in ("keep_id", "group_size")]
                yield pa.record_batch([rows.column("digest"), rows.column("keep_id"), rows.column("group_size"), *values], ["digest", "keep_id", "group_size", "known_id", "known_size"])

    ordered = asked.repartition("shard").sortWithinPartitions("shard", F.col("digest").asc_nulls_first())
    return ordered.select("shard", "levels", "taken", "slots", "digest", "keep_id", "group_size").mapInArrow(find, f"{GROUPS}, known_id long, known_size long")


def mark_copies(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for each row of ``earlier`` and ``later`` (see ``digests``).

    Of equal texts the one with the largest doc_id stays. Later documents are
    looked up among the earlier ones; those not found are grouped by
    themselves. Rows without a doc_id count, but stay only where no row of
    their text has one. Rows that share both text and doc_id share the result.
    """
    known, _ = save(groups(earlier), "known")
    memory, _ = save(remember(known), "memory")
    found, _ = save(look_up(groups(later), memory), "found")
    again = found.where("known_id is not null").select("digest", F.greatest("keep_id", "known_id").alias("keep_id"), (F.col("group_size") + F.col("known_size")).alias("group_size"))
    new = found.where("known_id is null").select("digest", "keep_id", "group_size")
    copies, _ = save(again.union(new).union(known.join(again, "digest", "left_anti")).where("group_size > 1"), "copies")

    seen = earlier.union(later)
    # fewer than COMMON texts are common: these are broadcast, and only other documents are shuffled
    common = F.broadcast(copies.where(F.col("group_size") > seen.count() // COMMON))
    marked = seen.join(common, "digest").unionByName(seen.join(common, "digest", "left_anti").join(copies, "digest", "left"))
    keep = F.nullif(F.coalesce("keep_id", "doc_id"), F.lit(NO_ID))
    return marked.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "digest")
