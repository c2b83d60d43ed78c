"""Approximate nearest neighbours by several Hilbert orderings.

Each ordering projects the vectors to a few dimensions, shifts them, and sorts
them along a Hilbert curve, on which close points are mostly close together.
Spark sorts by ranges and cuts each ordering into blocks of equal size. A query
is compared with its own block and those around it; the results of all
orderings are merged. The more vectors there are, the farther apart neighbours
lie in each ordering, so how many blocks to look at is measured on a sample of
the queries, whose true neighbours are found among all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adlens.llm.scratch import save
from adlens.session import ship_package

ORDERINGS = 16
AXES = 12  # dimensions after projection
AXIS_BITS = 5
BLOCK = 1500  # vectors in a block
SAMPLE = 400  # queries that are compared with all vectors
RECALL = 0.95  # share of the sample's neighbours that must be within reach
SIDES = 32  # blocks whose queries meet a block in one task
APART = 1 << 32  # from the first block of an ordering to that of the next


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whose values have ``bits`` bits.

    From the highest bit down, the cube that a point lies in decides how the
    curve is turned and mirrored inside it; the cubes' numbers in Gray order
    form the key.
    """
    cells = cells.astype(np.int64)
    axes = cells.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(axes):
            high = (cells[:, axis] >> level & 1).astype(bool)
            swap = np.where(high, 0, (cells[:, 0] ^ cells[:, axis]) & low)
            cells[:, 0] ^= np.where(high, low, swap)
            cells[:, axis] ^= swap
    keys = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            parity ^= cells[:, axis] >> level & 1
            keys = keys << 1 | parity
    return keys


def usable(vector: Column) -> Column:
    """True for a vector without null or non-finite components that is not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, orderings: int = ORDERINGS, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``count`` most similar rows of ``vectors`` found.

    Both have columns vec_id and embedding; ``queries`` are rows of
    ``vectors``, and a row is not its own neighbour. The score is the cosine
    in double precision; of equal scores, smaller vec_ids come first. Vectors
    that are null, zero or hold null or non-finite components take no part,
    nor do rows without a vec_id. A shorter vector is compared as if zeros
    followed. A vec_id that is repeated with the same vector counts once.
    Copies of a vector are searched for once and share the result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    width = whole.agg(F.max(F.size("embedding"))).first()[0] or 1
    padded = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    ids = whole.select("vec_id", padded.alias("embedding")).distinct()
    # of equal vectors only the first few can be among the nearest
    place = F.row_number().over(_by("embedding", "vec_id"))
    few = ids.withColumn("place", place).where(F.col("place") <= count + 1)
    classes, _ = save(few.groupBy("embedding").agg(F.min("vec_id").alias("class"), F.array_sort(F.collect_list("vec_id")).alias("copies")), "vectors")
    asked = queries.select(F.col("vec_id").cast("long").alias("query_id")).where("query_id is not null").distinct()
    asked = asked.join(ids, asked.query_id == ids.vec_id).select("query_id", "embedding")
    asked, _ = save(asked.join(classes, "embedding").select("query_id", "class"), "queries")
    own, searched = _blocks(classes, width, orderings, block), asked.select("class").distinct()
    placed = _meetings(own, classes, searched, _reach(own, classes, searched, count))
    found = placed.groupBy("block", "side").applyInPandas(lambda rows: _nearest_in_block(rows, count), "asked long, class long, score double")
    found = found.groupBy("asked", "class").agg(F.max("score").alias("score"))
    # copies of the query's own vector are neighbours like others
    near = found.join(classes.select("class", F.explode("copies").alias("vec_id")), "class").select(F.col("asked").alias("class"), "vec_id", "score")
    near = near.withColumn("place", F.row_number().over(_by("class", F.desc("score"), "vec_id"))).where(F.col("place") <= count + 1).drop("place")
    results = asked.join(near, "class").where("vec_id <> query_id")
    return results.withColumn("rank", F.row_number().over(_by("query_id", F.desc("score"), "vec_id"))).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _by(key: str, *order: str | Column) -> WindowSpec:
    return Window.partitionBy(key).orderBy(*order)


def _blocks(classes: DataFrame, width: int, orderings: int, block: int) -> DataFrame:
    """(class, block): the block of every vector in each ordering.

    Blocks of an ordering are of about equal size and numbered in a row; the
    numbers of two orderings lie far apart, so a block holds a vector once.
    """
    axes = min(AXES, width)

    def key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(0)
        turns = [(np.linalg.qr(random.standard_normal((width, axes)))[0], random.random(axes)) for _ in range(orderings)]
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy().reshape(-1, width)
            # coordinates of unit vectors are about normal with this spread; the shift moves the cells' borders
            vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * np.sqrt(width)
            for number, (turn, shift) in enumerate(turns):
                cells = np.clip((vectors @ turn + 4 + shift) / 9 * (1 << AXIS_BITS), 0, (1 << AXIS_BITS) - 1)
                yield pa.record_batch([pa.array(np.full(len(cells), number)), pa.array(hilbert_keys(cells, AXIS_BITS)), batch.column(0)], ["ordering", "key", "class"])

    keys = classes.select("class", "embedding").mapInArrow(key_rows, "ordering long, key long, class long")
    order = ["ordering", "key", "class"]
    in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed, _ = save(keys.repartitionByRange(*order).sortWithinPartitions(*order).select("class", F.spark_partition_id().alias("part"), in_part.alias("row")), "orderings")
    # one row for each sorting task
    before = placed.groupBy("part").count().selectExpr("part", "sum(count) over (order by part) - count as before")
    each = max(1, placed.count() // orderings)  # vectors in an ordering
    place, blocks = F.col("before") + F.col("row"), -(-each // block)
    number = F.expr(f"place div {each} * {APART} + place % {each} * {blocks} div {each}")
    return placed.join(F.broadcast(before), "part").select("class", place.alias("place")).select("class", number.alias("block"))


def _reach(own: DataFrame, classes: DataFrame, asked: DataFrame, count: int) -> int:
    """How many blocks to each side must be searched to find ``RECALL`` of the nearest vectors; at least one."""
    sample = asked.orderBy(F.xxhash64("class"), "class").limit(SAMPLE)
    rows = classes.join(F.broadcast(sample), "class").select("class", "embedding").collect()
    if not rows:
        return 1
    names = np.array([row[0] for row in rows])
    units = np.array([row[1] for row in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, best = np.zeros((len(names), 0), np.int64), np.zeros((len(names), 0))
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy().reshape(-1, units.shape[1])
            scores = units @ (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).T
            others = np.broadcast_to(batch.column(0).to_numpy(), scores.shape)
            best, near = np.hstack([best, scores]), np.hstack([near, others])
            kept = np.argsort(-best, axis=1)[:, : count + 1]
            best, near = np.take_along_axis(best, kept, 1), np.take_along_axis(near, kept, 1)
        yield pa.record_batch([pa.array(np.repeat(names, near.shape[1])), pa.array(near.ravel()), pa.array(best.ravel())], ["asked", "class", "score"])

    near = classes.select("class", "embedding").mapInArrow(compare, "asked long, class long, score double").where("asked <> class")
    pairs = near.withColumn("place", F.row_number().over(_by("asked", F.desc("score"), "class"))).where(F.col("place") <= count).select("asked", "class").collect()
    wanted = own.sparkSession.createDataFrame([(int(name),) for name in {*names.tolist(), *(pair[1] for pair in pairs)}], "class long")
    blocks: dict[int, list[int]] = {}
    for name, number in own.join(F.broadcast(wanted), "class").select("class", "block").collect():
        blocks.setdefault(name, []).append(number)
    apart = [np.abs(np.subtract.outer(blocks[query], blocks[other])).min() for query, other in pairs]
    return max(1, int(np.quantile(apart, RECALL, method="higher"))) if apart else 1


def _meetings(own: DataFrame, classes: DataFrame, asked: DataFrame, reach: int) -> DataFrame:
    """(block, side, class, embedding, asks): the vectors of each block, and the queries from up to ``reach`` blocks away.

    With a long reach a block meets its queries in several portions, the
    sides, so that what one task holds does not grow with it.
    """
    step = F.explode(F.sequence(F.lit(0), F.lit(2 * reach))).alias("step")
    near = own.join(asked, "class").select("class", "block", step).select("class", (F.col("block") + F.col("step") - reach).alias("block"), F.expr(f"step div {SIDES}").alias("side"))
    there = own.select("class", "block", F.explode(F.sequence(F.lit(0), F.lit(2 * reach // SIDES))).alias("side"))
    both = there.withColumn("asks", F.lit(False)).unionByName(near.withColumn("asks", F.lit(True)))
    return both.join(classes.select("class", "embedding"), "class")


def _nearest_in_block(rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` + 1 vectors nearest to each query of a block, itself included."""
    vectors = np.stack(rows["embedding"].to_numpy())
    names, asks = rows["class"].to_numpy(), rows["asks"].to_numpy()
    lengths = np.sqrt((vectors**2).sum(axis=1))
    there = np.flatnonzero(~asks)
    found = []
    for query in np.flatnonzero(asks) if len(there) else ():
        # multiplied and added up row by row, so a pair has the same score in every block
        scores = (vectors[there] * vectors[query]).sum(axis=1) / (lengths[there] * lengths[query])
        kept = np.flatnonzero(scores >= np.partition(scores, -min(count + 1, len(scores)))[-min(count + 1, len(scores))])
        found.append(pd.DataFrame({"asked": names[query], "class": names[there[kept]], "score": scores[kept]}))
    return pd.concat(found) if found else pd.DataFrame({"asked": [], "class": [], "score": []})
