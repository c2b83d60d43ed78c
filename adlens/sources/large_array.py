"""Loader for one JSON array that is too large for any single task.

Spark reads the file in ranges that end at commas, and each range is cut into
pieces of a few megabytes. A comma separates two elements only if it is outside
strings and nested values, which depends on everything before it. So each piece
first reports how it changes that state: how many quotes it has and, for either
case of starting inside or outside a string, how the depth changes and how many
commas it has at its lowest depth. Added up in order, these few numbers per
piece tell every piece the state and the element number it starts with, and all
pieces are then split at the same time. Only elements that cross the end of a
piece are put together from parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.session import materialize, ship_package
from adlens.sources.feed import InvalidFilesError, allow_duplicate_json_keys, judge_elements, parse_one
from adlens.sources.records import RecordType

PIECE_BYTES = 8 << 20
SLICE_BYTES = 1 << 18  # bytes of a piece looked at together
_BOM = b"\xef\xbb\xbf"
_CHANGE = "struct<deeper:bigint,lowest:bigint,commas:bigint>"
_PIECES = f"start bigint, piece int, bytes bigint, quotes bigint, outside {_CHANGE}, inside {_CHANGE}, data binary"


def structure(data: bytes, inside: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The structure of a piece, a slice at a time, as the arrays are many times larger than the text.

    For each slice: where it starts, its bytes as numbers, which of them are
    outside strings, and the depth behind each. ``inside`` tells whether the
    piece starts inside a string. Depth is counted from the start of the piece.
    """
    start, level = 0, 0
    while start < len(data):
        end = min(start + SLICE_BYTES, len(data))
        while end < len(data) and data[end - 1] == ord("\\"):
            end += 1  # backslashes stay with what they escape
        codes = np.frombuffer(data, np.uint8, end - start, start)
        quotes = codes == ord('"')
        slashes = codes == ord("\\")
        if slashes.any():
            # a quote behind an odd number of backslashes is part of the string
            places = np.arange(len(codes))
            last_other = np.maximum.accumulate(np.where(slashes, -1, places))
            at = np.flatnonzero(quotes[1:]) + 1
            quotes[at[(at - 1 - last_other[at - 1]) % 2 == 1]] = False
        outside = (np.cumsum(quotes) + inside) % 2 == 0
        outside &= ~quotes
        opens, closes = (codes == ord("[")) | (codes == ord("{")), (codes == ord("]")) | (codes == ord("}"))
        depth = np.cumsum(np.where(outside, opens.astype(np.int64) - closes, 0)) + level
        yield start, codes, outside, depth
        start, level, inside = end, int(depth[-1]), bool((np.count_nonzero(quotes) + inside) % 2)


def _change(data: bytes, inside: bool) -> dict[str, int | None]:
    deeper, lowest, commas = 0, None, 0
    for _, codes, outside, depth in structure(data, inside):
        at_commas = depth[outside & (codes == ord(","))]
        deeper = int(depth[-1])
        if len(at_commas):
            low = int(at_commas.min())
            if lowest is None or low < lowest:
                lowest, commas = low, 0
            commas += int((at_commas == lowest).sum())
    return {"deeper": deeper, "lowest": lowest, "commas": commas}


def _quotes(data: bytes) -> int:
    """Whether a piece switches between inside and outside of strings: 1 or 0."""
    without = data.replace(b"\\\\", b"").replace(b'\\"', b"")
    return without.count(b'"') % 2


def _read_pieces(spark: SparkSession, path: str, piece_bytes: int) -> DataFrame:
    """The file in pieces, each with the comma before it, and how each changes the state."""
    schema = pa.schema([
        ("start", pa.int64()), ("piece", pa.int32()), ("bytes", pa.int64()), ("quotes", pa.int64()),
        *[(name, pa.struct([("deeper", pa.int64()), ("lowest", pa.int64()), ("commas", pa.int64())])) for name in ("outside", "inside")],
        ("data", pa.binary()),
    ])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, piece, parts, held = None, 0, [], 0

        def close() -> pa.RecordBatch:
            data = b",".join(parts)
            row = {"start": start, "piece": piece, "bytes": len(data), "quotes": _quotes(data), "outside": _change(data, False), "inside": _change(data, True), "data": data}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for own_start, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if parts and (own_start != start or held >= piece_bytes):
                    yield close()
                    piece, parts, held = piece + 1, [], 0
                if own_start != start:
                    start, piece = own_start, 0
                if not parts and (start or piece):
                    parts.append(b"")  # the comma before the piece
                parts.append(text)
                held += len(text) + 1
        if parts:
            yield close()

    rows = spark.read.option("lineSep", ",").text(path)
    return rows.select("_metadata.file_block_start", F.col("value").cast("binary")).mapInArrow(join, _PIECES)


def _starting_states(pieces: DataFrame) -> DataFrame:
    """For each piece whether it starts inside a string, at which depth, and behind how many elements."""
    # a few numbers for each piece, so one task can add them up
    before = Window.orderBy("start", "piece").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0))
    states = pieces.select("start", "piece", "quotes", "outside", "inside").withColumn("quoted", so_far(F.col("quotes")) % 2 == 1)
    states = states.select("start", "piece", "quotes", "quoted", F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside")).alias("own"))
    states = states.withColumn("depth", so_far(F.col("own.deeper")))
    commas = F.when(F.col("depth") + F.col("own.lowest") == 1, F.col("own.commas")).otherwise(0)
    return states.withColumn("commas", commas).withColumn("before", so_far(F.col("commas")))


def _split(pieces: DataFrame) -> DataFrame:
    """(number, start, piece, text, whole) for the parts of the array: 0 is what stands before it, 1 the first element."""

    def found(row: dict, first: int, texts: list[bytes], whole: list[bool]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(np.arange(first, first + len(texts))), pa.array([row["start"]] * len(texts)), pa.array([row["piece"]] * len(texts), pa.int32()), pa.array(texts, pa.binary()), pa.array(whole)],
            ["number", "start", "piece", "text", "whole"],
        )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                data, done, number = row["data"], 0, row["before"] + (row["start"] > 0 or row["piece"] > 0)
                whole = False  # what stands before the first cut began in an earlier piece
                for offset, codes, outside, depth in structure(data, row["quoted"]):
                    depth = depth + row["depth"]
                    ends = outside & (((codes == ord(",")) & (depth == 1)) | ((codes == ord("[")) & (depth == 1)) | ((codes == ord("]")) & (depth == 0)))
                    cuts = (np.flatnonzero(ends) + offset).tolist()
                    if cuts:
                        texts = [data[a:b] for a, b in zip([done, *[cut + 1 for cut in cuts]], cuts)]
                        yield found(row, number, texts, [whole] + [True] * (len(texts) - 1))
                        done, number, whole = cuts[-1] + 1, number + len(cuts), True
                yield found(row, number, [data[done:]], [False])

    return pieces.mapInArrow(split, "number bigint, start bigint, piece int, text binary, whole boolean")


def _blank(text: Column) -> Column:
    return text.rlike(r"\A[ \t\r\n]*\z")


def load_large_array(spark: SparkSession, path: str, kind: str, record: RecordType, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Every element of the JSON array in the file ``path``, judged as ``record``, with its position in the array.

    ``feed.accepted``, ``feed.rejects_of`` and ``feed.stats_of`` give the
    loaded rows, what was set aside, and the counts. An array that is
    malformed or cut short anywhere fails the load. The result is a written
    table; an empty array gives no rows.
    """
    ship_package(spark)
    allow_duplicate_json_keys(spark)
    size = spark.read.format("binaryFile").load(path).select("length").first()
    pieces = materialize(_read_pieces(spark, path, piece_bytes), "pieces")
    states = materialize(_starting_states(pieces), "piece-states")
    end = states.agg(F.sum("quotes").alias("quotes"), F.sum("own.deeper").alias("depth"), F.min(F.col("depth") + F.col("own.lowest")).alias("lowest"), F.sum("commas").alias("commas")).first()
    read = pieces.agg(F.sum("bytes")).first()[0] or 0
    empty = not end["commas"] and pieces.where(~_blank(F.col("data").cast("string"))).isEmpty()
    # the reader leaves out a comma at the very end, and maybe a byte-order mark
    if empty or not size or not read or size.length - read not in (0, len(_BOM)) or end["quotes"] % 2 or end["depth"] or (end["lowest"] or 1) < 1:
        raise InvalidFilesError(f"not a whole JSON array: {path}")

    parts = _split(pieces.join(states.select("start", "piece", "quoted", "depth", "before"), ["start", "piece"]).select("start", "piece", "quoted", "depth", "before", "data"))
    joined = parts.where("not whole").groupBy("number").agg(F.array_sort(F.collect_list(F.struct("start", "piece", "text"))).alias("parts"))
    joined = joined.select("number", F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["text"])).alias("text"))
    texts = parts.where("whole").select("number", "text").union(joined)
    text = F.regexp_replace(F.try_validate_utf8(F.col("text").cast("string")), "\\A\ufeff", "")
    elements = texts.select(F.lit(path).alias("data_source"), F.lit(kind).alias("kind"), F.col("number").alias("record_no"), text.alias("json"))
    count = end["commas"] + 1
    inner = F.col("record_no").between(1, count)
    if count == 1:
        inner &= ~F.coalesce(_blank(F.col("json")), F.lit(False))
    parsed = elements.select("*", *parse_one(F.col("json")))
    malformed = F.when(inner, F.col("value").isNull()).otherwise(~F.coalesce(_blank(F.col("json")), F.lit(False)))
    judged = judge_elements(parsed.withColumn("malformed", malformed).withColumn("inner", inner).drop("json"), record)
    judged = materialize(judged.where("inner or malformed").withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw"))), "elements")
    if not judged.where("malformed").isEmpty():
        raise InvalidFilesError(f"not a whole JSON array: {path}")
    return judged.drop("malformed", "inner")
