"""SentencePiece encoding and decoding, with work shared between words that begin alike.

A text is cut into marked words: blanks become marks at the start of the next
word, and no piece reaches from one word into another. The distinct words of
a batch are sorted, which lines them up as a depth-first walk through a trie.
Each step of the forward pass keeps, for every prefix, the piece that its
segmentation ends with; a word reuses all steps of the prefix it shares with
the word before it.

The models are of the byte-pair kind, whose pieces follow from the order of
merges and not from the best sum of scores. A segmentation is the one that
merging yields exactly if merging leaves every two neighbours in it apart, so
a step picks the piece that merging leaves apart from the one before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from adlens.session import ship_package

SPACE = "▁"  # stands for a blank in pieces
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"  # of the Latin script, as ranges
KNOWN_WORDS = 300_000  # encoded words that a task remembers
CHARACTERS = 4_000_000  # of texts whose words are sorted together
ROWS = 500  # decoded together


class PieceModel:
    """A byte-pair SentencePiece model with byte fallback and no normalisation."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.scores = {self.pieces[i]: model.get_score(i) for i in plain}
        lengths: dict[str, set[int]] = {}
        for piece in self.scores:
            lengths.setdefault(piece[-3:], {1, 2}).add(len(piece))
        self.lengths = {ending: sorted(found, reverse=True) for ending, found in lengths.items()}  # of pieces, by their last characters
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.ids = {self.pieces[i]: (i,) for i in plain}
        text_of = [piece.replace(SPACE, " ").encode() if piece in self.scores else b"" for piece in self.pieces]
        for value, i in self.bytes.items():
            text_of[i] = bytes([value])
        self.text_of = pa.array(text_of, pa.binary())
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        # merging stops where no piece reaches across: at a mark, and mostly at line breaks and beside runs of letters
        inner = f"[^{SPACE}\n{LETTERS}]"
        if any(re.search(f"\n|[{LETTERS}]{inner}|{inner}[{LETTERS}]", piece) for piece in self.scores):
            self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        else:
            self.words = re.compile(f"{SPACE}*(?:[{LETTERS}]+|{inner}+)|{SPACE}+|\n")

    def merged(self, text: str) -> list[str]:
        """Pieces of ``text`` by merging: always the two neighbours whose union scores highest, from the left."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((score for score in scores if score is not None), default=None)
            if best is None:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left`` + ``right`` ends with just these two pieces; ``left`` may be empty."""
        pair = (left, right)
        if pair not in self.apart:
            if len(self.apart) > KNOWN_WORDS:
                self.apart.clear()
            self.apart[pair] = self.merged(left + right) == [piece for piece in pair if piece]
        return self.apart[pair]

    def _ids_of(self, piece: str) -> tuple[int, ...]:
        return self.ids.get(piece) or tuple(self.bytes[b] for b in piece.encode())

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each of the distinct ``words`` with its ids as 32-bit integers, in sorted order."""
        scores, apart, lengths = self.scores, self.apart, self.lengths
        last = [""]  # for each prefix of the current word, the piece it ends with
        before = ""
        for word in sorted(words):
            del last[len(commonprefix((before, word))) + 1 :]
            for end in range(len(last), len(word) + 1):
                for length in lengths.get(word[max(0, end - 3) : end], (2, 1)):
                    start = end - length
                    if start < 0:
                        continue
                    piece = word[start:end]
                    if piece in scores or length == 1:
                        fits = apart.get((last[start], piece))
                        if self.stay_apart(last[start], piece) if fits is None else fits:
                            last.append(piece)
                            break
            found, end = [], len(word)
            while end:
                found.append(self._ids_of(last[end]))
                end -= len(last[end])
            yield word, np.fromiter(chain.from_iterable(reversed(found)), np.int32).tobytes()
            before = word

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        marked = [self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.known.update(self.encode_words(set(chain.from_iterable(marked)).difference(self.known)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in marked]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that ``encode`` was given; bytes that are no UTF-8 become replacement characters."""
        first = ids.offsets[0]  # of a slice, only its own ids
        own = ids.values.slice(first.as_py(), ids.offsets[-1].as_py() - first.as_py())
        joined = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, first), self.text_of.take(own)), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.string())
        return pc.if_else(ids.is_valid(), pc.utf8_slice_codeunits(texts, 1), "")


def _portions(texts: list[str | None]) -> Iterator[list[str]]:
    """``texts`` in groups of about CHARACTERS, null ones as empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= CHARACTERS:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with a column ``ids``: the pieces of ``text`` under the model file ``model``.

    Null and empty texts have no ids. An older column ``ids`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("ids")
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType(), False))])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceModel(model)
        for batch in batches:
            done = 0
            for texts in _portions(batch.column("text").to_pylist()):
                found = encoder.encode(texts)
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))
                rows = batch.slice(done, len(texts))
                yield pa.record_batch([*rows.columns, ids], schema.names)
                done += len(texts)

    return docs.mapInArrow(of, schema)


def decode(tokens: DataFrame, model: str) -> DataFrame:
    """``tokens`` with a column ``decoded``: the text that its column ``ids`` stands for; null ids stand for an empty one.

    Texts come back exactly, except that the mark for a blank, if a text held
    it itself, comes back as a blank.
    """
    ship_package(tokens.sparkSession)
    tokens = tokens.drop("decoded")
    schema = T.StructType([*tokens.schema.fields, T.StructField("decoded", T.StringType())])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceModel(model)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                yield pa.record_batch([*rows.columns, decoder.decode(rows.column("ids"))], schema.names)

    return tokens.mapInArrow(of, schema)
