"""Encode and decode texts with sentencepiece vocabularies of the merge type.

Starting from single characters, an agenda holds every adjacent pair that makes a piece, ordered by
the piece's score and then from left to right; the best pair merges until none is left. Characters
outside the vocabulary become byte pieces. Each distinct segment is encoded once per worker and its
ids are compared with those of the sentencepiece library before they are used.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import Memo, map_batches

_SPACE = "▁"  # how vocabularies write a space


class PieceCodec:
    """The vocabulary of one ``.model`` file, as tables for merging and for decoding."""

    def __init__(self, path: str, check: bool = True):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.check = check
        self.rank: dict[str, tuple[float, int]] = {}
        self.byte_ids = [0] * 256
        self.text_of: list[bytes] = []
        for i in range(self.library.vocab_size()):
            piece = self.library.id_to_piece(i)
            if self.library.is_control(i):
                self.text_of.append(b"")
            elif self.library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.text_of.append(bytes([int(piece[3:5], 16)]))
            elif self.library.is_unknown(i):
                self.text_of.append(self.library.decode([i]).encode())
            else:
                self.rank[piece] = (-self.library.get_score(i), i)
                self.text_of.append(piece.replace(_SPACE, " ").encode())
        long = [p for p in self.rank if len(p) > 1]
        if any(_SPACE in p.lstrip(_SPACE) for p in long):
            self.split = re.compile(r".+", re.S)  # pieces may span words
        elif any("\n" in p for p in long):
            self.split = re.compile(rf"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
        else:
            self.split = re.compile(rf"{_SPACE}*[^{_SPACE}\n]+|{_SPACE}+|\n")
        self.segments = Memo(self._encode_segments, entry_bytes=280)
        self.begin = np.array([self.library.bos_id()], dtype="<u4").tobytes()
        self.end = np.array([self.library.eos_id()], dtype="<u4").tobytes()

    def merge(self, segment: str) -> list[int]:
        """Ids of a normalised segment."""
        rank, symbols = self.rank, list(segment)
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = []
        for i in range(size - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in rank:
                agenda.append((rank[pair][0], i, i + 1, pair))
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if symbols[left] + symbols[right] != pair or after[left] != right:
                continue  # a neighbour has merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = follower = after[right]
            if follower < size:
                before[follower] = left
                longer = pair + symbols[follower]
                if longer in rank:
                    heappush(agenda, (rank[longer][0], left, follower, longer))
            if (leader := before[left]) >= 0:
                longer = symbols[leader] + pair
                if longer in rank:
                    heappush(agenda, (rank[longer][0], leader, left, longer))
        out = []
        for symbol in symbols:
            if symbol:
                if symbol in rank:
                    out.append(rank[symbol][1])
                else:
                    out += [self.byte_ids[b] for b in symbol.encode()]
        return out

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        found = [self.merge(s) for s in segments]
        if self.check and "\n" in self.split.pattern:
            skip = len(self.library.encode("\n"))  # a line break keeps the library's own leading space apart
            wanted = self.library.encode(["\n" + s.replace(_SPACE, " ") for s in segments], num_threads=1)
            for segment, own, theirs in zip(segments, found, wanted):
                if own != theirs[skip:]:
                    raise ValueError(f"{segment!r} gives {own}, but {theirs[skip:]} in the sentencepiece library")
        return [np.array(x, dtype="<u4").tobytes() for x in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text between begin and end, as little-endian unsigned 32-bit integers."""
        parts = [self.split.findall(self.library.normalize(t)) if t else [] for t in texts]
        known = self.segments.prepare(set().union(*parts))
        return [self.begin + b"".join(map(known.__getitem__, own)) + self.end for own in parts]

    def decode(self, ids: bytes) -> str:
        """The text of ids, without the space that encoding puts before a text."""
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        data = b"".join(map(self.text_of.__getitem__, numbers))
        try:
            return data.removeprefix(b" ").decode()
        except UnicodeDecodeError:  # ids that no text gives
            return self.library.decode(numbers)


@functools.lru_cache(maxsize=4)
def codec(path: str, check: bool = True) -> PieceCodec:
    return PieceCodec(path, check)


def encode_pieces(docs: DataFrame, model: str, decode: bool = False, check: bool = True,
                  batch_bytes: int = 2_000_000) -> DataFrame:
    """Encode ``text`` by ``doc_id`` with the vocabulary at ``model``, with begin and end ids.

    Returns doc_id and ids (binary: little-endian unsigned 32-bit), and with ``decode`` also decoded,
    the text that the ids give back. One row per input row; a null text counts as empty and has the
    begin and end ids alone; an empty table gives no row; other columns are ignored. ``check``
    compares every new segment with the sentencepiece library and raises ValueError on a difference.
    """

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own, texts, start, size = codec(model, check), batch.column("text").to_pylist(), 0, 0
        for at, text in enumerate(texts):
            size += len(text or "")
            if size >= batch_bytes or at == len(texts) - 1:
                ids = own.encode([t or "" for t in texts[start:at + 1]])
                columns = [batch.column("doc_id").slice(start, at + 1 - start), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array([own.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"][:len(columns)])
                start, size = at + 1, 0

    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, run, f"doc_id {kind}, ids binary" + ", decoded string" * decode)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Decode the ``ids`` of ``encode_pieces``: doc_id and text. Null ids give an empty text."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [codec(model).decode(x or b"") for x in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                         names=["doc_id", "text"])

    source = encoded.select("doc_id", "ids")
    return map_batches(source, run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text string")
