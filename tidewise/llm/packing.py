"""Pack tokenized documents into training sequences of a fixed length.

Documents become token ids; only those longer than a sequence are cut. The pieces are then packed
by vector best fit: a sequence has room for tokens, documents and attention cost (the sum of the
squared lengths, which block-diagonal attention pays), and a piece goes to the open sequence that
it leaves with the smallest residual, or to the one best aligned with it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ..session import work_dir
from .batches import balanced, map_batches, slices, tidy
from .tokens import word_tokenizer

SLICE_BYTES = 4_000_000  # of text at a time; its words and ids take several times as much
PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = 4096, end_id: int = 1,
                 batch_bytes: int = 2_000_000) -> DataFrame:
    """Cut each document's ids, followed by ``end_id``, into pieces of at most ``max_tokens``."""

    def encode(values: list[str | None]) -> list[bytes]:
        encoder = word_tokenizer(tokenizer)
        if not encoder.by_word:
            return [np.array(encoder._ids([value or ""])[0], dtype="<u4").tobytes() for value in values]
        ids = [b""] * len(values)
        for group in balanced(values, batch_bytes):
            words = [encoder.words(part) for _, part in group]
            known = encoder.ids.prepare(set().union(*words))
            for (row, _), own in zip(group, words):
                ids[row] += b"".join(map(known.__getitem__, own))
            del known  # or it would outlive a store that starts anew
        return ids

    def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, part in slices(batch.column("text"), SLICE_BYTES):
            yield cut_up(batch.column("doc_id").slice(first, len(part)), encode(part.to_pylist()))

    def cut_up(doc_ids: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
        end, size, rows = np.array([end_id], dtype="<u4").tobytes(), 4 * max_tokens, []
        for row, own in enumerate(ids):
            own += end
            rows += [(row, at // size, at // 4, len(part := own[at:at + size]) // 4, zlib.crc32(part))
                     for at in range(0, len(own), size)]
        row, piece, start, length, crc = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
            names=["doc_id", "piece", "start", "length", "ids_crc32"])

    source = docs.select("doc_id", "text")
    return map_batches(source, pieces, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {PIECE_COLUMNS}")


def vector_best_fit(lengths: np.ndarray, capacity: tuple[float, float, float],
                    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
                    rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece, by best fit under all three capacities.

    ``lengths`` descend. ``capacity`` bounds a bin's tokens, pieces and summed squared lengths. A
    piece that no bin can hold at all, even an empty one, gets a bin of its own.
    """
    top = np.array(capacity, dtype=float)
    scale = np.sqrt(np.array(weights)) / top
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1)
    least = needs[-1] if len(lengths) else top
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room, ids, used, count = np.empty((1024, 3)), np.empty(1024, np.int64), 0, 0
    for i, need in enumerate(needs):
        free = room[:used]
        fits = (free >= need).all(axis=1).nonzero()[0]
        if len(fits):
            left = free[fits] * scale
            if rule == "norm":
                left -= need * scale
                at = fits[np.einsum("ij,ij->i", left, left).argmin()]
            else:
                at = fits[(left @ (need * scale)).argmax()]
        else:
            if used == len(room):
                open_bins = (room[:used] >= least).all(axis=1)
                kept = int(open_bins.sum())
                room[:kept], ids[:kept] = room[:used][open_bins], ids[:used][open_bins]
                used = kept
                if used > len(room) // 2:
                    room, ids = np.concatenate([room, np.empty_like(room)]), np.concatenate([ids, np.empty_like(ids)])
            at, used = used, used + 1
            room[at], ids[at] = top, count
            count += 1
        bins[i], offsets[i] = ids[at], top[0] - room[at, 0]
        room[at] -= need
    return bins, offsets


def pack_pieces(pieces: DataFrame, max_tokens: int = 4096, max_documents: int | None = None,
                max_attention: float | None = None, group_rows: int = 20_000, rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Pieces are dealt into groups of about ``group_rows`` by a hash and each group is packed alone, so
    a task's memory stays the same at any size and at most a sequence or so per group has room left.
    Without ``max_documents`` and ``max_attention``, only the tokens bind.
    """
    capacity = (max_tokens, max_documents or max_tokens, max_attention or float(max_tokens) ** 2)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = vector_best_fit(table["length"].to_numpy(), capacity, rule=rule)
        first = TaskContext.get().partitionId() << 33
        yield from (table.append_column("sequence_id", pa.array(bins + first))
                    .append_column("offset", pa.array(offsets)).combine_chunks().to_batches())

    groups = max(1, round(pieces.count() / group_rows))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(groups, "doc_id", "piece").mapInArrow(tidy(pack), f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = 4096, end_id: int = 1, **limits) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``max_tokens``.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. A null
    or empty text is the end token alone; a repeated row is packed again, as its own pieces; an empty
    table gives no row; columns other than ``doc_id`` and ``text`` are ignored.
    """
    path = work_dir(docs.sparkSession, "token-pieces")
    token_pieces(docs, tokenizer, max_tokens, end_id).write.parquet(path)
    return pack_pieces(docs.sparkSession.read.parquet(path), max_tokens, **limits)
