"""Align the tokens of two tokenizers, and count which ones cover the same text.

Two tokens are linked where their bytes overlap. A first pass over the documents gathers the distinct
pairs of linked ids. A minimal perfect hash numbers them, so that counts are plain vectors, which are
added up in a tree. A second pass aligns the documents again and looks its pairs up.

Both tokenizers start a new token at a single space within a text, so a text is aligned segment by
segment, and each worker aligns a segment once.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ..session import work_dir
from ..sources.sinks import stored
from .arrays import add_up
from .perfect_hash import PerfectHash, read_columns, write_columns

SHARDS = 128  # a pair is in the shard of its second id, so a shard's size is bounded by the vocabularies
FAN = 32
_SEGMENT = re.compile(r"(?<=[^ ]) (?=\S)")
_SPACES = re.compile(r"^ | \s| $")
_PART = 1_000_000  # longer texts are read in parts of about so many characters
_FIELDS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
HELD = 800_000  # segments that a worker keeps: about 250 MB
_TOGETHER = 500_000  # segments that are looked up at once


class _ByteLevel:
    """A ``.json`` tokenizer of the byte-level kind. Strings of special tokens are plain text to it."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        # the alphabet stands for the bytes: printable ones for themselves, the others in order from U+0100
        shown = [b for b in range(256) if chr(b) in set(ByteLevel.alphabet())]
        hidden = [b for b in range(256) if b not in set(shown)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.text_of = [bytes(byte_of.get(c, 63) for c in self.library.id_to_token(i) or "")
                        for i in range(self.library.get_vocab_size())]

    def encode(self, text: str) -> list[int]:
        return self.library.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids

    def spells(self, text: str) -> bool:
        """Whether the tokens of a text give back a space and the text."""
        return self.library.normalizer is None or self.library.normalizer.normalize_str(text) == text


class _Pieces:
    """A ``.model`` vocabulary of sentencepiece, which puts a space before a text by itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        by_byte = [self.library.is_byte(i) for i in range(len(pieces))]
        self.text_of = [bytes([int(p[3:5], 16)]) if own else p.replace("▁", " ").encode() for own, p in zip(by_byte, pieces)]
        self.letters = None if any(by_byte) else {p for p in pieces if len(p) == 1} | {" "}

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text, num_threads=1)

    def spells(self, text: str) -> bool:
        """As for the other kind. A vocabulary may rewrite characters, or lack some."""
        return (self.library.normalize(text).replace("▁", " ") == " " + text
                and (self.letters is None or self.letters.issuperset(text)))


class Aligned(NamedTuple):
    """Tokens of many segments side by side. Links and groups are in order; ``link_ends`` and ``group_ends`` say where
    those of each segment end."""

    sizes: np.ndarray
    links: np.ndarray
    link_ends: np.ndarray
    groups: list[str]
    group_ends: np.ndarray


class Aligner:
    """Tokens of two tokenizers side by side."""

    def __init__(self, first: str, second: str):
        self.sides = [_ByteLevel(p) if p.endswith(".json") else _Pieces(p) for p in (first, second)]
        self.widths = [np.array([len(x) for x in side.text_of]) for side in self.sides]
        self.names = [list(map(str, range(len(side.text_of)))) for side in self.sides]

    def spells(self, text: str | None) -> bool:
        return bool(text) and all(side.spells(text) for side in self.sides)

    def align(self, segments: list[str], grouped: bool = True) -> Iterator[tuple[list[str], Aligned]]:
        """Align segments of texts that both sides spell, many at once: joined by spaces they are a text again."""
        rough = [s for s in segments if s[0].isspace() or s[-1].isspace()]
        apart = set(rough)
        plain = [s for s in segments if s not in apart] if rough else segments
        for own in [*(plain[at:at + 10_000] for at in range(0, len(plain), 10_000)), *([s] for s in rough)]:
            yield own, self._align(own, grouped)

    def _align(self, segments: list[str], grouped: bool) -> Aligned:
        text = " ".join(segments)
        ids = [side.encode(text) for side in self.sides]
        if any(b"".join(map(side.text_of.__getitem__, own)) != (" " + text).encode() for side, own in zip(self.sides, ids)):
            raise ValueError("a tokenizer's tokens don't spell the text that it was given")
        flat = [np.array(own, dtype=np.int64) for own in ids]
        ends = [np.cumsum(width[own]) for width, own in zip(self.widths, flat)]
        # between two token ends lies the overlap of exactly one token of each side
        both = np.sort(np.concatenate(ends), kind="stable")
        again = np.append(both[1:] == both[:-1], False)
        cuts = both[~again]
        links = (flat[1][np.searchsorted(ends[1], cuts)] << 32 | flat[0][np.searchsorted(ends[0], cuts)]).astype(np.uint64)
        stops = np.cumsum([len(s.encode()) + 1 for s in segments])
        link_ends = np.searchsorted(cuts, stops, "right")
        if not grouped:
            return Aligned(np.empty(0), links, link_ends, [], np.empty(0))
        shared = both[again]
        group_ends = np.searchsorted(shared, stops, "right")
        counts = [np.searchsorted(e, stops, "right") for e in ends]
        a, b = (np.searchsorted(e, shared, "right").tolist() for e in ends)
        first, second = (list(map(names.__getitem__, own)) for names, own in zip(self.names, ids))
        groups = [f"{first[i]}|{second[k]}" if j - i == m - k == 1 else ",".join(first[i:j]) + "|" + ",".join(second[k:m])
                  for i, j, k, m in zip([0, *a], a, [0, *b], b)]
        sizes = np.column_stack([np.diff(c, prepend=0) for c in (*counts, group_ends, link_ends)])
        return Aligned(sizes, links, link_ends, groups, group_ends)


@functools.lru_cache(maxsize=2)
def aligner(first: str, second: str) -> Aligner:
    return Aligner(first, second)


def parts_of(text: str) -> Iterator[list[str]]:
    """The segments of a text, those of a very long one in several lists."""
    start = 0
    while len(text) - start > _PART and (cut := _SEGMENT.search(text, start + _PART)):
        yield _segments(text[start:cut.start()])
        start = cut.end()
    yield _segments(text[start:])


def _segments(text: str) -> list[str]:
    return _SEGMENT.split(text) if _SPACES.search(text) else text.split(" ")


class PairCounts(NamedTuple):
    """Where the counts of linked ids are: a perfect hash and its vectors for each shard."""

    folder: str
    first: str
    second: str

    def find(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, and whether no other pair of its second id has a higher one; unknown pairs give 0."""
        counts, best = np.zeros(len(links), dtype=np.int64), np.zeros(len(links), dtype=bool)
        shards = (links >> np.uint64(32)) % np.uint64(SHARDS)
        for shard in np.unique(shards).tolist():
            index, totals = (read_columns(f"{self.folder}/{kind}", str(shard)) for kind in ("index", "counts"))
            if index is None:
                continue
            rows = np.flatnonzero(shards == shard)
            at = PerfectHash(index["words"], index["ranks"], index["sizes"]).find(links[rows])
            known = (at >= 0) & (index["keys"][at] == links[rows])
            counts[rows[known]], best[rows[known]] = totals["counts"][at[known]], totals["best"][at[known]] > 0
        return counts, best


class _Known:
    """Segments that a worker has aligned, with their groups as text and their numbers in the order of ``_FIELDS``."""

    def __init__(self, counts: PairCounts):
        self.counts, self.aligner = counts, aligner(counts.first, counts.second)
        self.place: dict[str, int] = {}
        self.texts: list[str] = []
        self.table = np.empty((0, len(_FIELDS)), dtype=np.int64)

    def learn(self, segments: set[str]) -> None:
        if len(self.place) > HELD:
            self.place, self.texts, self.table = {}, [], self.table[:0].copy()
        rows = [self.table]
        for own, found in self.aligner.align([s for s in segments if s not in self.place]):
            starts = np.concatenate([[0], found.link_ends[:-1]])
            each, best = self.counts.find(found.links)
            rows.append(np.column_stack([found.sizes, np.add.reduceat(best.astype(np.int64), starts), np.add.reduceat(each, starts)]))
            self.place.update(zip(own, range(len(self.place), len(self.place) + len(own))))
            ends = found.group_ends.tolist()
            self.texts += [found.groups[i] if j - i == 1 else ";".join(found.groups[i:j]) for i, j in zip([0, *ends], ends)]
        self.table = np.concatenate(rows)

    def describe(self, segments: list[str]) -> tuple[bytes, np.ndarray]:
        places = list(map(self.place.__getitem__, segments))
        return ";".join(map(self.texts.__getitem__, places)).encode(), self.table[places].sum(axis=0)


@functools.lru_cache(maxsize=1)
def _known(counts: PairCounts) -> _Known:
    """Kept between the tasks of a worker."""
    return _Known(counts)


def _add_vectors(rows: Iterator[dict]) -> np.ndarray:
    """Count vectors of one shard added up. Rows hold such a vector, or keys that still need their numbers."""
    total = None
    for row in rows:
        counts = np.frombuffer(row["counts"], dtype=np.int64)
        if row["keys"] is not None:
            index = read_columns(row["index"], str(row["shard"]))
            at = PerfectHash(index["words"], index["ranks"], index["sizes"]).find(np.frombuffer(row["keys"], dtype=np.uint64))
            counts = np.bincount(at, counts, len(index["keys"])).astype(np.int64)  # exact below 2**53
        total = counts.copy() if total is None else total + counts
    return total


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield {name: batch.column(name)[at].as_py() for name in batch.schema.names}


def fit_pair_counts(docs: DataFrame, first: str, second: str) -> PairCounts:
    """Count over all ``text`` how often a token of ``first`` and one of ``second`` are linked.

    Both are paths of vocabulary files that every worker has. Texts are taken as in ``align_tokens``.
    """
    folder = work_dir(docs.sparkSession, "pair-counts")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, words = aligner(first, second), Counter()
        keys, counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)

        def count() -> None:
            nonlocal keys, counts
            for segments, found in own.align(list(words), grouped=False):
                times = np.repeat([words[s] for s in segments], np.diff(found.link_ends, prepend=0))
                keys, counts = add_up(np.concatenate([keys, found.links]), np.concatenate([counts, times]))
            words.clear()

        def emit() -> pa.RecordBatch:
            shard = (keys >> np.uint64(32)) % np.uint64(SHARDS)
            rows = [(s, np.flatnonzero(shard == s)) for s in np.unique(shard).tolist()]
            part = TaskContext.get().partitionId()
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(rows)), pa.array([s for s, _ in rows]), pa.array([keys[i].tobytes() for _, i in rows]),
                 pa.array([counts[i].tobytes() for _, i in rows])], names=["part", "shard", "keys", "counts"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                for part in parts_of(text) if own.spells(text) else ():
                    words.update(part)
                    if len(words) > HELD:
                        count()
            if len(keys) > 4_000_000:
                yield emit()
                keys, counts = keys[:0], counts[:0]
        count()
        if len(keys):
            yield emit()

    partial = stored(docs.select("text").mapInArrow(gather, "part long, shard long, keys binary, counts binary"),
                     f"{folder}/partial")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_rows(batches), lambda row: row["shard"]):
            keys, fresh, size = np.empty(0, dtype=np.uint64), [], 0
            for row in rows:
                fresh.append(np.frombuffer(row["keys"], dtype=np.uint64))
                size += len(fresh[-1])
                if size > len(keys) + 1_000_000:
                    keys, fresh, size = np.unique(np.concatenate([keys, *fresh])), [], 0
            keys = np.unique(np.concatenate([keys, *fresh]))
            index = PerfectHash.build(keys)
            ordered = np.empty_like(keys)
            ordered[index.find(keys)] = keys
            write_columns(f"{folder}/index", str(shard), words=index.words, ranks=index.ranks, sizes=index.sizes, keys=ordered)
            yield pa.RecordBatch.from_arrays([pa.array([len(keys)])], names=["pairs"])

    partial.select("shard", "keys").repartition("shard").sortWithinPartitions("shard").mapInArrow(
        number, "pairs long").write.parquet(f"{folder}/sizes")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard, part), rows in groupby(_rows(batches), lambda row: (row["shard"], row["part"])):
            vector = _add_vectors({**row, "index": f"{folder}/index"} for row in rows)
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([shard]), pa.array([None], pa.binary()),
                                              pa.array([vector.tobytes()])], names=["part", "shard", "keys", "counts"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_rows(batches), lambda row: row["shard"]):
            counts = _add_vectors({**row, "index": f"{folder}/index"} for row in rows)
            ids = (read_columns(f"{folder}/index", str(shard))["keys"] >> np.uint64(32)).astype(np.int64)
            highest = np.zeros(int(ids.max()) + 1, dtype=np.int64)
            np.maximum.at(highest, ids, counts)
            write_columns(f"{folder}/counts", str(shard), counts=counts, best=(counts == highest[ids]).astype(np.uint8))
            yield pa.RecordBatch.from_arrays([pa.array([int(counts.sum())])], names=["links"])

    width = docs.sparkSession.read.parquet(f"{folder}/partial").selectExpr("max(part)").first()[0] or 0
    vectors = partial
    while width >= FAN:
        width //= FAN
        vectors = (vectors.selectExpr("shard", f"part div {FAN} part", "keys", "counts").repartition("shard", "part")
                   .sortWithinPartitions("shard", "part").mapInArrow(add, "part long, shard long, keys binary, counts binary"))
    vectors.repartition("shard").sortWithinPartitions("shard").mapInArrow(finish, "links long").write.parquet(f"{folder}/totals")
    return PairCounts(folder, first, second)


def align_tokens(docs: DataFrame, counts: PairCounts) -> DataFrame:
    """Align the tokens of each ``text`` under the two tokenizers that ``counts`` was fitted with.

    Returns one row per input row: doc_id, n_a and n_b (tokens of the first and the second), n_groups
    (runs of text at whose end both have a token end), n_links (pairs of overlapping tokens), n_best (links
    that are the most frequent ones of their second id, ties included), count_sum (the links' counts
    added up) and groups_sha256 (digest of the ids as ``a1,a2|b1;a3|b2``). A text that is null or empty, or
    that the tokens of either side don't spell (the vocabulary may rewrite characters), has no tokens:
    zeros and an empty digest. Other columns are ignored; an empty table gives no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known(counts)
        for batch in batches:
            size = batch.num_rows
            sums, digests, held, waiting = np.zeros((size, len(_FIELDS)), dtype=np.int64), [None] * size, [], 0

            def add() -> None:
                known.learn(set().union(*(segments for _, segments in held)))
                for row, segments in held:
                    groups, own = known.describe(segments)
                    digests[row].update(groups if not sums[row, 0] else b";" + groups)
                    sums[row] += own
                held.clear()

            for row, text in enumerate(batch.column("text").to_pylist()):
                if known.aligner.spells(text):
                    digests[row] = hashlib.sha256()
                    for segments in parts_of(text):
                        held.append((row, segments))
                        waiting += len(segments)
                        if waiting > _TOGETHER:
                            add()
                            waiting = 0
            add()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c) for c in sums.T), pa.array([d.hexdigest() if d else "" for d in digests], pa.string())],
                names=["doc_id", *_FIELDS, "groups_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, {', '.join(f'{c} long' for c in _FIELDS)}, groups_sha256 string")
