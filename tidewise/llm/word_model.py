"""Score texts with a word trigram model of the corpus: interpolated modified Kneser-Ney.

Tokens are the words of a text, A to Z lower-cased, and an end, which also stands twice before the
first word. Two passes count in Spark: one gives the vocabulary, sorted by hash, and numbers the words,
frequent ones first, as small numbers take little space; the other counts runs of three numbers. Both are mapped into memory by the workers that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import brief_shuffles, work_dir
from .arrays import add_up, find, write_shard
from .batches import map_batches, slices, tidy
from .kneser_ney import NgramModel, fit_ngrams
from .words import sums, word_hashes

END = np.uint64(1)
SLICE_BYTES = 12_000_000
UNKNOWN = 2**32 - 1  # stands for all words that the vocabulary lacks
HELD_WORDS = 400_000  # that a task adds up before it passes them on


@dataclass(frozen=True)
class Vocabulary:
    """Distinct tokens by hash, in files that each hold an equal range of hashes.

    A token's number is its rank by count within its file, times the number of files, plus the file's own.
    """

    folder: str
    shards: int
    size: int
    tokens: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each of the sorted hashes."""
        shards = ((hashes >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)).astype(np.int64)
        place, values = find(self.folder, hashes, shards, 2)
        return np.where(place >= 0, values[:, 1] * self.shards + shards, UNKNOWN), values[:, 0]


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's end included, and the offsets of each text's tokens."""
    words, offsets = word_hashes(texts, lower=True)
    offsets = offsets + np.arange(len(offsets))
    out = np.full(offsets[-1], END)
    inside = np.ones(len(out), dtype=bool)
    inside[offsets[1:] - 1] = False
    out[inside] = words
    return out, offsets


def _ranks(counts: np.ndarray) -> np.ndarray:
    """Each word's place, from 0, by falling count."""
    out = np.empty(len(counts), dtype=np.int64)
    out[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return out


def fit_vocabulary(texts: DataFrame, folder: str) -> Vocabulary:
    """Count the tokens of column ``text`` and store them in ``folder``."""
    shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.uint64), np.empty((0, 1), np.int64)
        held = none
        for batch in batches:
            for _, part in slices(batch.column("text"), SLICE_BYTES):
                words, counts = np.unique(tokens(part)[0], return_counts=True)
                held = add_up(*map(np.concatenate, zip(held, (words, counts[:, None]))))
                if len(held[0]) > HELD_WORDS:
                    yield _rows(*held)
                    held = none
        yield _rows(*held)

    def _rows(words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts[:, 0])], names=["key", "count"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column("key").to_numpy().view(np.uint64), b.column("count").to_numpy()[:, None]) for b in batches]
        if held:
            keys, counts = add_up(*map(np.concatenate, zip(*held)))
            shard = TaskContext.get().partitionId()
            write_shard(folder, shard, keys, np.column_stack([counts, _ranks(counts[:, 0])]))
            yield pa.RecordBatch.from_arrays([pa.array([len(keys)]), pa.array([int(counts.sum())])], names=["size", "tokens"])

    shard = F.shiftrightunsigned(F.shiftrightunsigned("key", 32) * F.lit(shards).cast("long"), 32).cast("int")
    with brief_shuffles(texts.sparkSession):
        rows = (texts.select("text").mapInArrow(tidy(count), "key long, count long").repartitionById(shards, shard)
                .mapInArrow(tidy(write), "size long, tokens long").collect())
    if max((r["size"] for r in rows), default=0) * shards >= UNKNOWN:
        raise ValueError("the vocabulary has too many words for numbers of 32 bits")
    return Vocabulary(folder, shards, sum(r["size"] for r in rows), sum(r["tokens"] for r in rows))


def _pairs(found: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Each token with the two before it, as a pair of numbers, and each token's count in the vocabulary.

    The first number is the earliest token, the second holds the other two.
    """
    hashes, back = np.unique(found, return_inverse=True)
    number, count = vocabulary.find(hashes)
    number = number.astype(np.uint64)[back]
    before = np.roll(number, 1)  # every text ends with END, so the next one's first token has it before it
    earliest = np.where(np.roll(found, 1) == END, before, np.roll(number, 2))
    return np.stack([earliest, before << np.uint64(32) | number], axis=1), count[back]


def fit_word_model(texts: DataFrame) -> tuple[Vocabulary, NgramModel]:
    """Learn from all rows of column ``text``; null texts count as empty."""
    folder = work_dir(texts.sparkSession, "word-model")
    vocabulary = fit_vocabulary(texts, f"{folder}/vocabulary")
    return vocabulary, fit_trigrams(texts, vocabulary, f"{folder}/trigrams")


def fit_trigrams(texts: DataFrame, vocabulary: Vocabulary, folder: str) -> NgramModel:
    """Learn from all rows of column ``text``, whose words ``vocabulary`` has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for _, part in slices(batch.column("text"), SLICE_BYTES):
                keys = _pairs(tokens(part)[0], vocabulary)[0]
                yield keys, np.ones(len(keys), dtype=np.int64)

    end = int(vocabulary.find(np.array([END]))[0][0])
    return fit_ngrams(texts.select("text"), count, 3, 32, folder, vocabulary.size, end << 32 | end,
                      vocabulary.tokens)


def score_tokens(found: np.ndarray, which: np.ndarray, vocabulary: Vocabulary, models: list[NgramModel]) -> np.ndarray:
    """log10 probability of every token of whole texts, under that of ``models`` which ``which`` numbers."""
    keys, out = _pairs(found, vocabulary)[0], np.empty(len(found))
    for number, model in enumerate(models):
        out[which == number] = model.log_probabilities(keys[which == number])
    return out


def score_texts(docs: DataFrame, vocabulary: Vocabulary, model: NgramModel) -> DataFrame:
    """Score ``text`` by ``doc_id``.

    Returns doc_id, n_tokens, n_known (tokens that the vocabulary has), train_tokens, base_score (the
    log10 probability under add-one unigrams), score (under the model) and perplexity (by token): one
    row per input row. A null text is empty and has its end alone; an empty table gives no row; other
    columns are ignored. Without training texts, every token has probability 1.
    """
    total = vocabulary.tokens + vocabulary.size + 1

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start, part in slices(batch.column("text"), SLICE_BYTES):
            found, offsets = tokens(part)
            keys, count = _pairs(found, vocabulary)
            own, size = sums(model.log_probabilities(keys), offsets), np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, len(part)), pa.array(size), pa.array(sums(count > 0, offsets)),
                 pa.array(np.full(len(part), vocabulary.tokens)), pa.array(sums(np.log10((count + 1) / total), offsets)),
                 pa.array(own), pa.array(10 ** (-own / size))],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, "
                                      "base_score double, score double, perplexity double")
