"""Token counts and token ids of whole texts, with the vocabulary files of public tokenizers.

Words recur, so each worker encodes a word once and keeps the outcome. That is right only for
tokenizers that drop white space and treat each word alone, which is tried out on the tokenizer
before it is relied on; with any other tokenizer, texts are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import Memo, RecentMemo, balanced, map_batches

_MARK = b"<|"
_STOP = re.compile(rb"(?<=[a-zA-Z])([,.])(?=\s|$)")


class WordTokenizer:
    """A ``.json`` tokenizer whose words are independent of each other."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = self._words_are_independent()
        self.lower = self.by_word and self._ids(["AbC"]) == self._ids(["abc"])
        self.apart = self.by_word and self._ids(["ab, cd."]) == self._ids(["ab , cd ."])
        self.lengths = Memo(lambda words: [len(x) for x in self._encode(words)])
        self.ids = RecentMemo(lambda words: [np.array(x, dtype="<u4").tobytes() for x in self._encode(words)],
                              max_bytes=200_000_000, entry_bytes=240)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words_are_independent(self) -> bool:
        together, first, second, blank = self._ids(["Don't \n\t stop", "Don't", "stop", " \n\t"])
        return not blank and together == first + second

    def _encode(self, words: list[bytes]) -> Iterator[list[int]]:
        for at in range(0, len(words), 20_000):
            yield from self._ids([w.decode() for w in words[at:at + 20_000]])

    def words(self, data: bytes) -> list[bytes]:
        """The words of a text. Special tokens are found before lower-casing, so a text that may
        hold one keeps its case. A comma or full stop after a word is taken off it where it is encoded
        alone anyway: that leaves fewer different words."""
        data = data.lower() if self.lower and _MARK not in data else data
        return (_STOP.sub(rb" \1", data) if self.apart else data).split()


@functools.lru_cache(maxsize=4)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


@functools.lru_cache(maxsize=4)
def _piece_processor(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def _lengths(texts: pa.Array, path: str, batch_bytes: int) -> np.ndarray:
    out = np.zeros(len(texts), dtype=np.int64)
    values = texts.to_pylist()
    if path.endswith(".model"):
        for group in _whole(values, batch_bytes):
            ids = _piece_processor(path).encode([values[i] or "" for i in group], num_threads=1)
            out[group] = [len(x) for x in ids]
        return out
    tokenizer = word_tokenizer(path)
    if not tokenizer.by_word:
        for group in _whole(values, batch_bytes):
            out[group] = [len(x) for x in tokenizer._ids([values[i] or "" for i in group])]
        return out
    for group in balanced(values, batch_bytes):
        words = [tokenizer.words(part) for _, part in group]
        known = tokenizer.lengths.prepare(set().union(*words))
        for (row, _), own in zip(group, words):
            out[row] += sum(map(known.__getitem__, own))
    return out


def _whole(values: list[str | None], batch_bytes: int) -> Iterator[list[int]]:
    """Row numbers in groups of about ``batch_bytes``, no text being split."""
    group, size = [], 0
    for row, value in enumerate(values):
        if group and size + len(value or "") > batch_bytes:
            yield group
            group, size = [], 0
        group.append(row)
        size += len(value or "")
    if group:
        yield group


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, batch_bytes: int = 2_000_000) -> DataFrame:
    """Token counts of ``text`` by ``doc_id``, without added begin, end or special tokens.

    Args:
        docs: has ``doc_id`` and ``text``; other columns are ignored.
        tokenizer: path of a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file that exists
            on every worker.
        limit: texts of more tokens are marked ``over_limit``.
        batch_bytes: texts are encoded in groups of about so many bytes; longer texts are split
            between words.

    Returns doc_id, n_bytes, n_tokens, over_limit: one row per input row. A null or empty text has
    0 bytes and 0 tokens; repeated rows give repeated results; an empty table gives no row.
    """

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(batch.column("text"), tokenizer, batch_bytes)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(lengths)],
                                         names=["doc_id", "n_bytes", "n_tokens"])

    source = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = source.schema["doc_id"].dataType.simpleString()
    counted = map_batches(source, count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
