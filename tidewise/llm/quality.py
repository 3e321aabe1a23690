"""Keep documents whose wording is neither too odd nor too uniform for their language.

The rules are a few counts per text, its spelling and the order of its words. Spelling is judged by a
Kneser-Ney model of the bytes within words, learned from all documents. A language's band reaches from
its quartiles outwards by a multiple of the distance between them, so that it follows the language and
not a fixed share. The order is judged by a Kneser-Ney model of words, learned from the other half of
the documents: a text in meaningful order is far likelier than the same words backwards, whatever its
subject, and one in random order is not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .arrays import add_up
from .batches import map_batches, slices
from .kneser_ney import NgramModel, fit_ngrams
from .word_model import Vocabulary, fit_trigrams, fit_vocabulary, score_tokens, tokens
from .words import hash_ranges, mix, ranges, sums, text_buffer, window_hashes, word_bounds

ORDER = 5
SLICE_BYTES = 3_000_000  # of text at a time; the arrays made from it take some 20 times as much
HELD_NGRAMS = 500_000  # that a task adds up before it passes them on
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _byte_ngrams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word its n-grams of bytes, one for every byte and one for the word's end.

    Words are padded with spaces, which no word holds. The second result is each word's n-grams.
    """
    lengths = ends - starts
    padded = np.full(int((lengths + ORDER).sum()), 32, dtype=np.uint64)
    firsts = np.cumsum(lengths + ORDER) - lengths - 1
    padded[ranges(firsts, lengths)] = _LOWER[data[ranges(starts, lengths)]]
    keys = padded[ORDER - 1:].copy()
    for back in range(1, ORDER):
        keys |= padded[ORDER - 1 - back:len(padded) - back] << np.uint64(8 * back)
    return keys[ranges(firsts - ORDER + 1, lengths + 1)], lengths + 1


def _distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    hashes = hash_ranges(data, starts, ends)
    _, first, back, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    return hashes, first, back, counts


def fit_byte_model(texts: DataFrame) -> NgramModel:
    """Learn from all rows of column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held = np.empty(0, np.uint64), np.empty((0, 1), np.int64)
        for batch in batches:
            for _, part in slices(batch.column("text"), SLICE_BYTES):
                data, offsets = text_buffer(part)
                starts, ends = word_bounds(data, offsets)
                if len(starts):
                    _, first, _, counts = _distinct_words(data, starts, ends)
                    keys, sizes = _byte_ngrams(data, starts[first], ends[first])
                    own = add_up(keys, np.repeat(counts, sizes)[:, None])
                    held = add_up(*map(np.concatenate, zip(held, own)))
                if len(held[0]) > HELD_NGRAMS:
                    yield held[0], held[1][:, 0]
                    held = held[0][:0], held[1][:0]
        yield held[0], held[1][:, 0]

    return fit_ngrams(texts.select("text"), count, ORDER, 8, work_dir(texts.sparkSession, "byte-model"))


def _measures(part: pa.Array, model: NgramModel) -> dict[str, np.ndarray]:
    data, offsets = text_buffer(part)
    starts, ends = word_bounds(data, offsets)
    words = np.searchsorted(starts, offsets)
    n_words = np.diff(words)
    text_of_word = np.repeat(np.arange(len(part)), n_words)
    lead = (data & 0xC0) != 0x80  # one byte per character
    gaps = np.isin(data, list(b" \t\n\v\f\r"))
    out = {"n_words": n_words, "word_chars": sums(lead & ~gaps, offsets), "n_symbols": sums(_SYMBOL[data], offsets)}

    # lines: from a text's start or a line break to the next
    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    text_of_line = np.searchsorted(np.sort(np.concatenate([offsets[:-1]])), line_starts, side="right") - 1
    line_ends = np.minimum(np.concatenate([line_starts[1:], offsets[-1:]]), offsets[text_of_line + 1])
    broken = np.zeros(len(data) + 1, dtype=bool)
    broken[breaks + 1] = True
    line_ends = np.where(broken[line_ends] & (line_ends > line_starts), line_ends - 1, line_ends)
    full = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends, text_of_line = line_starts[full], line_ends[full], text_of_line[full]
    own = mix(hash_ranges(data, line_starts, line_ends) + mix(text_of_line.astype(np.uint64)))
    distinct = text_of_line[np.unique(own, return_index=True)[1]]
    out["n_dup_lines"] = (np.bincount(text_of_line, minlength=len(part)) - np.bincount(distinct, minlength=len(part)))

    # words in windows of five that recur in the text
    hashes, first, back, _ = _distinct_words(data, starts, ends)
    windows = window_hashes(hashes, 5)
    whole = np.flatnonzero(text_of_word[:len(windows)] == text_of_word[4:]) if len(windows) else np.empty(0, int)
    keys = mix(windows[whole] + mix(text_of_word[whole].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    recurs = whole[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]] if len(whole) else whole
    covered = np.zeros(len(starts) + 1, dtype=np.int8)
    for i in range(5):
        covered[recurs + i] = 1
    out["n_repeat_words"] = sums(covered[:-1], words)

    if len(starts):
        grams, sizes = _byte_ngrams(data, starts[first], ends[first])
        by_word = sums(model.log_probabilities(grams), np.concatenate([[0], np.cumsum(sizes)]))
        out["surprise"] = -sums(by_word[back], words) / np.maximum(sums(sizes[back], words), 1)
    else:
        out["surprise"] = np.zeros(len(part))
    return {k: v.astype(np.float64 if k == "surprise" else np.int64) for k, v in out.items()}


def _backwards(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The tokens with each text's words in reverse; its end stays last."""
    sizes = np.diff(offsets)
    place = np.repeat(offsets[:-1] + offsets[1:] - 2, sizes) - np.arange(len(found))
    place[offsets[1:] - 1] = offsets[1:] - 1
    return found[place]


def _order(part: pa.Array, half: np.ndarray, vocabulary: Vocabulary, models: list[NgramModel]) -> dict[str, np.ndarray]:
    """By token, minus the text's log10 probability, and how much less the words have backwards.

    A text of one half is judged by the model of the other, as every order is likely once it was learned.
    """
    found, offsets = tokens(part)
    own, size = np.repeat(half, np.diff(offsets)), np.diff(offsets)
    forwards, backwards = (sums(score_tokens(x, own, vocabulary, models), offsets) / size
                           for x in (found, _backwards(found, offsets)))
    return {"word_surprise": -forwards, "gain": forwards - backwards}


def judge_quality(docs: DataFrame, width: float = 4.0, least_spread: float = 0.02, least_gain: float = 0.25) -> DataFrame:
    """Judge ``text`` by ``doc_id``; ``lang``, if there is such a column, names the language.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    perplexity (per word, by the other half of the documents) and kept, one row per input row. ``base_failed`` texts have fewer than ten
    words, or over a fifth of them in windows of five words that recur. The others are kept within
    their language's band of surprise at their spelling: its quartiles, widened on either side by ``width`` times
    their distance, or ``least_spread`` if that is more. For texts with fewer words than half of the
    language's have, the band widens as the mean over few words varies. Their words must also gain from
    their order, compared to the reverse, ``least_gain`` of what is usual in the language, unless over a
    quarter of its texts gain nothing, so that its order can't be told. Documents without a language
    share a band. A null or empty text has no words and fails; an empty table gives no row.
    """
    spark = docs.sparkSession
    language = F.coalesce(F.col("lang"), F.lit("")) if "lang" in docs.columns else F.lit("")
    source = docs.select("doc_id", language.alias("lang"), "text")
    model = fit_byte_model(source)
    source = source.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))  # copies are in one half
    folder = work_dir(spark, "word-order")
    vocabulary = fit_vocabulary(source, f"{folder}/vocabulary")
    models = [fit_trigrams(source.where(F.col("half") != half), vocabulary, f"{folder}/{half}") for half in (0, 1)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "surprise", "word_surprise", "gain"]

    def measure(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start, part in slices(batch.column("text"), SLICE_BYTES):
            half = batch.column("half").slice(start, len(part)).to_numpy()
            found = _measures(part, model) | _order(part, half, vocabulary, models)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).slice(start, len(part)) for c in ("doc_id", "lang")] + [pa.array(found[n]) for n in names],
                names=["doc_id", "lang", *names])

    kind = source.schema["doc_id"].dataType.simpleString()
    path = work_dir(spark, "quality")
    map_batches(source, measure, f"doc_id {kind}, lang string, n_words long, word_chars long, n_symbols long, "
                                 "n_dup_lines long, n_repeat_words long, surprise double, word_surprise double, gain double").write.parquet(path)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = spark.read.parquet(path).withColumn("base_failed", failed)
    quartiles = (measured.where(~F.col("base_failed")).groupBy("lang")
                 .agg(F.percentile_approx("surprise", [0.25, 0.75], 10_000).alias("quartiles"),
                      F.percentile_approx("n_words", 0.5).alias("usual_words"),
                      F.percentile_approx("gain", [0.25, 0.5], 10_000).alias("gains")))
    quartiles.write.parquet(f"{path}-bands")  # Spark then knows their size, and sends them to every task if they are few
    quartiles = spark.read.parquet(f"{path}-bands")
    low, high = F.col("quartiles")[0], F.col("quartiles")[1]
    shortness = F.sqrt(F.greatest(F.lit(1.0), F.col("usual_words") / F.greatest("n_words", F.lit(1))))
    reach = width * F.greatest(high - low, F.lit(least_spread)) * shortness
    inside = F.coalesce(F.col("surprise").between(low - reach, high + reach), F.lit(False))
    ordered = (F.col("gains")[0] <= 0) | (F.col("gain") >= least_gain * F.col("gains")[1])
    return measured.join(quartiles, "lang", "left").select(
        "doc_id", *names[:5], "base_failed", F.pow(F.lit(10.0), "word_surprise").alias("perplexity"),
        (~F.col("base_failed") & inside & F.coalesce(ordered, F.lit(False))).alias("kept"))
