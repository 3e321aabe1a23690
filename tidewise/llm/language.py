"""Identify the language of texts by their nearest centroid.

A text is a normalised TF-IDF vector of hashed byte trigrams of its lower-cased letters. Runs of ASCII
characters with digits (keys, numbers, addresses) are left out, but not what stands beside them in
scripts without spaces. Each language has several centroids, clustered from a bounded sample of its labelled texts; a text takes
the language of the centroid nearest by cosine, and is rejected when even that one is farther than
from nearly all of the language's texts of similar length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .batches import map_batches, slices
from .words import text_buffer

UNKNOWN = "und"
LENGTHS = 32  # limits of each language, one for every doubling of the number of trigrams

_LETTER_BYTE = np.full(256, 32, dtype=np.uint32)
_LETTER_BYTE[97:123] = np.arange(97, 123)
_LETTER_BYTE[128:] = np.arange(128, 256)


def trigram_counts(texts: pa.Array, buckets: int) -> np.ndarray:
    """One row per text: how often each hashed byte trigram occurs in it."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string())), r"[!-~]*[0-9][!-~]*", " ")
    data, offsets = text_buffer(texts)
    letters = np.concatenate([_LETTER_BYTE[data], np.full(2, 32, np.uint32)])
    grams = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    grams = ((grams ^ (grams >> np.uint32(15))) % np.uint32(buckets)).astype(np.int64)
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    blank = (letters[:-2] == 32) & (letters[1:-1] == 32)
    inside = (place < np.repeat(np.maximum(lengths - 2, 0), lengths)) & ~blank
    return np.bincount(row[inside] * buckets + grams[inside], minlength=len(texts) * buckets).reshape(-1, buckets)


def _groups(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """So many texts at a time that their vectors stay small."""
    return slices(texts, 4_000_000, 512)


@dataclass
class LanguageModel:
    """Centroids with their language and the least cosines, by length, at which each still accepts a text."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and acceptance of every text."""
        counts = trigram_counts(texts, len(self.weights))
        cosine = weighted(counts, self.weights) @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(texts)), best], 0, 1).astype(float)
        return [self.languages[i] for i in best], score, (score > 0) & (score >= self.least[best, _length(counts).round().astype(int)])


def _length(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(axis=1), 1))


def _limits(cosine: np.ndarray, length: np.ndarray, share: float, nearest: int = 50) -> np.ndarray:
    """For every length, the cosine that all but ``share`` of the texts nearest in length exceed.

    Texts shorter than these have fewer trigrams in common with anything, by the root of their length.
    """
    out = np.empty(LENGTHS)
    for own in range(LENGTHS):
        away = np.abs(length - own)
        near = np.argsort(away, kind="stable")[:max(nearest, int((away <= 0.5).sum()))]
        out[own] = np.quantile(cosine[near], share) * min(1, 2 ** ((own - np.median(length[near])) / 2))
    return out


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Counts as TF-IDF vectors of length 1, or of zeros."""
    vectors = np.log1p(counts).astype(np.float32) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, count: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means; each further start is the vector least like those chosen before."""
    centroids = vectors.mean(axis=0, keepdims=True)
    centroids /= max(np.linalg.norm(centroids), 1e-12)
    while len(centroids) < min(count, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(steps):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[own == k].sum(axis=0) if (own == k).any() else centroids[k]
                              for k in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids, (vectors @ centroids.T).argmax(axis=1)


def fit_languages(labelled: DataFrame, sample_rows: int = 600, clusters: int = 4, buckets: int = 4096,
                  slack: float = 0.8, outliers: float = 0.05) -> LanguageModel | None:
    """Learn centroids from ``text`` and ``lang``; rows with a null in either are ignored.

    Document frequencies come from all rows. The centroids of a language come from a sample, drawn
    by a hash of ``doc_id``, of about ``sample_rows`` of its rows, or all if it has fewer. A language
    accepts texts whose cosine is at least ``slack`` times that which all but ``outliers`` of its sampled
    texts of similar length exceed.
    Returns None if no row is labelled.
    """
    labelled = labelled.select("doc_id", "lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(buckets, dtype=np.int64), 0
        for batch in batches:
            for _, texts in _groups(batch.column("text")):
                seen += (trigram_counts(texts, buckets) > 0).sum(axis=0)
                rows += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, buckets)), pa.array(np.concatenate([[rows], seen]))],
                                         names=["bucket", "rows"])

    found = (labelled.select("text").mapInArrow(frequencies, "bucket long, rows long")
             .groupBy("bucket").agg(F.sum("rows").alias("rows")).collect())
    rows = dict((r["bucket"], r["rows"]) for r in found)
    if not rows.get(-1):
        return None
    seen = np.array([rows[i] for i in range(buckets)], dtype=float)
    weights = np.log((1 + rows[-1]) / (1 + seen)).astype(np.float32) + np.float32(0.1)

    def vectors(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start, texts in _groups(batch.column("text")):
            counts = trigram_counts(texts, buckets)
            own = weighted(counts, weights)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, len(texts)), batch.column("lang").slice(start, len(texts)),
                 pa.array([v.tobytes() for v in own], pa.binary()), pa.array(_length(counts))],
                names=["doc_id", "lang", "vector", "length"])

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "vector"])
        own = np.stack([np.frombuffer(v, np.float32) for v in group["vector"]])
        found, member = _cluster(own, clusters)
        cosine = (own @ found.T)[np.arange(len(own)), member]
        least = _limits(cosine, group["length"].to_numpy(), outliers)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in found],
                             "least": [least.tolist()] * len(found)})

    share = F.lit(float(sample_rows)) / F.col("__rows")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    path = work_dir(labelled.sparkSession, "languages")  # a written table has a known size: a small one isn't shuffled for
    labelled.groupBy("lang").agg(F.count("*").alias("__rows")).write.parquet(path)
    sample = (labelled.join(labelled.sparkSession.read.parquet(path), "lang")
              .where(drawn < share).select("doc_id", "lang", "text"))
    kind = labelled.schema["doc_id"].dataType.simpleString()
    model = (map_batches(sample, vectors, f"doc_id {kind}, lang string, vector binary, length double")
             .groupBy("lang").applyInPandas(centroids, "lang string, centroid binary, least array<double>")
             .orderBy("lang", "centroid").collect())
    if not model:
        return None
    return LanguageModel([r["lang"] for r in model], np.stack([np.frombuffer(r["centroid"], np.float32) for r in model]),
                         slack * np.array([r["least"] for r in model]), weights)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of ``text`` by ``doc_id``.

    Returns doc_id, lang_pred, score (the cosine, 0 to 1) and accepted: one row per input row. A text
    that is null or has no letter, and any text if ``model`` is None, gets ``und``, 0 and false. An
    empty table gives no row; other columns are ignored.
    """

    def predict(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start, texts in _groups(batch.column("text")):
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model is None:
                found, score, accepted = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
            else:
                found, score, accepted = model.predict(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, len(texts)),
                 pa.array([x if known else UNKNOWN for x, known in zip(found, letters)], pa.string()),
                 pa.array(np.where(letters, score, 0.0)), pa.array(accepted & letters)],
                names=["doc_id", "lang_pred", "score", "accepted"])

    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, predict, f"doc_id {kind}, lang_pred string, score double, accepted boolean")
