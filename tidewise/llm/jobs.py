"""The operators of this package, each applied to its whole table in the folder ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .alignment import align_tokens, fit_pair_counts
from .grid_join import similar_embeddings
from .html_blocks import extract_articles, fit_labeller
from .language import fit_languages, identify_languages
from .near_duplicates import near_duplicates
from .packing import pack_documents
from .pieces import encode_pieces
from .product_search import top_products
from .quality import judge_quality
from .secrets import FORMS, KINDS, find_secrets
from .tokens import count_tokens
from .word_model import fit_word_model, score_texts

WORDS_VOCABULARY, PIECES_VOCABULARY, BYTES_VOCABULARY = "word_bpe_49k.json", "piece_bpe_32k.model", "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold, from 0, by its id alone; fold 2 is held out from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of 0.98 or more."""
    return similar_embeddings(_table(spark, data_dir, "embeddings"))


def _listed(spans: str | Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kinds[x["rank"]], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: how many of each known form, and where all of them are."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda x: x["rank"] < len(FORMS))
    ranks = F.transform("spans", lambda x: x["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(FORMS)]
    return found.select("doc_id", *counts, F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability under a language model of the documents outside the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    vocabulary, model = fit_word_model(docs.where(fold(7) != 2))
    return score_texts(docs, vocabulary, model).withColumn("held_out", fold(7) == 2)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, data_dir, "pages")
    return extract_articles(pages, fit_labeller(pages)).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents tokenized and packed into as few sequences of at most 4096 tokens as can be."""
    return pack_documents(_table(spark, data_dir, "documents"), vocabulary(WORDS_VOCABULARY))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text that they decode to."""
    coded = encode_pieces(_table(spark, data_dir, "documents"), vocabulary(PIECES_VOCABULARY), decode=True)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and perplexity of each document, and whether the quality rules keep it."""
    return judge_quality(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the labelled documents outside the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    model = fit_languages(docs.where(fold(4) != 2))
    found = identify_languages(docs, model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by near-equal texts: Jaccard similarity of five-word shingles of 0.8 or more."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, to see which exceed a context of 2048."""
    return count_tokens(_table(spark, data_dir, "documents"), vocabulary(WORDS_VOCABULARY))


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product with every 50th one, in whole steps of 1/256."""
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform(F.col("embedding").cast("array<double>"), whole_steps).alias("embedding"))
    found = top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def whole_steps(component: Column) -> Column:
    """``component`` in steps of 1/256, rounded down; infinite and NaN ones stay."""
    scaled = component * 256
    return scaled - F.pmod(scaled, F.lit(1.0))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens of a byte-level and of a piece vocabulary cover each other."""
    docs = _table(spark, data_dir, "documents")
    return align_tokens(docs, fit_pair_counts(docs, vocabulary(BYTES_VOCABULARY), vocabulary(PIECES_VOCABULARY)))
