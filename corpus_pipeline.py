"""Turn a folder's raw ``documents`` into packed training sequences.

Each stage takes the documents that the stage before it kept and decides on all of them. Run it with
``run(spark, data_dir)``, or stage by stage through ``STAGES``; every stage's result is written as
Parquet and read again, so a later failure doesn't repeat earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.jobs import WORDS_VOCABULARY, vocabulary
from tidewise.llm.language import fit_languages, identify_languages
from tidewise.llm.near_duplicates import near_duplicates
from tidewise.llm.packing import pack_documents
from tidewise.llm.quality import judge_quality
from tidewise.llm.secrets import find_secrets, redact
from tidewise.session import work_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row in place of ``doc_id``, which goes to ``__id``.

    The key is the id itself, or, for rows without an id or with one that others have too, a hash of the whole row
    above 2**62. So only copies of a row share a key. Which ids these are is written first: they are few, as a rule, and
    Spark then sends them to every task.
    """
    path = work_dir(docs.sparkSession, "repeated-ids")
    docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("__id")).write.parquet(path)
    repeated = docs.sparkSession.read.parquet(path).withColumn("__hashed", F.lit(True))
    key = F.xxhash64(*docs.columns).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    rows = docs.withColumn("__key", key).join(repeated, docs["doc_id"].eqNullSafe(repeated["__id"]), "left").drop("__id")
    return rows.withColumn("__id", F.col("doc_id")).withColumn(
        "doc_id", F.when(F.col("__hashed"), F.col("__key")).otherwise(F.col("doc_id").cast("long"))).drop("__key")


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.drop("doc_id").withColumnRenamed("__id", "doc_id").select(docs.columns)


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """``rows`` but for the ``doc_id`` in ``rejected``. These are written first, so that Spark knows
    whether they are few enough to send to every task."""
    path = work_dir(rows.sparkSession, "rejected")
    rejected.select(F.col("doc_id").alias("__rejected")).write.parquet(path)
    known = rows.sparkSession.read.parquet(path)
    return rows.join(known, rows["doc_id"] == known["__rejected"], "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or read oddly for their language.

    Null and empty texts are too short. Copies of a row get one verdict; an empty table stays empty.
    """
    rows = _keyed(docs)
    return _restored(_without(rows, judge_quality(rows).where("not kept")), docs)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is too far from every known language.

    Languages are learned from the rows that name theirs. Copies of a row get one verdict; an empty table stays empty.
    """
    rows = _keyed(docs)
    return _restored(_without(rows, identify_languages(rows, fit_languages(rows)).where("not accepted")), docs)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group with near-equal texts.

    Of a row that is repeated, one copy stays. Documents without words are alike only if their rows are equal.
    """
    rows = _keyed(docs)
    kept = _without(rows, near_duplicates(rows).where("not kept"))
    return _restored(kept.where("__hashed is null").unionByName(kept.where("__hashed").dropDuplicates(["doc_id"])), docs)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays, also without an id. Null texts stay null."""
    rows = _keyed(docs)
    return _restored(redact(rows, find_secrets(rows)), docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 4096."""
    return pack_documents(docs, vocabulary(WORDS_VOCABULARY))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("n-gram Jaccard join", near_duplicate_groups),
    ("secret scans", secret_scan),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``{data_dir}/documents.parquet``; the result is the packed pieces."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
