"""From raw documents to token ids: a cleaning pipeline over a folder of tables.

``STAGES`` run in order.  Each takes ``(spark, docs, source_dir)``, works on all that
the stage before has kept, and returns the columns of ``documents``; the last returns
token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast.llm import bpe_codec, decontamination, line_dedup, quality_classifier, simhash_dedup
from wellcast.llm.queries import BYTE_RANKS, KEPT_QUALITY, tokenizer_file
from wellcast.llm.scratch import stored


def _named(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``doc_id``.

    A document without an id gets a negative one from its text, so that copies share
    it.  Of rows that repeat an id, the one whose text has the least hash stays.
    """
    own = -1 - F.shiftrightunsigned(F.xxhash64("text"), 1)
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", own))
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    return stored(docs.withColumn("place", place).where("place = 1").select(*docs.columns))


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, each once."""
    docs = one_row_each(docs)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return _named(docs, quality_classifier.quality_scores(docs, labels).where(F.col("score") >= KEPT_QUALITY))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without blocks of lines seen earlier; documents with nothing else left go."""
    cut = line_dedup.drop_repeated_lines(docs).where("n_removed = 0 or trim(text) <> ''")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    return _named(docs, simhash_dedup.near_duplicates(docs, shingle=4, max_bits=4).where("doc_id = component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return _named(docs, decontamination.contamination(docs, items).where("n_hit = 0"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe_codec.encode_texts(docs, tokenizer_file(BYTE_RANKS))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as a table before the next reads it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
