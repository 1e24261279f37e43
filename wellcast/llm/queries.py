"""The operators applied to a folder of tables with production settings.

Every function takes ``(spark, source_dir)`` and reads whole tables
(``<source_dir>/<name>.parquet``).  Tokenizer files are found in the folder that the
environment variable ``TOKENIZER_DIR`` names unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.llm import (
    bpe_codec,
    decontamination,
    html_extraction,
    importance_resampling,
    lexical_search,
    license_scan,
    line_dedup,
    personal_data,
    quality_classifier,
    simhash_dedup,
    substring_dedup,
    token_counts,
    topk_search,
)

BYTE_RANKS, PIECE_MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
KEPT_QUALITY = 0.3
CONTEXT_TOKENS = 4096
#: A near benchmark passage may be a word longer on either side, and one word of ten may differ.
NEAR_SLOP, NEAR_CHANGED = 1, 1


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others, in 1/1024 steps."""
    vectors = _table(spark, source_dir, "embeddings").where(
        "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long"))
    return topk_search.top_k(vectors.select("vec_id", steps.alias("values")), F.col("vec_id") % 100 == 0, 10)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in 35-word passages that occur elsewhere, and a digest of the rest."""
    kept = substring_dedup.drop_repeats(_table(spark, source_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page."""
    texts = html_extraction.main_texts(_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the three-line blocks that stand in an earlier one."""
    return line_dedup.drop_repeated_lines(_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed", "text")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    groups = simhash_dedup.near_duplicates(_table(spark, source_dir, "documents"), shingle=4, max_bits=4)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences named or quoted in each document."""
    return license_scan.scan_licenses(_table(spark, source_dir, "documents"))


def byte_tokens(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level token counts of every document, with digests of the ids and of the text they decode to."""
    ranks = tokenizer_file(BYTE_RANKS, tokenizers)
    encoded = bpe_codec.encode_texts(_table(spark, source_dir, "documents"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return bpe_codec.decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones outside the held-out fold."""
    scores = quality_classifier.quality_scores(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= KEPT_QUALITY).cast("int"))


def piece_counts(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(
        _table(spark, source_dir, "documents"), tokenizer_file(PIECE_MODEL, tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which benchmark items stand in each document, how many of its words they cover, and which are nearly quoted."""
    found = decontamination.contamination(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"),
        slop=NEAR_SLOP, changed=NEAR_CHANGED)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"), "near_item_ids")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the rules' matches, and all spans as text."""
    found = personal_data.find_personal_data(_table(spark, source_dir, "documents"))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda s: s.kind == kind)

    both = F.concat("base", "added")
    ordered = F.concat(*[F.sort_array(of(both, kind)) for kind in personal_data.KINDS])
    return found.select(
        "doc_id", *[F.size(of(F.col("base"), kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(text(F.col("base")).cast("binary"), 256).alias("base_sha256"), text(ordered).alias("spans"))


def benchmark_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical_search.rank_documents(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), 10)


def benchmark_like_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts, with every document's weight."""
    return importance_resampling.resample(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
