"""One entry point per corpus job: ``job(spark, folder)`` reads the tables in ``folder``
and returns the result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendwatch.llm import benchmark_leaks, disclosure, fill_in_middle as infilling, language_mixture, line_rules
from blendwatch.llm import near_duplicates as near, packing, quality_model, repeated_lines as lines, repeated_passages as passages, tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents survive line-by-line cleaning, with their counts."""
    return line_rules.clean_lines(_table(spark, folder, "documents")).drop("clean_text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or terms that disclose it."""
    found = disclosure.find_personal_data(_table(spark, folder, "documents"))
    base = disclosure.KINDS[:4]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    sure = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *map(count, base), F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's languages, learned from three quarters of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_mixture.identify_languages(_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and bytes of each document."""
    return tokens.count_tokens(_table(spark, folder, "documents"), tokenizer_file())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and which one of each group stays."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    found = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learned from two thirds of the labels."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = quality_model.fit_quality(documents, _table(spark, folder, "labels"), ~held_out)
    return quality_model.score_quality(documents, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return benchmark_leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the
    result and of the text put together again from it."""
    found = infilling.fill_in_middle(_table(spark, folder, "documents"))
    restored = infilling.original_text(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that ten or more documents have."""
    found = lines.drop_repeated_lines(_table(spark, folder, "documents"), min_documents=10)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
