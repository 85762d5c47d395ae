"""The corpus operators over a folder of tables, each over its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.llm import (
    decontamination, exact_dedup, fingerprints, hidden_markov, mixing, packing, phrases, quality, sharding, shingle_join, toxicity, unigram_tokens, whitening)
from squadlens.sources.tables import read_table

#: From this score on, a document counts as one of those looked for.
LIKELY = 0.7


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, folder))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    copies = mixing.sample_copies(documents(spark, folder))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays of each group of equal texts."""
    return exact_dedup.find_copies(documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of near equal bytes, with equal texts in one shard."""
    rows = sharding.assign_shards(documents(spark, folder), 24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _fold(parts: int) -> Column:
    """Which of `parts` folds a document is in, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def quality_model(spark: SparkSession, folder: str) -> quality.Model:
    """The quality classifier; a quarter of the labels is held out of its training."""
    labels = read_table(spark, folder, "labels").where(_fold(4) != 2).select("doc_id", F.col("quality").alias("label"))
    return quality.train(documents(spark, folder), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one."""
    return _judged(quality.score_quality(documents(spark, folder), quality_model(spark, folder)), _fold(4) == 2)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a third of the labels is held out of training."""
    docs, held_out = documents(spark, folder), _fold(3) == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return _judged(toxicity.score_toxicity(docs, toxicity.train(docs, labels)), held_out)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return shingle_join.near_duplicates(documents(spark, folder)).select("doc_id", "n_shingles", "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, beside those of its edited text and of the next document."""
    return fingerprints.compare_with_edits(documents(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has under a unigram tokenizer."""
    return unigram_tokens.count_tokens(documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a hidden Markov model; a tenth is held out of training."""
    docs, held_out = documents(spark, folder), _fold(10) == 0
    scores = hidden_markov.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 32 directions of most variance, each scaled to variance 1."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return phrases.best_phrases(documents(spark, folder))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat ten words or more of a benchmark item."""
    return decontamination.contamination(documents(spark, folder), read_table(spark, folder, "benchmark"))
