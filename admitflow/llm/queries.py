"""Corpus jobs over the tables of a data folder, one function per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.llm import (exact_dedup, language_model, lexical_search, mixing, packing, quality, simhash, toxicity,
                           url_filter, vector_search)
from admitflow.llm.common import id_remainder, table


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each token of each document lies in training sequences of 2,048 tokens."""
    return packing.pack(table(spark, root, "documents"), payload={"ids_crc32": F.crc32("ids")})


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose SimHash fingerprints are linked by at most three differing bits."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes, and when."""
    return (mixing.plan_mix(table(spark, root, "documents"), carry=("doc_id",))
            .select("doc.doc_id", "size", "source_size", "target", "taken", "positions")
            # The id spreads documents without a position over all tasks.
            .sort(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the ids is held out from training."""
    docs = table(spark, root, "documents")
    held_out = id_remainder(4) == 2
    model = toxicity.train(docs, table(spark, root, "labels").where(~held_out))
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.3).cast("int").alias("predicted")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document; a fifth of the ids is held out from training."""
    docs = table(spark, root, "documents")
    held_out = id_remainder(5) == 0
    forest = quality.train(docs, table(spark, root, "labels").where(~held_out))
    return (quality.score_quality(docs.select("doc_id", "text"), forest)
            .select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
                    (F.col("quality") >= 0.3).cast("int").alias("predicted")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's url, by rule or by its host's path template."""
    return url_filter.judge_urls(table(spark, root, "pages"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest others of every hundredth vector."""
    return vector_search.nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every text's log10 probability; a seventh of the ids is held out from training."""
    return language_model.score_texts(table(spark, root, "documents"), id_remainder(7) == 2)


def best_benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.best_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
