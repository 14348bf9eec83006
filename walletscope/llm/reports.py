"""The registered corpus queries: each reads the tables of a folder, runs one
operator over all their rows and returns its result as a table."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.llm import (
    decontamination, mixing, pseudonyms, quality_rules, quality_votes, repeated_passages, simhash,
    toxicity)
from walletscope.sources.tables import read_table

# The session setting that holds the secret key of the pseudonyms.
KEY_SETTING = "spark.walletscope.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the session. Where none is set, a random one is drawn for the
    session, so pseudonyms stay linked within it but not with those of other sessions."""
    if not spark.conf.get(KEY_SETTING, ""):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The text statistics of each document and whether the learned rules keep it."""
    judged = quality_rules.judged(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each toxicity category for each document, and the verdict."""
    return toxicity.toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document contains, and how many of its words."""
    found = decontamination.contamination(read_table(spark, folder, "documents"),
                                          read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text with pseudonyms for personal data."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    new = pseudonyms.pseudonymised(F.col("text"), pseudonym_key(spark))
    return documents.select("doc_id", new.alias("new")).select("doc_id", "new.text", "new.n_replaced")


def quality_votes_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document by its nearest labelled neighbours."""
    return quality_votes.quality_scores(read_table(spark, folder, "documents"),
                                        read_table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one holds, and a digest of the rest."""
    left = repeated_passages.without_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix takes from each document."""
    return mixing.mixture(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
