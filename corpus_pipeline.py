"""The training-data pipeline: filter, deduplicate, decontaminate, pseudonymise and mix.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables, and returns the documents it keeps with all their columns.
Between stages the documents are written as Parquet and read again, so a lost
executor repeats one stage at most. The last stage returns the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscope.llm import decontamination, mixing, pseudonyms, simhash, toxicity
from walletscope.llm.reports import pseudonym_key
from walletscope.session import run_dir
from walletscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pseudonyms.with_pseudonyms(docs, pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is kept under the shared folder."""
    docs, out = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
