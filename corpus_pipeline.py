"""Prepare a text corpus for training: five stages from raw documents to a weighted mix.

Each stage takes the session, the documents its predecessor kept and the folder of tables, and returns
the documents it keeps.  ``run`` stores every stage's result and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, language_id, mixing, near_duplicates, pseudonyms
from starloom.llm.queries import documents
from starloom.llm.text import stored

#: Texts less like their nearest language are taken for no language at all.  Prose in a learned language scores 0.32 and more,
#: from 60 characters on; other languages and random letters score 0.29 at most.
LEAST_LIKENESS = 0.3


def columns(docs: DataFrame, **changed: Column) -> list[Column]:
    """The documents' columns out of the struct ``row``, some of them changed, whatever their names are."""
    return [changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns]


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages learned from the labelled ones, and label the others."""
    found = language_id.predict_language("text", language_id.learn_profiles(docs))
    # As rows of an array, predictions are made once for both the filter and the label.
    predicted = docs.select(F.struct("*").alias("row"), F.inline(F.array(found)))
    kept = predicted.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LIKENESS))
    return kept.select(columns(docs, lang=F.coalesce(F.col("row").getField("lang"), "lang_pred")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.deduplicate(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a passage of the benchmark."""
    return decontamination.without_benchmark(docs, decontamination.index_blocks(spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms."""
    replaced = pseudonyms.pseudonymize("text", pseudonyms.session_key(spark))
    changed = docs.select(F.struct("*").alias("row"), F.inline(F.array(replaced)))
    return changed.select(columns(docs, text=F.col("text"), n_chars=F.length("text").cast("long")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of words: one row for each copy of a document in the mix."""
    return mixing.mixed_texts(mixing.mix(docs)).withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language_id", keep_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("pseudonyms", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
