"""Corpus jobs over a folder of Parquet tables, each taking the session and the folder."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    corpus_scores,
    decontamination,
    fingerprints,
    language_id,
    manifest,
    mixing,
    near_duplicates,
    pseudonyms,
    secret_scan,
    token_counts,
    token_files,
    url_filter,
)
from starloom.llm.text import stored, word_count
from starloom.operators.keys import ensure_checkpoint_dir

URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sized = stored(documents(spark, sf_dir).select("doc_id", "source", word_count("text").alias("size")))
    return mixing.mix(sized, F.col("size")).select("doc_id", "size", "source_size", "target", "taken")


def remainder(key: str, by: int) -> Column:
    """A fixed pseudo-random number below ``by`` for a document, from the CRC-32 of its id as text; null counts as empty."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % by


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = documents(spark, sf_dir).select("doc_id", "text", "lang", (remainder("doc_id", 4) == 2).alias("held_out"))
    profiles = language_id.learn_profiles(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language_id.predict_language("text", profiles).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")


def count_section_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every line of every document, each document encoded as a whole.

    ``tokenizer`` is the path of a rank file; by default the multilingual one in the folder that TOKENIZER_DIR names.
    """
    ranks = Path(tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken").read_bytes()
    return documents(spark, sf_dir).select("doc_id", F.inline(token_counts.count_section_tokens("text", ranks)))


def score_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of every document under a backoff model and a unigram baseline, learned from nine tenths of them."""
    docs = documents(spark, sf_dir).select("doc_id", "text", (remainder("doc_id", 10) == 0).alias("held_out"))
    scores, train_tokens = corpus_scores.score_corpus(docs, ~F.col("held_out"))
    return scores.select(
        "doc_id", (remainder("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def pseudonymize_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text with personal data replaced, and the number of replaced values."""
    docs = documents(spark, sf_dir)
    return docs.select("doc_id", pseudonyms.pseudonymize("text", pseudonyms.session_key(spark)).alias("p")).select("doc_id", "p.text", "p.replaced")


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every place in a document that holds a benchmark item, with up to one edit in twenty characters."""
    indexes = decontamination.index_blocks(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return decontamination.find_benchmark(documents(spark, sf_dir), "doc_id", indexes)


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the three basic kinds' spans."""
    found = secret_scan.find_secrets(documents(spark, sf_dir).select("doc_id", "text"))
    basic = F.filter("secrets", lambda s: s["order"] < 3)

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secret_scan.spans_text(basic), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("secrets")).alias("spans"))


def compare_fingerprints(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, with their likeness to each other and to the next text.

    ``versions`` has ``key`` (unique), ``doc_id``, ``text``, ``edited_text`` and ``next_key``.  ``near_texts`` is the
    number of other fingerprints within three bits, looked up for documents whose id is divisible by 50.
    """
    texts = versions.select("key", "doc_id", "next_key", F.length("text").cast("long").alias("n_chars"),
                            F.sha2("edited_text", 256).alias("edited_sha256"),
                            F.inline(F.array(*[F.struct(F.lit(edited).alias("edited"), F.col(text).alias("text"))
                                               for edited, text in ((False, "text"), (True, "edited_text"))])))
    keys = ["key", "doc_id", "next_key", "n_chars", "edited_sha256"]
    found = fingerprints.fingerprints(texts, [*keys, "edited"])
    paired = stored(found.groupBy(*keys).agg(
        F.max(F.when(~F.col("edited"), F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("edited"), F.col("fingerprint"))).alias("changed")))
    following = paired.select(F.col("key").alias("next_key"), F.col("own").alias("following"))
    asked = paired.where("doc_id % 50 = 0").select(F.col("own").alias("fingerprint"))
    near = fingerprints.search(asked, paired.select(F.col("own").alias("fingerprint"))).groupBy("query").agg(
        (F.count("*") - 1).alias("near_texts"))
    return paired.join(following, "next_key").join(near, (F.col("own") == F.col("query")) & (F.col("doc_id") % 50 == 0), "left").select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_hex("own").alias("fingerprint"),
        fingerprints.as_hex("changed").alias("edited_fingerprint"),
        fingerprints.likeness("own", "changed").alias("near_edited"),
        fingerprints.likeness("own", "following").alias("near_next"), "near_texts")


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(documents(spark, sf_dir)).withColumn(
        "fingerprint", fingerprints.as_hex("fingerprint"))


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule; hosts with an unwanted word are listed."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.unwanted_hosts(pages)).drop("url")


def verify_rows(rows: DataFrame, fields: list[str], claimed: list[str], group: str = "lang", key: str = "doc_id") -> DataFrame:
    """The manifest of all rows, and whether each row still fits it when its fields are read from the columns ``claimed``."""
    leaves = rows.select(group, key, manifest.leaf_digest(*fields).alias("leaf"), manifest.leaf_digest(*claimed).alias("claimed"))
    proofs = manifest.prove(leaves, group, key)
    return proofs.select(
        key, "leaf", "subroot", "root", manifest.path_digest("path").alias("proof_sha256"),
        manifest.folded_root("claimed", "sides", "path").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def write_token_ids(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Store every document's token ids in packed files and read them back: place, number and checksum of each one's.

    ``tokenizer`` is the path of a tokenizer's JSON file; by default the byte-level one in the folder that TOKENIZER_DIR names.
    """
    definition = Path(tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").read_bytes()
    folder = f"{ensure_checkpoint_dir(spark)}/token-ids-{uuid.uuid4().hex}"
    index = token_files.write_token_files(documents(spark, sf_dir), folder, definition)
    return token_files.read_token_files(index).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
