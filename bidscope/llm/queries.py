"""Each operator applied to its whole table, with the columns that reports need."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.bpe import encode_documents
from bidscope.llm.exact_dedup import exact_duplicates
from bidscope.llm.jaccard_join import jaccard_groups
from bidscope.llm.language import LanguageModel, identify_languages, train_language_model
from bidscope.llm.mixing import mix_sources
from bidscope.llm.periodic_runs import periodic_runs
from bidscope.llm.personal_data import KINDS, find_personal_data, train_personal_data_model
from bidscope.llm.prefix_trie import NODE, ends_digests, prefix_trie
from bidscope.llm.repeated_passages import repeated_passages
from bidscope.llm.secret_scan import scan_secrets
from bidscope.llm.sharding import shard_documents
from bidscope.llm.vector_dedup import similar_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty shards of near-equal bytes, with each document's shard and place in it."""
    return shard_documents(_table(spark, sf_dir, "documents"), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts and the document that stays of each."""
    return exact_duplicates(_table(spark, sf_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from each document."""
    return mix_sources(_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in each document."""
    return scan_secrets(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel"
    )


def held_out() -> Column:
    """True for a quarter of all documents, by their id, which is kept from training to measure accuracy."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def language_model(docs: DataFrame) -> LanguageModel:
    return train_language_model(docs.where(~held_out()).select("doc_id", "text", "lang"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, by a model that has not seen a quarter of them."""
    docs = _table(spark, sf_dir, "documents")
    return identify_languages(docs.select("doc_id", "text"), language_model(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them."""
    return encode_documents(_table(spark, sf_dir, "documents"), default_tokenizer()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_groups(_table(spark, sf_dir, "documents"), n=3, percent=90).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return similar_vectors(_table(spark, sf_dir, "embeddings"), cosine=0.95)


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of fifty words or more that several documents share."""
    return repeated_passages(_table(spark, sf_dir, "documents"), least_words=50)


def run_report(docs: DataFrame) -> DataFrame:
    """The number of runs in each document, its longest one, and digests of all runs and of the collapsed text."""
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS shorter, r.start AS start, r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    length, period = -F.col("longest.shorter"), F.col("longest.period")
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Addresses and numbers of persons in each document: counts and digest of their usual forms, and all spans."""
    docs = _table(spark, sf_dir, "documents")
    found = find_personal_data(docs, train_personal_data_model(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    place = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(
        F.transform(F.concat("usual", "disguised"), lambda s: F.struct(F.array_position(place, s.kind).alias("place"), s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind")))
    )
    number = lambda kind: F.size(F.filter("usual", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, KINDS), F.sha2(listed("usual"), 256).alias("base_sha256"), listed(ordered).alias("spans"),
        F.size("disguised").cast("long").alias("n_disguised"),
    )


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of conversations, with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(ends_digests(ends), NODE, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
