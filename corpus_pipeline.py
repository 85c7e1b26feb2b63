"""A training corpus from raw documents, one stage after the other.

Each stage reads what the one before it has kept and returns a DataFrame. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.bpe import encode_documents
from bidscope.llm.exact_dedup import exact_duplicates
from bidscope.llm.jaccard_join import jaccard_groups
from bidscope.llm.language import identify_languages
from bidscope.llm.mixing import mix_sources
from bidscope.llm.queries import default_tokenizer, language_model
from bidscope.llm.storage import keep_table, saved


#: So many rows of two numbers are sent to every task; more are joined by a shuffle.
SMALL = 200_000


def _without_dropped(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` without those that ``decisions`` (doc_id, text_hash, kept) drops.

    Rows that agree in doc_id and text are one document, which stays if any of them
    does. Few documents are dropped as a rule, so texts are shuffled only beyond
    ``SMALL`` dropped ones.
    """
    judged = decisions.groupBy("doc_id", "text_hash").agg(F.max("kept").alias("kept"))
    dropped = saved(judged.where(~F.col("kept")).select("doc_id", "text_hash"))
    if dropped.count() <= SMALL:
        dropped = F.broadcast(dropped)
    same = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.xxhash64("d.text") == F.col("w.text_hash"))
    return docs.alias("d").join(dropped.alias("w"), same, "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, null ones too, and those whose language the model can't tell.

    Repeated rows share their fate, and all columns stay as they are, whatever their names.
    """
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return identify_languages(whole, language_model(docs)).where("accepted").select("doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, all columns included.

    Null and empty texts are equal. Of rows that repeat doc_id and text, one stays.
    """
    return _without_dropped(docs, exact_duplicates(docs)).dropDuplicates(["doc_id", "text"])


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles, all columns included.

    Texts without words, null ones too, resemble nothing and stay.
    """
    return _without_dropped(docs, jaccard_groups(docs, n=5, percent=80))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them two or three times, so that sources come near their target weights.

    Documents without a source form one of their own; those without words are left
    out. Rows that agree in doc_id and text share the largest number. All columns stay.
    """
    wanted = mix_sources(docs).where("copies > 0").groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies"))
    same = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.xxhash64("d.text") == F.col("w.text_hash"))
    turns = F.explode(F.sequence(F.lit(1), F.col("w.copies").cast("int")))
    return docs.alias("d").join(wanted.alias("w"), same).select(F.struct("d.*").alias("doc"), turns).select("doc.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, as little-endian unsigned 32-bit integers; none for an empty or null text."""
    return encode_documents(docs, default_tokenizer()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language identification", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("source mix", weighted_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, writing what each one keeps before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = keep_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
