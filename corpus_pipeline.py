"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote. ``run`` writes the result of every stage but the
last below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, exact_dedup, language, packing, secrets, simhash
from starmart.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents in no language (no letters, or no text at all) and fills in missing
    language labels. Without any label to learn from, they stay missing."""
    found = language.with_language(docs, language.train(docs))
    lang = F.coalesce("doc.lang", F.when(F.col("score") > 0, F.col("lang_pred"))).alias("lang")
    return found.where("has_letters").select(
        *[lang if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: fingerprints of three-word shingles,
    linked at two or fewer differing bits."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces passwords, tokens and keys in the texts; no document goes."""
    return secrets.without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, bpe.load_spec(bpe.vocabulary_path()))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents`` of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
