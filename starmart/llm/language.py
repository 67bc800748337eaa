"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled documents per language with Spark. The table of log
probabilities (one column per language) is broadcast, and each text gathers and sums only the
rows of the n-grams it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.batches import map_rows

ORDERS = (1, 2, 3)
HASH_BITS = 16
# Training reads about this many labelled documents of each language at most, chosen by a hash
# of the id; smaller languages are read whole.
TRAINING_DOCUMENTS = 4000
# The broadcast table has at most 2 ** 24 numbers (64 MB): up to 256 languages have 2 ** 16 buckets
# each, more have fewer.
TABLE_BITS = 24
# More labels than there are languages in the world, by far, are a mistake.
MOST_LABELS = 1 << 16
# N-grams that count as independent evidence: the score of longer texts is tempered to this.
EVIDENCE = 40
UNKNOWN = "und"
BLOCK = 1 << 18


def bucket_bits(languages: int) -> int:
    """Bits of a bucket's number when the table holds so many languages."""
    return min(HASH_BITS, TABLE_BITS - max(languages - 1, 0).bit_length())


def ngram_buckets(text: str, bits: int = HASH_BITS) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams of ``text``, in blocks."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    for start in range(0, len(points), BLOCK):
        rolling = np.zeros(0, "u4")
        for order in range(1, max(ORDERS) + 1):
            block = points[start + order - 1:start + order - 1 + BLOCK]
            if not len(block):
                break
            rolling = (rolling[:len(block)] * np.uint32(0x01000193) if order > 1 else 0) ^ block
            if order in ORDERS:
                mixed = (rolling + np.uint32(order)) * np.uint32(0x9E3779B1)
                yield mixed >> np.uint32(32 - bits)


def has_letters(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # one row per bucket, one column per language

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` with 0 for a text without letters,
        and for every text if no language was learned."""
        if not self.languages or not has_letters(text):
            return UNKNOWN, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for buckets in ngram_buckets(text, bucket_bits(len(self.languages))):
            total += self.log_probabilities.take(buckets, axis=0).sum(axis=0, dtype="f8")
            n += len(buckets)
        total *= min(1.0, EVIDENCE / n)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learns from ``labelled`` (``doc_id, text, lang``); rows without text or language are left
    out. ``documents`` bounds how many are read per language, on average."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = dict(known.groupBy("lang").count().limit(MOST_LABELS + 1).collect())
    if len(sizes) > MOST_LABELS:
        raise ValueError(f"more than {MOST_LABELS} labels: is the label column right?")
    languages, bits = sorted(sizes), bucket_bits(len(sizes))
    if not languages:
        return LanguageModel([], np.zeros((1 << bits, 0), "f4"))
    one_in = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in
                                         (lang, -(-sizes[lang] // documents))]), F.col("lang"))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), one_in) == 0)

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        counts: dict[str, np.ndarray] = {}
        for lang, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "text"))):
            table = counts.setdefault(lang, np.zeros(1 << bits, "i8"))
            for buckets in ngram_buckets(text, bits):
                table += np.bincount(buckets, minlength=1 << bits)
        for lang, table in counts.items():
            held = np.flatnonzero(table)
            yield {"lang": [lang] * len(held), "bucket": held, "n": table[held]}

    parts = map_rows(sample.select("lang", "text"), count, "lang string, bucket int, n long")
    summed = parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((1 << bits, len(languages)), 0.5)
    column = summed["lang"].map({lang: i for i, lang in enumerate(languages)})
    table[summed["bucket"].to_numpy("i8"), column.to_numpy("i8")] += summed["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype("f4"))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc`` with ``lang_pred``, its ``score`` from 0 to 1
    and ``has_letters``. Only ``text`` is looked at: a null, empty or letterless one is ``und`` with
    score 0, and so is every text if ``model`` knows no language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch.column("text").to_pylist()
        found = [shared.value.predict(t) for t in texts]
        yield {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found],
               "has_letters": [has_letters(t) for t in texts], "doc": batch.column("doc")}

    schema = T.StructType([
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("has_letters", T.BooleanType()), T.StructField("doc", docs.schema)])
    return map_rows(docs.select(docs["text"], F.struct(*docs.columns).alias("doc")), predict,
                    schema)


def fold(column: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, from a model that has not seen a third
    of them (``held_out``)."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = train(docs.where(~held_out))
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select(F.col("doc.doc_id").alias("doc_id"), "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
