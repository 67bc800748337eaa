"""Phrases whose words occur together far more often than apart.

The texts are one weighted graph of words. At every position starts an edge: the longest phrase of
up to four words, which leads from its first words to its last ones. Edges are counted where the
texts are read and then added up. Everything shorter follows from them: a phrase occurs as often as
edges begin with it, edges being shorter than four words only where a piece of text ends or a rare
pair of words follows. A phrase that passes most of its occurrences on to one phrase a word longer
is an inner part of an unbranched path and is folded into the longer phrase.

A phrase can be frequent only if all its pairs of neighbouring words are. Pairs are therefore
counted first, by hash, and edges end before a rare pair. That keeps almost all phrases that
occur once or twice from being shuffled, and changes no count of a frequent phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.batches import map_rows
from starmart.llm.hashes import as_long, is_marked, marked, mixed, numbered
from starmart.session import stored

LONGEST = 4
LEAST_COUNT = 30
# A phrase is folded into a longer one that holds this share of its occurrences, in percent.
FOLDED_PERCENT = 80
SCALE = 2_000_000
# Text counted at a time. Its words take about thirty times as much memory.
SLICE_BYTES = 3 << 20
# No text holds this byte, so it can stand for the end of a piece.
END = b"\xff"
BREAKS = b".,;:!?\n\x0b\x0c\r"
FOLDING = bytes.maketrans(BREAKS + bytes(range(65, 91)), END * len(BREAKS) + bytes(range(97, 123)))


def pieces(texts: list[bytes | None]) -> list[bytes]:
    """The lower-cased (A-Z) words of all texts in order, with :data:`END` after each piece."""
    joined = END.join([t or b"" for t in texts]).translate(FOLDING) + END
    return joined.replace(END, b" " + END + b" ").split()


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    """For each language its words in order, their numbers, and the hash of the pair that each
    word forms with the next (0 across the end of a piece)."""
    langs = pc.fill_null(batch.column("lang"), "und")
    for lang in pc.unique(langs).to_pylist():
        texts = batch.column("text").filter(pc.equal(langs, lang)).cast(pa.binary()).to_pylist()
        words = pieces(texts)
        ids, hashes = numbered(words)
        each, seed = hashes[ids], np.uint64(xxhash.xxh64_intdigest(lang.encode()))
        pair = np.maximum(mixed(each[:-1] * np.uint64(3) + each[1:] + seed), np.uint64(1))
        end = ids == ids[-1]
        pair[end[:-1] | end[1:]] = 0
        yield lang, words, ids, np.append(pair, np.uint64(0))


def pair_counts(batch: pa.RecordBatch) -> Iterator[dict]:
    """How often each pair of neighbouring words occurs, by its hash."""
    for _, _, _, pair in by_language(batch):
        counts = pc.value_counts(pa.array(as_long(pair[pair != 0])))
        yield {"key": counts.field("values"), "n": counts.field("counts")}


def edges(ids: np.ndarray, goes_on: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different edges of one language: where each first starts, its words, and its count.
    ``goes_on`` tells for every word whether an edge may lead on to the next one."""
    size, reached = np.ones(len(ids), "i8"), np.ones(len(ids), bool)
    code = ids
    for step in range(1, LONGEST):
        reached = reached & np.append(goes_on, np.zeros(step, bool))[step - 1:][:len(ids)]
        size += reached
        following = np.where(reached, np.append(ids[step:], np.zeros(step, "i8")) + 1, 0)
        # Numbering the sequences anew after each word keeps the codes small, hence exact.
        code = pa.array(code * (len(ids) + 2) + following).dictionary_encode().indices.to_numpy(
            ).astype("i8")
    first = np.zeros(code.max(initial=-1) + 1, "i8")
    first[code[::-1]] = np.arange(len(ids))[::-1]
    return first, size[first], np.bincount(code)


def edge_counter(common_pairs: np.ndarray, spark: SparkSession):
    """A function for :func:`map_rows` that counts the edges of a slice of texts."""
    shared = spark.sparkContext.broadcast(common_pairs)

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        for lang, words, ids, pair in by_language(batch):
            starts, sizes, counts = edges(ids, (pair != 0) & is_marked(shared.value, pair))
            kept = [i for i, s in enumerate(starts.tolist()) if words[s] != END]
            phrases = [b" ".join(words[s:s + n]) for s, n in zip(
                starts[kept].tolist(), sizes[kept].tolist())]
            yield {"lang": [lang] * len(kept), "words": sizes[kept],
                   "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "n": counts[kept]}

    return count


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """Phrases of two to four words found at least ``least_count`` times in the texts of one
    language (``docs``: ``text, lang`` and any other columns), with how strongly they hold together.

    Returns ``lang, phrase, a, l, r, n, score``: the phrase's count, those of the two parts at its
    weakest joint, all words of the language, and ``floor(2000000 * a / (l + r))`` there. Phrases
    inside a longer one that holds 80% of their occurrences are left out. Phrases do not cross
    ``. , ; : ! ?`` or line ends. A missing language counts as ``und``; null and empty texts add
    nothing; repeated rows count each time.
    """
    spark = docs.sparkSession
    texts = docs.select(docs["text"], docs["lang"])
    pairs = map_rows(texts, pair_counts, "key long, n long", SLICE_BYTES).groupBy("key").agg(
        F.sum("n").alias("n"))
    common = marked(pairs.where(F.col("n") >= least_count))
    counted = map_rows(texts, edge_counter(common, spark),
                       "lang string, words int, phrase string, n long", SLICE_BYTES)
    graph = stored(counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")), "phrases")

    flow = graph.select("lang", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("words")), lambda k: F.struct(
            k.alias("words"), F.call_function("substring_index", "phrase", F.lit(" "), k)
            .alias("phrase")))).alias("start")).groupBy("lang", "start.words", "start.phrase").agg(
                F.sum("n").alias("a"))
    frequent = stored(flow.where(F.col("a") >= least_count), "frequent-phrases")

    rest = lambda phrase, words, k: F.call_function("substring_index", phrase, F.lit(" "), k - words)
    head = lambda phrase, k: F.call_function("substring_index", phrase, F.lit(" "), k)
    phrases = frequent.where(F.col("words") > 1)
    words = F.col("words")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), words - 1))).select(
        "lang", "phrase", "a", "words", "cut", head("phrase", F.col("cut")).alias("head"),
        rest("phrase", words, F.col("cut")).alias("rest"))
    part = lambda name, count: frequent.select("lang", F.col("phrase").alias(name),
                                               F.col("a").alias(count))
    score = F.expr(f"CAST({SCALE} * CAST(a AS DECIMAL(20, 0)) AS DECIMAL(38, 0))"
                   " div (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = (cuts.join(part("head", "l"), ["lang", "head"]).join(part("rest", "r"), ["lang", "rest"])
               .groupBy("lang", "phrase", "a", "words")
               .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("joint")))
    longer = phrases.where(words > 2).select("lang", F.col("a").alias("longer"), F.explode(F.array(
        head("phrase", words - 1), rest("phrase", words, F.lit(1)))).alias("phrase")).groupBy(
            "lang", "phrase").agg(F.max("longer").alias("longer"))
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    inner = F.coalesce(wide("longer") * 100 >= wide("a") * FOLDED_PERCENT, F.lit(False))
    totals = graph.groupBy("lang").agg(F.sum("n").alias("n"))
    return weakest.join(longer, ["lang", "phrase"], "left").where(~inner).join(
        totals, "lang").select("lang", "phrase", "a", "joint.l", "joint.r", "n", "joint.score")


def top_collocations(spark: SparkSession, source_dir: str, k: int = 2000) -> DataFrame:
    """The ``k`` strongest phrases of each language of ``documents``."""
    found = collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
