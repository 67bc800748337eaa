"""What the stored-table jobs return, column by column, against plain Python on made-up rows; and
inputs that are rare but must not break a job."""

from __future__ import annotations

import base64
import hashlib
import re
import time

import numpy as np
import pytest

from starmart.llm import  language, licenses, topk, toxicity


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("text", ["ratings" + " 4.0" * 5, "source code " * 7, "creative commons " * 5])
def test_repeated_words_are_no_license(spark, text):
    row = licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.labels, row.score) == ("", 0.0)


def test_a_repeated_query_is_one_query(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(40)] + [(0, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = topk.top_k(table.where("vec_id = 0"), table).collect()
    assert len({r.vec_id for r in found}) == len(found) == 10


def test_many_languages(spark):
    # Made-up languages, each with letters of its own.
    texts = [chr(0x4E00 + 3 * i) + chr(0x4E01 + 3 * i) * 3 for i in range(300)]
    docs = spark.createDataFrame([(i, t * 5, f"l{i}") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    model = language.train(docs)
    assert model.log_probabilities.size <= 1 << language.TABLE_BITS
    assert np.mean([model.predict(t)[0] == f"l{i}" for i, t in enumerate(texts)]) > 0.97


def test_quoted_terms_count_apart():
    lexicon = toxicity.Lexicon(["idiots"])
    counts = lambda text: [round(np.expm1(x)) for x in toxicity.features(text, lexicon)[1:]]
    assert counts("you are idiots, all of you idjots") == [1, 1, 0]
    assert counts('the word "idiots" was called rude') == [0, 0, 1]
