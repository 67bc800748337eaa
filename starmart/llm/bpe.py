"""Byte-pair encoding and decoding with forced boundaries.

A vocabulary's merges can only ever build its own tokens. Where two neighbouring symbols never
stand side by side inside any token, no merge can cross: the text may be cut there, the
fragments encoded independently and their ids concatenated, with the same result as encoding the
text whole. White space never occurs in a token, so every text falls apart into short fragments
that repeat a lot, and each distinct fragment is encoded once per worker.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from operator import add
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.batches import map_rows, per_task, texts

END_OF_WORD = "</w>"
# Endings that the tokenizer makes words of their own, unless other punctuation precedes them.
CONTRACTION = re.compile(b"'(?:s|t|re|ve|m|ll|d)")
# Kinds of characters: words are runs of letters or of others, and single digits.
SPACE, LETTER, DIGIT, OTHER = range(4)
# Marks the end of a word among fragments; texts that hold this control character are encoded
# word by word.
WORD_END, WORD_END_BYTE = 1, b"\x01"
# Distinct fragments remembered per Python worker; a full memory starts afresh.
CACHED = 500_000


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def load_spec(path: str) -> str:
    """The tokenizer file's text, to be broadcast: a vocabulary of a few MB at most."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def kind_of(char: str) -> int:
    """The kind of a Latin-1 character."""
    if char in "\t\n\v\f\r \x85\xa0":
        return SPACE
    return {"L": LETTER, "N": DIGIT}.get(unicodedata.category(char)[0], OTHER)


class Codec(dict):
    """Encodes with the vocabulary of a ``tokenizers`` file whose words end in ``</w>``.

    As a dict it maps each fragment of Latin-1 text to its ids (little-endian unsigned 32 bit),
    filling itself on demand.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer, models

        config = json.loads(spec)
        model = config["model"]
        vocab, merges = model["vocab"], [tuple(m) for m in model["merges"]]
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.special = {text: np.uint32(i).tobytes() for text, i in special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.tokens = [""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in [*vocab.items(), *special.items()]:
            self.tokens[i] = token
        tokenizer = Tokenizer.from_str(spec)
        self.normalize = tokenizer.normalizer.normalize_str
        self.split_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self.words: dict[str, bytes] = {}
        # The vocabulary writes bytes as symbols: printable ones stand for themselves, the
        # others follow from U+0100 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        self.symbols = {b: 256 + i for i, b in enumerate(others)}
        self.ending = models.BPE(vocab=vocab, merges=merges, end_of_word_suffix=END_OF_WORD)
        self.inner = models.BPE(vocab=vocab, merges=merges)
        self.joined, self.joined_at_end = set(), set()
        for token in vocab:
            ends = token.endswith(END_OF_WORD)
            symbols = token.removesuffix(END_OF_WORD)
            pairs = [symbols[i:i + 2] for i in range(len(symbols) - 1)]
            self.joined.update(pairs[:-1] if ends else pairs)
            self.joined_at_end.update(pairs[-1:] if ends else [])
        self.kinds = np.array([kind_of(chr(c)) for c in range(256)], "u1")
        spelled = [chr(c).encode().decode("latin-1").translate(self.symbols) for c in range(256)]
        self.meet = np.array([a[-1] + b[0] in self.joined for a in spelled for b in spelled])
        self.meet_at_end = np.array([a[-1] + b[0] in (self.joined_at_end if len(b) == 1 else
                                                      self.joined)
                                     for a in spelled for b in spelled])

    def fragments(self, word: str) -> list[str]:
        """``word`` cut wherever its neighbouring symbols never meet inside a token."""
        met = [*map(self.joined.__contains__, map(add, word, word[1:]))]
        if met:
            met[-1] = word[-2:] in self.joined_at_end
        if all(met):
            return [word]
        cuts = [i for i, together in enumerate(met, 1) if not together]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _fragment(self, fragment: str, ends: bool) -> bytes:
        model = self.ending if ends else self.inner
        ids = [t.id for t in model.tokenize(fragment)]
        return pack(f"<{len(ids)}I", *ids)

    def _any_text(self, text: str) -> bytes:
        """Encodes word by word; right for every character."""
        out = []
        for word, _ in self.split_words(self.normalize(text)):
            if word not in self.words:
                if len(self.words) >= CACHED:
                    self.words.clear()
                *front, end = self.fragments(word)
                self.words[word] = b"".join(
                    [*(self._fragment(f, False) for f in front), self._fragment(end, True)])
            out.append(self.words[word])
        return b"".join(out)

    def _latin_text(self, raw: bytes) -> bytes:
        """Encodes lower-case Latin-1 text: finds all cuts at once, one byte a character."""
        chars = np.frombuffer(b" " + raw + b" ", "u1")
        kind = self.kinds[chars]
        chars = np.where(kind == SPACE, np.uint8(32), chars)
        # ends[i]: a word ends between characters i and i + 1
        ends = (kind[:-1] != kind[1:]) | (kind[1:] == DIGIT)
        if b"'" in raw:
            for m in CONTRACTION.finditer(raw):
                if kind[m.start()] != OTHER:  # the character before, as chars starts with a space
                    ends[m.start() + 1:m.end()] = False
                    ends[m.end()] = True
        pair = chars[:-1].astype("u2") << 8 | chars[1:]
        cuts = np.where(np.append(ends[1:], True), self.meet_at_end[pair], self.meet[pair]) ^ True
        blank = kind[:-1] == SPACE
        ends &= ~blank
        cuts &= ~blank
        # A space follows each fragment, a mark and a space each word.
        spread = np.repeat(chars[:-1], 1 + (cuts | ends) + ends)
        at = np.cumsum(1 + (cuts | ends) + ends) - 1
        spread[at[cuts | ends]] = 32
        spread[at[ends] - 1] = WORD_END
        return b"".join(map(self.__getitem__, spread.tobytes().split()))

    def __missing__(self, fragment: bytes) -> bytes:
        symbols = fragment.rstrip(WORD_END_BYTE).decode("latin-1")
        if not symbols.isascii() or not symbols.isprintable():
            symbols = symbols.encode().decode("latin-1").translate(self.symbols)
        encoded = self._fragment(symbols, fragment[-1] == WORD_END)
        if len(self) >= CACHED:
            self.clear()
        self[fragment] = encoded
        return encoded

    def _plain(self, text: str) -> bytes:
        try:
            raw = text.lower().encode("latin-1")
        except UnicodeEncodeError:
            return self._any_text(text)
        return self._any_text(text) if WORD_END_BYTE in raw else self._latin_text(raw)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers. The vocabulary's special
        tokens are recognized where their exact text occurs."""
        if "<|" not in text:
            return self._plain(text)
        return b"".join(self.special[part] if part in self.special else
                        self._plain(part)
                        for part in self.special_pattern.split(text))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids`` as the tokenizer file defines it: it names no decoder, so tokens
        are joined by spaces with their word ends showing. Unknown ids are left out."""
        return " ".join([self.tokens[i] for i in ids if i < len(self.tokens)])


_codecs: dict[int, Codec] = {}


def worker_codec(spec: str) -> Codec:
    """One codec per Python worker and vocabulary, kept between tasks."""
    key = hash(spec)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(spec)
    return _codecs[key]


def encode_texts(docs: DataFrame, spec: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token ids of every text: ``id, ids`` (``ids`` an array of int). A null text is empty and
    has no ids; rows with equal ids stay separate rows."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    @per_task
    def encoder():
        codec = worker_codec(shared.value)

        def encode(batch: pa.RecordBatch) -> Iterator[dict]:
            yield {"id": batch.column("id"),
                   "ids": [np.frombuffer(codec.encode(t), "<u4").astype("i4")
                           for t in texts(batch)]}
        return encode

    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    return map_rows(rows, encoder, "id long, ids array<int>")


def decode_ids(encoded: DataFrame, spec: str) -> DataFrame:
    """The texts of ``id, ids`` rows as ``id, text``; null ids decode to empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)

    @per_task
    def decoder():
        codec = worker_codec(shared.value)

        def decode(batch: pa.RecordBatch) -> Iterator[dict]:
            yield {"id": batch.column("id"),
                   "text": [codec.decode(ids or ()) for ids in batch.column("ids").to_pylist()]}
        return decode

    return map_rows(encoded.select("id", "ids"), decoder, "id long, text string")


def token_digests(docs: DataFrame, spec: str) -> DataFrame:
    """Round trip of every document in one pass: its number of tokens, and SHA-256 digests of
    its ids (decimal, joined by spaces) and of the text decoded from them."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    @per_task
    def tokenizer():
        codec = worker_codec(shared.value)

        def summarize(batch: pa.RecordBatch) -> Iterator[dict]:
            out = {"doc_id": batch.column("doc_id"), "n_tokens": [], "ids_sha256": [],
                   "decoded_sha256": []}
            for text in texts(batch):
                ids = np.frombuffer(codec.encode(text), "<u4").tolist()
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(digest(" ".join(map(str, ids))))
                out["decoded_sha256"].append(digest(codec.decode(ids)))
            yield out
        return summarize

    return map_rows(docs.select("doc_id", "text"), tokenizer,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents`` of ``source_dir``."""
    return token_digests(spark.read.parquet(f"{source_dir}/documents.parquet"),
                         load_spec(vocabulary_path()))
