"""Secrets in texts: assignments and access keys by pattern, encoded keys by structure.

A pattern alone takes any long run of letters for a key. Base64 and hexadecimal runs are
therefore decoded, and reported only if the bytes parse as a key: nested ASN.1 lengths that add
up, an OpenSSH key's length-prefixed fields, or a signed token whose header names an algorithm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.batches import map_rows

ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
# Candidates for decoding.
# A signed token is looked for once in each run of its characters that has two dots after it.
SIGNED_TOKEN = re.compile(
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.)[A-Za-z0-9_-]*?"
    r"(eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*)")
BASE64_KEY = re.compile(r"(?:M[A-I]|AAAA|b3Blbn)[A-Za-z0-9+/]{30}")
# Keys are wrapped to lines, which can be indented; in quoted strings line ends are escaped.
BASE64_LINE = re.compile(r"(?:[ \t]*(?:\r?\n|(?:\\+r)?\\+n)[ \t]*)?([A-Za-z0-9+/]+)")
PADDING = re.compile("={0,2}")
HEX_KEY = re.compile("30[0-9A-Fa-f]{60,}")
SSH_FILE = b"openssh-key-v1\x00"
SSH_NAME = re.compile(rb"(ssh|ecdsa|sk|aes|none|chacha)[\w@.-]*")
# Kinds in the order in which spans of the same start are listed; the first three are patterns.
KINDS = ("assign", "access", "hex", "signed_token", "der_key", "ssh_key")
BASE_KINDS = 3
Span = tuple[int, int, int]  # start, place in KINDS, end


def nested_lengths(data: bytes, depth: int = 0) -> int:
    """Number of ASN.1 elements in ``data`` if their lengths fill it exactly, else 0."""
    at, n = 0, 0
    while at < len(data):
        if at + 2 > len(data):
            return 0
        tag, length = data[at], data[at + 1]
        at += 2
        if length > 127:
            size = length & 127
            if not 1 <= size <= 4 or at + size > len(data):
                return 0
            length = int.from_bytes(data[at:at + size])
            at += size
        if at + length > len(data):
            return 0
        if tag & 0x20 and depth < 8:
            inner = nested_lengths(data[at:at + length], depth + 1)
            if length and not inner:
                return 0
            n += inner
        at, n = at + length, n + 1
    return n


def is_der_key(data: bytes) -> bool:
    """A sequence of several well-formed elements that begins, as keys do, with a version number,
    a modulus or the name of an algorithm."""
    if len(data) < 32 or data[0] != 0x30 or nested_lengths(data) < 3:
        return False
    body = 2 + (data[1] & 127 if data[1] > 127 else 0)
    return data[body] in (0x02, 0x30)


def der_size(data: bytes) -> int:
    """Bytes of the ASN.1 element that ``data`` begins with, by its own length."""
    if data[1] < 128:
        return 2 + data[1]
    size = data[1] & 127
    return 2 + size + int.from_bytes(data[2:2 + size])


def field_ends(data: bytes, at: int) -> Iterator[int]:
    """Ends of the length-prefixed fields from ``at`` on that ``data`` holds whole."""
    while at + 4 <= len(data):
        at += 4 + int.from_bytes(data[at:at + 4])
        if at > len(data):
            return
        yield at


def ssh_key_size(data: bytes) -> int:
    """Bytes of the OpenSSH private key file, or of the length-prefixed fields beginning with a
    key type, that ``data`` begins with; 0 if there is neither."""
    file = data.startswith(SSH_FILE)
    first = len(SSH_FILE) if file else 0
    ends = list(islice(field_ends(data, first), 3 if file else None))
    name = data[first + 4:ends[0]] if ends else b""
    if not SSH_NAME.fullmatch(name) or len(ends) < (2 if file or name.startswith(b"ssh-ed") else 3):
        return 0
    if file:  # the number of keys, the public key and the private one
        ends = list(islice(field_ends(data, ends[-1] + 4), 2))
    # Files that are cut short, and certificates, which hold other fields too, have no known end.
    return len(data) if file and len(ends) < 2 or b"-cert-" in name else ends[-1]


def is_signed_token(text: str) -> bool:
    """Whether the part before the first dot decodes to a header that names an algorithm."""
    header = text.split(".")[0]
    try:
        fields = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def _unwrapped(text: str, start: int, most: int) -> tuple[str, list[tuple[int, int]]]:
    """Up to ``most`` base64 characters from ``start`` on, without line ends, and for each line
    how many there are up to its end and where it ends."""
    parts, lines, n = [], [], 0
    while n < most and (line := BASE64_LINE.match(text, start)):
        parts.append(line[1][:most - n])
        n, start = n + len(parts[-1]), line.start(1) + len(parts[-1])
        lines.append((n, start))
    return "".join(parts), lines


def _decoded(text: str) -> bytes:
    text = text[:len(text) - (len(text) % 4 == 1)]
    return base64.b64decode(text + "=" * (-len(text) % 4))


def encoded_key(text: str, start: int) -> tuple[int, int] | None:
    """Place in :data:`KINDS` and end of the base64 key that begins at ``start``, if one does. The
    key's own lengths tell its end: the next line's first word can look like more of it."""
    head = _decoded(text[start:start + 32])
    if der := head[0] == 0x30:
        size = der_size(head)
        if size * 4 > 3 * (len(text) - start):
            return None
        encoded, lines = _unwrapped(text, start, -(-size * 4 // 3))
        data = _decoded(encoded)[:size]
        if len(data) < size or not is_der_key(data):
            return None
    else:
        if not head.startswith(SSH_FILE) and not SSH_NAME.match(head, 4):
            return None
        encoded, lines = _unwrapped(text, start, len(text))
        size = ssh_key_size(_decoded(encoded))
        if not size:
            return None
    characters = -(-size * 4 // 3)
    n, end = next(line for line in lines if line[0] >= characters)
    return 4 if der else 5, PADDING.match(text, end - (n - characters)).end()


def encoded_keys(text: str) -> Iterator[Span]:
    """Spans of the base64 keys in ``text``. Each line is tried at the first place that looks like
    a key's beginning."""
    at = 0
    while m := BASE64_KEY.search(text, at):
        if key := encoded_key(text, m.start()):
            yield m.start(), *key
            at = key[1]
        else:
            at = BASE64_LINE.match(text, m.start()).end()


def find_secrets(text: str) -> list[Span]:
    """All spans of secrets in ``text`` in code points, by start and then kind."""
    found: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in ASSIGNED_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "eyJ" in text:
        found += [(m.start(1), 3, m.end()) for m in SIGNED_TOKEN.finditer(text)
                  if is_signed_token(m[1])]
    found += encoded_keys(text)
    for m in HEX_KEY.finditer(text):
        # As with base64, the key's own length tells its end: more digits can follow.
        data = bytes.fromhex(m[0][:len(m[0]) & -2])
        if is_der_key(data := data[:der_size(data)]):
            found.append((m.start(), 4, m.start() + 2 * len(data)))
    return sorted(found)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each run of overlapping spans replaced by ``[SECRET]``."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (an array of ``kind, start, end``) of every row of ``docs``
    (``doc_id, text``). A null or empty text has none."""

    def scan(batch: pa.RecordBatch) -> Iterator[dict]:
        yield {"doc_id": batch.column("doc_id"),
               "spans": [[{"kind": KINDS[k], "start": a, "end": b}
                          for a, k, b in find_secrets(t or "")]
                         for t in batch.column("text").to_pylist()]}

    return map_rows(docs.select("doc_id", "text"), scan,
                    "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets masked in ``text``, and ``n_chars``, if there is one, set to the new
    length where the text changed. All rows and other columns stay."""
    text, count = docs.columns.index("text"), "n_chars" in docs.columns

    def mask(batch: pa.RecordBatch) -> Iterator[dict]:
        clean = []
        for t in batch.column("text").to_pylist():
            spans = find_secrets(t) if t else []
            clean.append(masked(t, spans) if spans else None)
        yield {"doc": batch.column("doc"), "clean": clean}

    schema = T.StructType([T.StructField("clean", T.StringType()),
                           T.StructField("doc", docs.schema)])
    found = map_rows(docs.select(docs["text"], F.struct(*docs.columns).alias("doc")), mask, schema)
    columns = [F.col("doc")[c].alias(c) for c in docs.columns]
    columns[text] = F.coalesce("clean", "doc.text").alias("text")
    if count:
        columns[docs.columns.index("n_chars")] = F.when(
            F.col("clean").isNotNull(), F.length("clean")).otherwise(F.col("doc.n_chars")).cast(
            docs.schema["n_chars"].dataType).alias("n_chars")
    return found.select(*columns)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts per pattern, all spans as
    ``kind:start:end``, and a digest of the spans that patterns found."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:BASE_KINDS]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return secret_spans(docs).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:BASE_KINDS]],
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
