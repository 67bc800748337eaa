"""A copy of the activity log for analysts who must not learn who the users are."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.columns import user_id_text
from starmart.plans.store import TableStore
from starmart.session import new_output_dir
from starmart.sources import tables

_BLOCK = 64  # bytes SHA-256 takes in at a time


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of ``text`` in UTF-8 as lowercase hex digits; NULL stays NULL.

    Without ``secret`` nobody can compute it, not even by trying out all ids. The plan holds a form of
    the secret, so keep query plans and event logs of such a job as safe as the secret itself.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    padded = lambda byte, rest: F.concat(F.lit(bytearray(k ^ byte for k in key)), rest)
    inner = F.unhex(F.sha2(padded(0x36, text.cast("binary")), 256))
    return F.sha2(padded(0x5C, inner), 256)


def anonymous_rows(log: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """One row for each row of ``log``: keys in place of user and session ids, no names, and gender
    and location only where at least ``k`` users share that very combination.

    The same ``secret`` gives the same keys, so later copies fit together. Logged-out rows have no
    user key. Users and sessions with equal numbers get different keys.
    """
    if not secret:
        raise ValueError("an empty secret would let anyone compute the keys")
    user = user_id_text("user_id")
    place = ["gender", "location"]
    shared = (log.select(*place, user.alias("uid")).where(F.col("uid").isNotNull()).distinct()
              .groupBy(*place).agg(F.count(F.lit(1)).alias("n_users")).where(F.col("n_users") >= k)
              .select(*[F.col(c).alias(f"shared_{c}") for c in place]))
    same = [log[c].eqNullSafe(shared[f"shared_{c}"]) for c in place]
    key = lambda kind, value: keyed_hash(F.concat(F.lit(f"{kind}:"), value), secret)
    # A combination that too few users share finds no partner here and so becomes NULL.
    return log.join(shared, same, "left").select(
        key("user", user).alias("user_key"),
        key("session", F.col("session_id").cast("string")).alias("session_key"),
        "item_in_session", "ts", "page", "level", F.col("shared_gender").alias("gender"),
        F.col("shared_location").alias("location"), "artist", "song", "length")


def publish_anonymous_log(spark: SparkSession, source_dir: str, secret: str | None = None,
                          k: int = 5) -> DataFrame:
    """Write the anonymous copy of the log of ``source_dir`` as a table of its own and return it.
    Without a ``secret`` a new one is drawn and forgotten: no other copy then fits this one."""
    store = TableStore(spark, new_output_dir(spark, "anonymous-log"))
    rows = anonymous_rows(tables.listen_events(spark, source_dir), secret or secrets.token_hex(32), k)
    store.write("anonymous_log", rows, "publish")
    return store.read("anonymous_log", schemas.ANONYMOUS_LOG)
