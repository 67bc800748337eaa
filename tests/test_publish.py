"""The log copy for analysts tells users apart without naming them."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter, defaultdict

import pytest

from starmart import schemas
from starmart.plans import publish
from starmart.sources import tables

SECRET = "made up for this test"


def hashed(text, secret=SECRET):
    return hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()


def expected_rows(log, k):
    users = defaultdict(set)
    for r in log:
        if r.user_id:
            users[r.gender, r.location].add(r.user_id)
    for r in log:
        place = (r.gender, r.location)
        yield (hashed(f"user:{r.user_id}") if r.user_id else None, hashed(f"session:{r.session_id}"),
               r.item_in_session, r.ts, r.page, r.level,
               *(place if len(users[place]) >= k else (None, None)), r.artist, r.song, r.length)


@pytest.mark.parametrize("folder, k", [("sf0001", 2), ("sf0001", 5), ("odd", 2)])
def test_copy_equals_a_row_by_row_one(spark, folder, k, request):
    source = request.getfixturevalue(folder)
    copy = publish.publish_anonymous_log(spark, source, SECRET, k)
    assert copy.columns == schemas.ANONYMOUS_LOG.names
    log = tables.listen_events(spark, source).collect()
    assert Counter(map(tuple, copy.collect())) == Counter(expected_rows(log, k))


def test_keys_depend_on_the_secret(spark):
    rows = spark.createDataFrame([("7",), (None,)], "id string")
    for secret in ("a", "é" * 80):
        found = rows.select(publish.keyed_hash(rows["id"], secret)).collect()
        assert [r[0] for r in found] == [hashed("7", secret), None]
    with pytest.raises(ValueError):
        publish.anonymous_rows(spark.createDataFrame([], schemas.LISTEN_EVENTS), "")
