"""Shared chunks of bodies, crawler traps, and robots caches that are brought into agreement."""

import datetime as dt
import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from trawl import schemas
from trawl.jobs import pages
from trawl.operators import chunks, traps
from trawl.sources import tables

NOON = dt.datetime(2024, 3, 1, 12)


def test_an_insertion_adds_few_chunks():
    """Made-up texts: cuts follow the content, sizes stay within bounds."""
    rng, added = random.Random(8), []
    for _ in range(40):
        text = "".join(rng.choices("etaoin shrdlu<>/=", k=60_000)).encode()
        old = chunks.split(text)
        at = rng.randrange(len(text))
        new = chunks.split(text[:at] + b"one more sentence" + text[at:])
        assert b"".join(old) == text and all(256 <= len(c) <= 8192 for c in old[:-1]) and 0 < len(old[-1]) <= 8192
        added.append(len(set(new) - set(old)))
    assert sum(added) / len(added) <= 2.5
    assert chunks.split(b"") == [b""] and chunks.split(b"x" * 100) == [b"x" * 100]
    assert [len(c) for c in chunks.split(b"x" * 20_000)][:-1] in ([8192, 8192], [256] * 78)
    long = random.Random(9).randbytes(3 << 20)      # several blocks hash like one
    assert set(chunks.split(long)[-50:]) <= set(chunks.split(long[12_345:]))


def test_bodies_come_back_from_shared_chunks(spark, odd_dir, tmp_path):
    responses = tables.responses(spark, odd_dir).dropDuplicates(["resp_id"])
    bodies = {r.resp_id: r.body for r in responses.collect() if r.body is not None}
    half = responses.where("resp_id % 2 = 0")
    chunks.store_bodies(spark, half, str(tmp_path))
    captures, stored = chunks.store_bodies(spark, responses, str(tmp_path))
    assert {r.resp_id: r.body for r in chunks.restore_bodies(captures, stored).collect()} == bodies
    rows = stored.collect()
    assert len(rows) == len({r.chunk_id for r in rows}) and all(hashlib.sha256(r.chunk).hexdigest() == r.chunk_id for r in rows)
    assert captures.count() == len(bodies)
    assert sum(len(r.chunk) for r in rows) < sum(len(b.encode()) for b in bodies.values())
    assert chunks.body_chunks(captures, stored).count() == captures.agg(F.sum(F.size("chunk_ids"))).first()[0]


def _plain_traps(rows, children, share):
    latest = {}
    for r in rows:
        if r.url not in latest or (r.fetched_at, r.resp_id) > (latest[r.url].fetched_at, latest[r.url].resp_id):
            latest[r.url] = r
    below = defaultdict(list)
    for r in latest.values():
        if not 200 <= r.status <= 299 or r.body is None:
            continue
        rest = r.url.split("#")[0].split("://", 1)[1]
        rest, _, query = rest.partition("?")
        host, *path = rest.split("/")
        parts = [host.lower().split(":")[0], *filter(None, path), *(["?" + query] if query else [])]
        content = re.sub(r"[0-9\s]", "", re.sub("<[^>]*>", "", r.body))
        for i in range(1, len(parts)):
            below["/".join(parts[:i])].append((parts[i], content))
    found = {p: (len(v), len({c for c, _ in v}), len({b for _, b in v})) for p, v in below.items()}
    return {(p, *v) for p, v in found.items() if v[1] >= children and v[2] <= share * v[0]}


def test_traps(spark, odd_dir):
    """Real captures, a made-up calendar that never ends, and a made-up large section of real articles."""
    made = [(10**9 + i, f"https://example.com/calendar/2024/day-{i}?view=month", NOON, 200, None, "text/html", None,
             f"<p id={i}>No events on day {i}</p>", None) for i in range(80)]
    made += [(2 * 10**9 + i, f"https://example.com/articles/{i}", NOON, 200, None, "text/html", None, "word" * (i + 1), None) for i in range(80)]
    responses = tables.responses(spark, odd_dir).unionByName(spark.createDataFrame(made, schemas.RESPONSES))
    found = {tuple(r) for r in traps.trap_prefixes(responses).collect()}
    assert found == _plain_traps(responses.collect(), 50, 0.1)
    assert ("example.com/calendar/2024", 80, 80, 1) in found and not any("articles" in row[0] for row in found)
    many = {tuple(r) for r in traps.trap_prefixes(responses, 2, 0.9).collect()}
    assert many == _plain_traps(responses.collect(), 2, 0.9) and len(many) > len(found)
