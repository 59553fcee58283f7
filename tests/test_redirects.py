"""Redirect resolution over captured responses: chains, loops, missing locations, hop limit."""

import datetime as dt

from trawl import schemas
from trawl.operators import fetch

NOW = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
B = "https://r.example.com"


def _responses(spark):
    # Captured responses made up for the test: chains, loops and broken locations.
    rows = []
    rid = 0

    def add(url, status, location=None, error=None):
        nonlocal rid
        rid += 1
        rows.append((rid, url, NOW, status, location, "text/html", 10, "<p>", error))

    add(f"{B}/zero", 200)
    add(f"{B}/one", 301, "/one-target")
    add(f"{B}/one-target", 200)
    for i in range(9):
        add(f"{B}/nine{i}", 302, f"{B}/nine{i + 1}")
    add(f"{B}/nine9", 200)
    for i in range(10):
        add(f"{B}/ten{i}", 302, f"/ten{i + 1}")
    add(f"{B}/ten10", 200)
    add(f"{B}/self", 301, f"{B}/self")
    add(f"{B}/ping", 302, "/pong")
    add(f"{B}/pong", 302, "/ping")
    add(f"{B}/empty", 302, "")
    add(f"{B}/null", 302, None)
    add(f"{B}/out", 301, "https://elsewhere.org/x")
    add("https://elsewhere.org/x", 200)
    add(f"{B}/net", 0, None, "timeout")
    add(f"{B}/bad", 302, "http://[bad")
    add(f"{B}/old", 302, "/gone")
    return spark.createDataFrame(rows, schemas.RESPONSES)


def test_redirect_cases(spark):
    starts = ["zero", "one", "nine0", "ten0", "self", "ping", "empty", "null", "out", "net", "bad",
              "old", "never"]
    urls = spark.createDataFrame([(f"{B}/{s}",) for s in starts], "url string")
    got = {r.url.rsplit("/", 1)[1]: r for r in fetch.resolve_redirects(urls, _responses(spark)).collect()}
    assert (got["zero"].final_status, got["zero"].hops, got["zero"].error) == (200, 0, None)
    assert got["one"].final_url == f"{B}/one-target" and got["one"].chain == [f"{B}/one"]
    assert (got["nine0"].final_status, got["nine0"].hops, got["nine0"].final_url) == (200, 9, f"{B}/nine9")
    assert (got["ten0"].final_status, got["ten0"].hops) == (0, 10)
    assert got["ten0"].error.startswith("Too many redirects")
    assert got["self"].error == f"Redirect loop detected at {B}/self" and got["self"].final_status == 301
    assert got["ping"].error == f"Redirect loop detected at {B}/ping" and got["ping"].hops == 1
    assert got["empty"].error == "Redirect with no Location header"
    assert got["null"].error == "Redirect with no Location header"
    assert got["out"].final_url == "https://elsewhere.org/x" and got["out"].error is None
    assert (got["net"].final_status, got["net"].error) == (0, "timeout")
    assert (got["bad"].final_status, got["bad"].error) == (0, "invalid redirect location")
    assert got["old"].error == "not captured" and got["old"].final_status is None
    assert got["never"].error == "not captured" and got["never"].hops == 0
