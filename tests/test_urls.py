"""URL normalisation N(href, base), its steps and the scope test S, row by row."""

import pytest
from pyspark.sql import functions as F

from trawl.functions import urls as U

# (raw, base, expected N)
CASES = [
    ("../b/./c/", "https://www.example.com/x/y/z", "https://www.example.com/x/b/c"),
    ("HTTP://WWW.Example.com:80/a#f", "https://x.example.com/", "http://www.example.com/a"),
    ("/p?b=2&a=1&UTM_Source=q", "https://example.com/", "https://example.com/p?a=1&b=2"),
    ("/p?a=1&a=2", "https://example.com/", "https://example.com/p?a=1&a=2"),
    ("/p?b=1&a=2&b=0", "https://example.com/", "https://example.com/p?a=2&b=1&b=0"),
    ("/the,", "https://example.com/", "https://example.com/the%2C"),
    ("/für", "https://example.com/", "https://example.com/f%C3%BCr"),
    ("/a%2Fb/", "https://example.com/", "https://example.com/a/b"),
    ("/a//", "https://example.com/", "https://example.com/a/"),
    ("mailto:x@example.com", "https://example.com/", None),
    ("javascript:void(0)", "https://example.com/", None),
    ("tel:+10000000", "https://example.com/", None),
    ("/a/b/a/b/a/b", "https://example.com/", "https://example.com/a/b/a/b/a/b"),
    ("https://example.com", None, "https://example.com/"),
    ("HTTPS://Example.COM/", None, "https://example.com/"),
    ("  https://example.com/x  ", None, "https://example.com/x"),
    ("not a url", None, None),
    ("ftp://example.com/", None, None),
    ("?q=a b", "https://example.com/x/y?z=1#f", "https://example.com/x/y?q=a+b"),
    ("", "https://example.com/x/y?z=1#f", "https://example.com/x/y?z=1"),
    ("#main", "https://example.com/x/y?z=1", "https://example.com/x/y?z=1"),
    ("//m.example.com/a/../b", "https://example.com/x", "https://m.example.com/b"),
    ("http://[bad/x", "https://example.com/", None),
    ("/a+b/(x)~", "https://example.com/", "https://example.com/a%2Bb/(x)~"),
    ("https://user:pw@Example.com:443/x?", None, "https://user:pw@example.com/x"),
    ("http://example.com:443/x", None, "http://example.com:443/x"),
    ("/%ff/x", "https://example.com/", "https://example.com/%ff/x"),
    ("/x?a&b=1+2&c=%7e", "https://example.com/", "https://example.com/x?a=&b=1+2&c=%7E"),
    ("/x?ref=1&Ref=2&fbclid=3&keep=4", "https://example.com/", "https://example.com/x?keep=4"),
    ("/x?utm_source=1", "https://example.com/", "https://example.com/x"),
    ("c", "https://example.com/a/b", "https://example.com/a/c"),
    ("../../../../c", "https://example.com/a/b", "https://example.com/c"),
    ("/a/./b/../c/.", "https://example.com/", "https://example.com/a/c"),
]


def _normalise(spark, rows):
    df = spark.createDataFrame(rows, "href string, base string")
    out = U.normalize_column(df, "href", "base", "n", keep_parts=True)
    out = out.withColumn("scope", U.in_scope(F.col("n_parts"), F.col("n")))
    return [(r.href, r.base, r.n, r.scope) for r in out.collect()]


def test_normalise_cases(spark):
    got = {(h, b): n for h, b, n, _ in _normalise(spark, [(h, b) for h, b, _ in CASES])}
    for href, base, expected in CASES:
        assert got[(href, base)] == expected, (href, base)


def test_normalise_is_idempotent_on_plain_urls(spark):
    # '%2F' and '//' in a raw path can create new segments, so N(N(x)) may differ there.
    plain = [(h, b) for h, b, _ in CASES if "%2F" not in h and "//" not in h.split("://", 1)[-1]]
    firsts = [n for _, _, n, _ in _normalise(spark, plain) if n]
    again = _normalise(spark, [(n, None) for n in firsts])
    for href, _, n, _ in again:
        assert n == href


SCOPE = [
    ("https://example.com/", True),
    ("https://a.b.example.com/x", True),
    ("https://www.example.com.mirror.test/x", False),
    ("https://example.org/", False),
    ("https://notexample.com/", False),
    ("https://example.com/" + "/".join(["s%d" % i for i in range(15)]), True),
    ("https://example.com/" + "/".join(["s%d" % i for i in range(16)]), False),
    ("https://example.com/a/b/a/b/a/b", True),
    ("https://example.com/a/b/a/b/a/b/a", False),
    ("https://example.com/A/a/A/a/A/a", True),
    ("https://example.com/" + "x" * 2028, True),
    ("https://example.com/" + "x" * 2027 + "/y", False),
]


def test_scope(spark):
    df = spark.createDataFrame([(u,) for u, _ in SCOPE], "u string")
    got = dict(df.select("u", U.in_scope_text(F.col("u")).alias("s")).collect())
    for url, expected in SCOPE:
        assert got[url] == expected, url


@pytest.mark.parametrize("path,expected", [("/", 0), ("/a", 1), ("/a/b/a", 2), ("/a/a/a/a/b", 4),
                                           ("//a//a/", 2)])
def test_max_segment_repeat(spark, path, expected):
    df = spark.createDataFrame([(path,)], "p string")
    assert df.select(U.max_segment_repeat(F.col("p"))).first()[0] == expected


def test_steps_keep_other_parts(spark):
    df = spark.createDataFrame([("HTTP://User@Ex.COM:80/A/B/?Z=1&utm_term=x#Frag", None)],
                               "href string, base string")
    df = U.resolve_column(df, "href", "base", "p")
    lowered = df.select(U.assemble(U.lower_host(F.col("p")))).first()[0]
    assert lowered == "http://User@ex.com:80/A/B/?Z=1&utm_term=x#Frag"
    ported = df.select(U.assemble(U.default_port(F.col("p")))).first()[0]
    assert ported == "HTTP://User@Ex.COM/A/B/?Z=1&utm_term=x#Frag"
    tracked = df.select(U.assemble(U.strip_tracking(U.strip_fragment(F.col("p"))))).first()[0]
    assert tracked == "HTTP://User@Ex.COM:80/A/B/?Z=1"


def test_real_candidates_normalise_without_python(spark, tables_dir):
    from trawl.sources import tables
    c = tables.candidates(spark, tables_dir)
    n = U.normalize_column(c, "href", "parent_url", "url").filter(F.col("url").isNotNull())
    plan = n._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert n.count() > 0


# ---------------------------------------------------------------- brute-force comparison

def _python_normalise(href, base):
    """Independent N(href, base) with the standard library, for comparison on real rows."""
    import re
    from urllib.parse import quote, quote_plus, unquote_to_bytes, unquote_plus, urljoin, urlsplit

    href = re.sub(r"^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$", "", href or "")
    if not re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", href) and not base:
        return None
    try:
        resolved = urljoin(base, href) if base else href
        parts = urlsplit(resolved)
        port = parts.port
    except ValueError:
        return None
    scheme = parts.scheme.lower()
    if scheme not in ("http", "https") or not parts.hostname:
        return None
    netloc = parts.netloc.rsplit("@", 1)
    user = netloc[0] + "@" if len(netloc) == 2 else ""
    host = parts.hostname
    if port is not None and not ((scheme == "http" and port == 80) or (scheme == "https" and port == 443)):
        host += ":%d" % port
    params = []
    for p in parts.query.split("&"):
        if not p:
            continue
        name = p.split("=", 1)[0]
        try:
            key = unquote_plus(name, errors="strict")
        except UnicodeDecodeError:
            key = name
        if key.lower() in U.TRACKING_PARAMS:
            continue
        params.append((key, p))
    params = [p for _, p in sorted(params, key=lambda kp: kp[0])]

    def form(s):
        try:
            s = unquote_plus(s, errors="strict")
        except UnicodeDecodeError:
            s = unquote_plus(s)
        return quote_plus(s, safe="*")

    query = "&".join(form(p.split("=", 1)[0]) + "=" + form(p.split("=", 1)[1] if "=" in p else "")
                     for p in params)
    path = parts.path or ""
    if path.endswith("/") and path != "/":
        path = path[:-1]
    try:
        if re.search(r"%(?![0-9A-Fa-f]{2})", path):
            raise ValueError
        decoded = unquote_to_bytes(path).decode("utf-8")
        path = quote(decoded, safe="/@:!~*'()")
    except (UnicodeDecodeError, ValueError):
        pass
    path = path or "/"
    return f"{scheme}://{user}{host}{path}" + (f"?{query}" if query else "")


def test_normalise_matches_python_on_candidates(spark, tables_dir):
    from trawl.sources import tables
    c = tables.candidates(spark, tables_dir).select("cand_id", "href", "parent_url")
    rows = U.normalize_column(c, "href", "parent_url", "url").collect()
    differ = []
    for r in rows:
        expected = _python_normalise(r.href, r.parent_url)
        if expected != r.url:
            differ.append((r.href, r.parent_url, r.url, expected))
    assert not differ[:5], f"{len(differ)} of {len(rows)} differ"
