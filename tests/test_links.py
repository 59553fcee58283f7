"""Link extraction from made-up HTML pages covering the markup edge cases."""

from pyspark.sql import functions as F

from trawl import schemas
from trawl.functions import html
from trawl.operators import links

PAGE = "https://www.example.com/dir/page.html"

# Pages made up for the tests: (resp_id, body)
BODIES = [
    (1, '<a href="/a">x</a><A HREF=\'/b\'>y</A><a class=x href=/c?utm_source=z>z</a><a href="">e</a>'),
    (2, '<base href="/other/"><a href="rel">x</a><base href="/ignored/">'),
    (3, '<base href=""><a href="rel">x</a><base href="/later/">'),
    (4, '<base href="http://[bad"><a href="rel">x</a>'),
    (5, '<!-- <a href="/commented">c</a> --><script>var t = \'<a href="/script">\';</script>'
        '<style>a{}</style><a href="/kept?a=1&amp;b=2">k</a>'),
    (6, '<a href="/dup">1</a><a href="/dup#x">2</a><link rel="canonical" href="/dup">'
        '<link rel="alternate" hreflang="de" href="/de"><link rel="stylesheet" href="/s.css">'),
    (7, '<a rel="nofollow" href="/nf">x</a><a href="/f">y</a><a rel="NoFollow" href="/both">'
        '<a href="/both">'),
    (8, '<meta name="Robots" content="noindex,\tnofollow\n"><a href="/x">x</a>'),
    (9, '<p>no links at all</p>'),
    (10, '<a href="mailto:a@example.com">m</a><a href="https://example.org/">o</a>'
         '<a href="&#47;num&#x2F;x">n</a>'),
]


def _responses(spark):
    rows = [(rid, PAGE, None, 200, None, "text/html; charset=utf-8", None, body, None)
            for rid, body in BODIES]
    rows.append((11, PAGE, None, 200, None, "application/pdf", None, '<a href="/pdf">', None))
    rows.append((12, PAGE, None, 429, None, "text/html", None, '<a href="/limited">', None))
    return spark.createDataFrame(rows, schemas.RESPONSES)


def _by_page(df, col="link"):
    out = {}
    for r in df.orderBy("resp_id", "pos").collect():
        out.setdefault(r.resp_id, []).append(r[col])
    return out


def test_anchor_links_raw_in_order(spark):
    got = _by_page(links.anchor_links(_responses(spark)), "href")
    assert got[1] == ["/a", "/b", "/c?utm_source=z"]
    assert got[5] == ["/kept?a=1&b=2"]
    assert got[10][2] == "/num/x"
    assert 9 not in got and 11 not in got


def test_effective_base(spark):
    got = dict(links.effective_base(_responses(spark)).collect())
    assert got[2] == "https://www.example.com/other/"
    assert got[3] == PAGE
    assert got[4] == PAGE
    assert got[1] == PAGE


def test_extract_links(spark):
    got = _by_page(links.extract_links(_responses(spark)))
    assert got[1] == ["https://www.example.com/a", "https://www.example.com/b", "https://www.example.com/c"]
    assert got[2] == ["https://www.example.com/other/rel"]
    assert got[3] == ["https://www.example.com/dir/rel"]
    assert got[5] == ["https://www.example.com/kept?a=1&b=2"]
    assert got[6] == ["https://www.example.com/dup", "https://www.example.com/de"]
    assert got[10] == ["https://www.example.com/num/x"]
    assert 11 not in got and 12 not in got


def test_canonical_and_alternate(spark):
    r = _responses(spark)
    assert _by_page(links.canonical_links(r), "href") == {6: ["/dup"]}
    assert _by_page(links.alternate_links(r), "href") == {6: ["/de"]}


def test_distinct_links_per_page(spark):
    df = links.distinct_links_per_page(_responses(spark)).filter(F.col("resp_id") == 6)
    got = {r.href: (r.first_pos, r.occurrences) for r in df.collect()}
    assert got == {"/dup": (0, 2), "/dup#x": (1, 1), "/de": (3, 1)}


def test_nofollow_filter(spark):
    df = links.nofollow_filter(_responses(spark))
    got = _by_page(df)
    assert got[7] == ["https://www.example.com/f", "https://www.example.com/both"]
    assert 8 not in got
    assert df.filter(F.col("noindex")).count() == 0


def test_spark_plan_keeps_html_out_of_shuffles(spark):
    plan = links.extract_links(_responses(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_attribute_values_are_matched_once(spark):
    """However often decoding names a value, the tag is searched for it once."""
    value = html.decode_entities(html.attr(F.col("tag"), "href"))
    # Tags made up for the test.
    tags = {'<a href="/a?b=1&amp;c=2">': "/a?b=1&c=2", "<a href='/it\"s'>": '/it"s', "<a class=x href=/plain>": "/plain",
            '<a href="">': "", "<a href>": "", '<a href="/open>': "", "<a name=href>": None}
    found = spark.createDataFrame([(t,) for t in tags], "tag string").select("tag", value.alias("v")).collect()
    assert {r.tag: r.v for r in found} == tags
    assert str(value).count("regexp_extract(") == 1
