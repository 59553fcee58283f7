"""URL parsing, resolution, normalisation and scope tests as Catalyst expressions.

A URL is carried between steps as a *parts* struct
``(scheme, has_auth, user, host, port, path, query, fragment)``; a NULL struct
means "no URL".  Every step is a function ``parts -> parts`` that works both on
a column and inside ``transform`` over an array of parts, so the same code
normalises one link per row or all links of a page in one row.

Each step should be applied in its own projection (see :func:`apply_steps`):
a step reads fields of its input several times, and a separate projection keeps
Catalyst from inlining the previous step's whole expression at every read.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Query parameters that only track a visit; matched on the lower-cased name.
TRACKING_PARAMS = ["utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content",
                   "fbclid", "gclid", "ref", "sessionid", "phpsessid"]

SCOPE_HOST = "example.com"
MAX_URL_LENGTH = 2048
MAX_PATH_SEGMENTS = 15
MAX_SEGMENT_REPEATS = 3

# Default ports dropped from authorities, by scheme.
DEFAULT_PORTS = {"http": "80", "https": "443"}

# Characters a canonical path keeps literal besides A-Z a-z 0-9 - _ . * (which
# URL form encoding keeps already), with their percent codes.
PATH_LITERALS = {"!": "%21", "~": "%7E", "'": "%27", "(": "%28", ")": "%29",
                 "/": "%2F", "@": "%40", ":": "%3A"}

PARTS = ("scheme", "has_auth", "user", "host", "port", "path", "query", "fragment")

_BIG = 1 << 30
_REPLACEMENT = "\ufffd"  # what UTF-8 decoding yields for invalid bytes


def _null_str() -> Column:
    return F.lit(None).cast("string")


def _struct(fields: dict) -> Column:
    return F.struct(*[fields[name].alias(name) for name in PARTS])


def _with(p: Column, **changes: Column) -> Column:
    """Copy of parts ``p`` with some fields replaced; NULL stays NULL."""
    fields = {name: p[name] for name in PARTS}
    fields.update(changes)
    return F.when(p.isNotNull(), _struct(fields))


def _drop_last_char(s: Column) -> Column:
    return s.substr(F.lit(1), F.length(s) - 1)


# ---------------------------------------------------------------- parsing

def trim_link(s: Column) -> Column:
    """Strip leading and trailing white space and control characters."""
    return F.regexp_replace(s, r"^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$", "")


_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*"
# All parts in one pass: 1 scheme, 2 '//' authority, 3 'user@', 4 user, 5 host, 6 ':port' (or
# other text after the host), 7 path, 8 '?' query, 9 query, 10 '#' fragment, 11 fragment.
_ALL = (rf"(?s)^(?:({_SCHEME}):)?(//(([^/?#]*)@)?(\[[^\]/?#]*\]|[^:/?#]*)([^/?#]*))?"
        r"([^?#]*)(\?([^#]*))?(#(.*))?\z")
_SEP = "\u0001"  # joins the groups; a control character that URLs do not contain


def split_groups(s: Column) -> Column:
    """All eleven parts of a URL reference as an array, from a single regular-expression pass."""
    template = _SEP.join(f"${i}" for i in range(1, 12))
    return F.split(F.regexp_replace(s, _ALL, template), _SEP, -1)


def parts_from_groups(s: Column, g: Column) -> Column:
    """Parts struct (or NULL when unparsable) from the groups of :func:`split_groups`."""
    scheme, has_auth, has_user = g[0], g[1] != "", g[2] != ""
    user, host, after_host, path = g[3], g[4], g[5], g[6]
    has_query, query, has_fragment, fragment = g[7] != "", g[8], g[9] != "", g[10]
    port = F.when(after_host != "", F.regexp_extract(after_host, r"^:(.*)$", 1))
    host_ok = host.rlike(r"^(\[[0-9A-Fa-f:.]+\]|[^\[\]\s<>^|\\\"]*)$")
    port_ok = after_host.rlike(r"^(:[0-9]{0,5})?$") & F.coalesce(
        port.try_cast("int") <= 65535, F.lit(True))
    special = F.lower(scheme).isin("http", "https")
    auth_ok = host_ok & port_ok & ~(special & (host == ""))
    parts = _struct({
        "scheme": F.when(scheme != "", scheme),
        "has_auth": has_auth,
        "user": F.when(has_auth & has_user, user),
        "host": F.when(has_auth, host),
        "port": F.when(has_auth, port),
        "path": path,
        "query": F.when(has_query, query),
        "fragment": F.when(has_fragment, fragment),
    })
    return F.when(s.isNotNull() & (~has_auth | auth_ok), parts)


def parse(s: Column) -> Column:
    """Split a URL reference into parts (RFC 3986 appendix B); NULL when unparsable.

    A reference without a valid scheme has a NULL scheme (it is relative).  A
    host with an unbalanced '[' or a bad character, a non-numeric port, or an
    http(s) authority with an empty host makes the reference unparsable.  For
    many URLs, :func:`split_groups` in one projection and :func:`parts_from_groups`
    in the next evaluate the regular expression once per URL.
    """
    return parts_from_groups(s, split_groups(s))


def assemble(p: Column) -> Column:
    """Serialise parts back to a URL string."""
    authority = F.when(
        p["has_auth"],
        F.concat(F.lit("//"),
                 F.coalesce(F.concat(p["user"], F.lit("@")), F.lit("")),
                 F.coalesce(p["host"], F.lit("")),
                 F.coalesce(F.concat(F.lit(":"), p["port"]), F.lit("")))
    ).otherwise(F.lit(""))
    text = F.concat(
        F.coalesce(F.concat(p["scheme"], F.lit(":")), F.lit("")),
        authority,
        F.coalesce(p["path"], F.lit("")),
        F.coalesce(F.concat(F.lit("?"), p["query"]), F.lit("")),
        F.coalesce(F.concat(F.lit("#"), p["fragment"]), F.lit("")),
    )
    return F.when(p.isNotNull(), text)


# ---------------------------------------------------------------- resolution

def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 5.2.4 on an absolute path; other paths are returned unchanged."""
    segs = F.split(path.substr(F.lit(2), F.lit(_BIG)), "/")
    last = F.size(segs) - 1
    items = F.transform(segs, lambda s, i: F.struct(s.alias("s"), i.alias("i")))

    def step(acc, e):
        popped = F.when(F.size(acc) > 0, F.slice(acc, F.lit(1), F.size(acc) - 1)).otherwise(acc)
        end = F.array(F.lit(""))
        return (F.when(e["s"] == ".", F.when(e["i"] == last, F.concat(acc, end)).otherwise(acc))
                .when(e["s"] == "..", F.when(e["i"] == last, F.concat(popped, end)).otherwise(popped))
                .otherwise(F.concat(acc, F.array(e["s"]))))

    kept = F.aggregate(items, F.array().cast("array<string>"), step)
    has_dots = path.startswith("/") & path.rlike(r"(^|/)\.\.?(/|$)")
    return F.when(has_dots, F.concat(F.lit("/"), F.array_join(kept, "/"))).otherwise(path)


def resolve(r: Column, b: Column) -> Column:
    """Resolve reference parts ``r`` against base parts ``b`` (RFC 3986 5.2.2).

    A reference with its own scheme is kept apart from dot-segment removal.
    A relative reference without a usable base gives NULL.
    """
    has_scheme = r["scheme"].isNotNull()
    r_auth = r["has_auth"]
    r_path = r["path"]
    merged = F.when(b["has_auth"] & (b["path"] == ""), F.concat(F.lit("/"), r_path)).otherwise(
        F.concat(F.regexp_replace(b["path"], r"[^/]*$", ""), r_path))
    path = (F.when(has_scheme | r_auth, remove_dot_segments(r_path))
            .when(r_path == "", b["path"])
            .when(r_path.startswith("/"), remove_dot_segments(r_path))
            .otherwise(remove_dot_segments(merged)))
    query = F.when(has_scheme | r_auth | (r_path != ""), r["query"]).otherwise(
        F.when(r["query"].isNotNull(), r["query"]).otherwise(b["query"]))
    from_ref = has_scheme | r_auth
    fields = {
        "scheme": F.when(has_scheme, r["scheme"]).otherwise(b["scheme"]),
        "has_auth": F.when(from_ref, r_auth).otherwise(b["has_auth"]),
        "user": F.when(from_ref, r["user"]).otherwise(b["user"]),
        "host": F.when(from_ref, r["host"]).otherwise(b["host"]),
        "port": F.when(from_ref, r["port"]).otherwise(b["port"]),
        "path": path,
        "query": query,
        "fragment": r["fragment"],
    }
    usable = r.isNotNull() & (has_scheme | (b.isNotNull() & b["scheme"].isNotNull()))
    return F.when(usable, _struct(fields))


# ---------------------------------------------------------------- normalisation steps

def scheme_filter(p: Column) -> Column:
    """Keep http and https URLs only."""
    return F.when(F.lower(p["scheme"]).isin("http", "https"), p)


def strip_fragment(p: Column) -> Column:
    return _with(p, fragment=_null_str())


def lower_host(p: Column) -> Column:
    return _with(p, scheme=F.lower(p["scheme"]), host=F.lower(p["host"]))


def default_port(p: Column) -> Column:
    scheme = F.lower(p["scheme"])
    is_default = F.lit(False)
    for name, port in DEFAULT_PORTS.items():
        is_default = is_default | ((scheme == name) & (p["port"] == port))
    return _with(p, port=F.when(is_default, _null_str()).otherwise(p["port"]))


def _decoded_name(param: Column) -> Column:
    name = F.substring_index(param, "=", 1)
    return F.coalesce(F.try_url_decode(name), name)


def strip_tracking(p: Column) -> Column:
    """Remove tracking parameters (name compared in lower case); drop an empty query."""
    tracking = F.array(*[F.lit(n) for n in TRACKING_PARAMS])
    kept = F.filter(F.split(p["query"], "&"),
                    lambda x: ~F.array_contains(tracking, F.lower(_decoded_name(x))))
    nonempty = F.size(F.filter(kept, lambda x: x != ""))
    query = F.when(p["query"].isNull() | (nonempty == 0), _null_str()).otherwise(F.array_join(kept, "&"))
    return _with(p, query=query)


def sort_query(p: Column) -> Column:
    """Order parameters by decoded name (binary order), stable among equal names."""
    params = F.filter(F.split(p["query"], "&"), lambda x: x != "")
    keyed = F.transform(params, lambda x, i: F.struct(_decoded_name(x).alias("k"), i.alias("i"),
                                                      x.alias("t")))
    ordered = F.transform(F.array_sort(keyed), lambda e: e["t"])
    query = F.when(p["query"].isNull() | (F.size(params) == 0), _null_str()).otherwise(
        F.array_join(ordered, "&"))
    return _with(p, query=query)


def _form_recode(s: Column) -> Column:
    """Decode '+' and percent escapes, keeping a '%' that starts none, and encode again."""
    escaped = F.regexp_replace(s, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_encode(F.coalesce(F.try_url_decode(escaped), s))


def form_query(p: Column) -> Column:
    """Re-serialise the query in application/x-www-form-urlencoded form."""
    params = F.filter(F.split(p["query"], "&"), lambda x: x != "")

    def recode(x):
        value = F.when(x.contains("="), F.regexp_extract(x, r"(?s)^[^=]*=(.*)$", 1)).otherwise(F.lit(""))
        return F.concat(_form_recode(F.substring_index(x, "=", 1)), F.lit("="), _form_recode(value))

    query = F.when(p["query"].isNull() | (F.size(params) == 0), _null_str()).otherwise(
        F.array_join(F.transform(params, recode), "&"))
    return _with(p, query=query)


def trailing_slash(p: Column) -> Column:
    """Remove one trailing '/' from the path unless it is the root."""
    path = p["path"]
    return _with(p, path=F.when(path.endswith("/") & (path != "/"), _drop_last_char(path))
                 .otherwise(path))


def encode_path(path: Column) -> Column:
    """Percent-decode a path as UTF-8 and re-encode it canonically.

    A literal '+' is protected before decoding (form decoding would read it as a
    space).  A path that does not decode (bad escape, or invalid UTF-8, which
    shows up as a new U+FFFD) is returned unchanged.
    """
    decoded = F.try_url_decode(F.regexp_replace(path, r"\+", "%2B"))
    ok = decoded.isNotNull() & ~(decoded.contains(_REPLACEMENT) & ~path.contains(_REPLACEMENT))
    encoded = F.regexp_replace(F.url_encode(decoded), r"\+", "%20")
    for char, code in PATH_LITERALS.items():
        encoded = F.regexp_replace(encoded, code, char)
    return F.when(ok, encoded).otherwise(path)


def reencode_path(p: Column) -> Column:
    return _with(p, path=encode_path(p["path"]))


def require_host(p: Column) -> Column:
    """A normalised URL is hierarchical with a non-empty host; an empty path is '/'."""
    path = F.when(p["path"] == "", F.lit("/")).otherwise(p["path"])
    return F.when(p["has_auth"] & (F.coalesce(p["host"], F.lit("")) != ""), _with(p, path=path))


# The normalisation steps after resolution, in the order they apply.
NORMALISE_STEPS: list[tuple[str, Callable[[Column], Column]]] = [
    ("scheme_filter", scheme_filter),
    ("strip_fragment", strip_fragment),
    ("lower_host", lower_host),
    ("default_port", default_port),
    ("strip_tracking", strip_tracking),
    ("sort_query", sort_query),
    ("form_query", form_query),
    ("trailing_slash", trailing_slash),
    ("reencode_path", reencode_path),
    ("require_host", require_host),
]


def steps_until(name: str) -> list[Callable[[Column], Column]]:
    """The normalisation steps up to and including ``name``."""
    out = []
    for step_name, fn in NORMALISE_STEPS:
        out.append(fn)
        if step_name == name:
            return out
    raise KeyError(name)


def apply_steps(df: DataFrame, column: str, steps: Sequence[Callable[[Column], Column]],
                over_array: bool = False) -> DataFrame:
    """Apply parts steps to ``column``, each in its own projection."""
    for fn in steps:
        expr = F.transform(F.col(column), fn) if over_array else fn(F.col(column))
        df = df.withColumn(column, expr)
    return df


def resolve_column(df: DataFrame, href: str, base: str | None, out: str,
                   over_array: bool = False) -> DataFrame:
    """Add parts column ``out``: ``href`` (string or array of strings) resolved against ``base``."""
    base_parts = f"{out}__base"
    if base is None:
        df = df.withColumn(base_parts, F.lit(None).cast(
            "struct<scheme:string,has_auth:boolean,user:string,host:string,port:string,"
            "path:string,query:string,fragment:string>"))
    else:
        df = df.withColumn(base_parts, split_groups(F.col(base)))
        df = df.withColumn(base_parts, parts_from_groups(F.col(base), F.col(base_parts)))
    if over_array:
        df = df.withColumn(out, F.transform(F.col(href), lambda h: F.struct(
            trim_link(h).alias("s"), split_groups(trim_link(h)).alias("g"))))
        df = df.withColumn(out, F.transform(F.col(out), lambda e: parts_from_groups(e["s"], e["g"])))
        df = df.withColumn(out, F.transform(F.col(out), lambda r: resolve(r, F.col(base_parts))))
    else:
        df = df.withColumn(out, trim_link(F.col(href)))
        df = df.withColumn(out + "__g", split_groups(F.col(out)))
        df = df.withColumn(out, parts_from_groups(F.col(out), F.col(out + "__g"))).drop(out + "__g")
        df = df.withColumn(out, resolve(F.col(out), F.col(base_parts)))
    return df.drop(base_parts)


def fence(df: DataFrame, *cols: str) -> DataFrame:
    """Pass ``cols`` through a one-row generator so the optimizer treats them as opaque.

    Filter pushdown substitutes a column's definition into the predicate; for the
    multi-step URL expressions that substitution multiplies at every step and the
    optimizer runs out of time and memory.  Predicates on generator output are
    never pushed below the generator, and an outer generator gets no inferred
    filters, so downstream filters stop here.
    """
    others = [c for c in df.columns if c not in cols]
    packed = F.explode_outer(F.array(F.struct(*[F.col(c) for c in cols]))).alias("_fenced")
    return (df.select(*others, packed)
            .select(*others, *[F.col("_fenced")[c].alias(c) for c in cols]))


def normalize_column(df: DataFrame, href: str, base: str | None, out: str,
                     over_array: bool = False, keep_parts: bool = False) -> DataFrame:
    """Add column ``out`` = N(href, base), the canonical URL, or NULL.

    With ``keep_parts`` the parts struct of the result stays in ``out + '_parts'``.
    """
    parts = f"{out}_parts"
    df = resolve_column(df, href, base, parts, over_array)
    df = apply_steps(df, parts, [fn for _, fn in NORMALISE_STEPS], over_array)
    text = F.transform(F.col(parts), assemble) if over_array else assemble(F.col(parts))
    df = df.withColumn(out, text)
    if not over_array:
        df = fence(df, out, parts)
    return df if keep_parts else df.drop(parts)


# ---------------------------------------------------------------- host and scope

def url_host(p: Column) -> Column:
    """Host of a URL's parts: no user info, no port, lower case."""
    return F.lower(p["host"])


def path_segments(path: Column) -> Column:
    return F.filter(F.split(path, "/"), lambda s: s != "")


def max_segment_repeat(path: Column) -> Column:
    """Largest number of times one path segment occurs (case-sensitive), 0 without segments."""
    ordered = F.array_sort(path_segments(path))
    init = F.struct(F.lit(None).cast("string").alias("prev"), F.lit(0).alias("run"),
                    F.lit(0).alias("best"))

    def step(acc, s):
        run = F.when(acc["prev"] == s, acc["run"] + 1).otherwise(F.lit(1))
        return F.struct(s.alias("prev"), run.alias("run"), F.greatest(acc["best"], run).alias("best"))

    return F.aggregate(ordered, init, step, lambda acc: acc["best"])


def host_in_scope(host: Column, scope_host: str = SCOPE_HOST) -> Column:
    h = F.lower(host)
    return (h == scope_host) | h.endswith("." + scope_host)


def in_scope(p: Column, url: Column, scope_host: str = SCOPE_HOST,
             max_length: int = MAX_URL_LENGTH, max_segments: int = MAX_PATH_SEGMENTS,
             max_repeats: int = MAX_SEGMENT_REPEATS) -> Column:
    """Scope test S on a URL given as parts ``p`` and text ``url``; NULL URL is out of scope."""
    ok = (url.isNotNull()
          & F.lower(p["scheme"]).isin("http", "https")
          & host_in_scope(F.coalesce(p["host"], F.lit("")), scope_host)
          & (F.length(url) <= max_length)
          & (F.size(path_segments(p["path"])) <= max_segments)
          & (max_segment_repeat(p["path"]) <= max_repeats))
    return F.coalesce(ok, F.lit(False))


def in_scope_text(url: Column, **kwargs) -> Column:
    """Scope test S on a URL string as written."""
    return in_scope(parse(url), url, **kwargs)


def request_target(p: Column) -> Column:
    """Path plus '?query' of a URL, as robots rules see it."""
    return F.concat(F.coalesce(p["path"], F.lit("")),
                    F.coalesce(F.concat(F.lit("?"), p["query"]), F.lit("")))
