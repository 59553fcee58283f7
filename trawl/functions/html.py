"""HTML tag and attribute extraction with regular expressions, as Catalyst expressions.

Good enough for crawl link discovery: comments, ``<script>`` and ``<style>``
bodies are removed first; tag and attribute names ignore case; attribute values
may be double-, single- or un-quoted; character references are decoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Removed before any tag is matched: comments (an unclosed one runs to the end),
# and the bodies of script and style elements.
_NON_MARKUP = (r"(?is)<!--.*?(?:-->|\z)"
               r"|<script\b[^>]*>.*?(?:</script\s*>|\z)"
               r"|<style\b[^>]*>.*?(?:</style\s*>|\z)")

# Character references decoded in attribute values: these names, and numeric ones.
NAMED_ENTITIES = {"lt": "<", "gt": ">", "quot": '"', "apos": "'", "amp": "&"}

_REFERENCE = r"&(#[xX][0-9a-fA-F]+|#[0-9]+|lt|gt|quot|apos|amp);"

# One attribute: a name and, after '=', a quoted or bare value.
_VALUE = r"""\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]*)"""

# What follows a tag's name; '>' may stand in quoted values.
_INSIDE = r"""(?>=\s*"[^"]*"|=\s*'[^']*'|[^>=]++|=)*+"""


def trimmed(text: Column) -> Column:
    """Text without white space of any kind at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def strip_non_markup(html: Column) -> Column:
    return F.regexp_replace(html, _NON_MARKUP, " ")


def tags(clean_html: Column, name: str) -> Column:
    """All start tags ``<name ...>`` in document order, as strings."""
    return F.regexp_extract_all(clean_html, F.lit(rf"(?i)<{name}(?=[\s/>]){_INSIDE}>"), 0)


def visible_text(html: Column) -> Column:
    """The text between the tags, references decoded; every tag, comment, script or style separates words."""
    return decode_entities(F.regexp_replace(strip_non_markup(html), rf"<[/!?]?[a-zA-Z]{_INSIDE}>", " "))


def _up_to(name: str) -> str:
    """A tag from its start to the first attribute ``name``, over whole attributes."""
    return rf"(?is)^<[a-z]+(?>[\s/]*+(?!{name}(?:\s*=|[\s/>]))[^\s/>=]++(?:{_VALUE})?)*+[\s/]*{name}"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def has_attr(tag: Column, name: str) -> Column:
    return tag.rlike(_up_to(name) + r"(?:\s*=|[\s/>])")


def attr(tag: Column, name: str) -> Column:
    """Raw value of the first ``name`` attribute of a tag; '' when empty; NULL when absent."""
    found = F.regexp_extract(tag, _up_to(name) + r"""\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", 1)
    return _once(found, lambda v: F.when(v == "", F.when(has_attr(tag, name), v))
                 .when(v.startswith('"') | v.startswith("'"), F.substring(v, F.lit(2), F.length(v) - 2)).otherwise(v))


def _code_point_text(code: Column) -> Column:
    """The character of a Unicode code point, through its UTF-8 bytes."""
    def byte(v):
        return F.lpad(F.hex(v), 2, "0")

    cp = code
    one = byte(cp)
    two = F.concat(byte(F.lit(0xC0) + F.shiftright(cp, 6)), byte(F.lit(0x80) + (cp % 64)))
    three = F.concat(byte(F.lit(0xE0) + F.shiftright(cp, 12)),
                     byte(F.lit(0x80) + (F.shiftright(cp, 6) % 64)), byte(F.lit(0x80) + (cp % 64)))
    four = F.concat(byte(F.lit(0xF0) + F.shiftright(cp, 18)),
                    byte(F.lit(0x80) + (F.shiftright(cp, 12) % 64)),
                    byte(F.lit(0x80) + (F.shiftright(cp, 6) % 64)), byte(F.lit(0x80) + (cp % 64)))
    hex_bytes = (F.when(cp < 0x80, one).when(cp < 0x800, two).when(cp < 0x10000, three)
                 .otherwise(four))
    valid = (cp > 0) & (cp <= 0x10FFFF) & ~((cp >= 0xD800) & (cp <= 0xDFFF))
    return F.when(valid, F.decode(F.unhex(hex_bytes), "UTF-8")).otherwise(F.lit("\ufffd"))


def decode_entities(s: Column) -> Column:
    """Decode &lt; &gt; &quot; &apos; &amp; &#N; and &#xN; in one pass, each reference once."""
    return _once(s, _decoded)


def _decoded(s: Column) -> Column:
    pieces = F.split(s, _REFERENCE)
    codes = F.regexp_extract_all(s, F.lit(_REFERENCE), 1)

    def character(code):
        is_hex = F.lower(F.substring(code, 2, 1)) == "x"
        digits = F.regexp_replace(code, "^#[xX]?0*", "")
        # more digits than any code point has, or none, stand for an invalid one
        number = (F.when((F.length(digits) > 7) | (digits == ""), F.lit(0))
                  .when(is_hex, F.conv(digits, 16, 10)).otherwise(digits).cast("long"))
        named = F.when(code == "lt", "<")
        for name, char in NAMED_ENTITIES.items():
            named = named.when(code == name, char)
        return F.when(code.isNotNull(), named.otherwise(_code_point_text(number)))

    joined = F.array_join(F.zip_with(pieces, codes, lambda piece, code: F.concat(
        piece, F.coalesce(character(code), F.lit("")))), "")
    return F.when(s.rlike(_REFERENCE), joined).otherwise(s)


def anchor_hrefs(clean_html: Column) -> Column:
    """Decoded non-empty href of every ``<a>`` in document order."""
    hrefs = F.transform(tags(clean_html, "a"), lambda t: decode_entities(attr(t, "href")))
    return F.filter(hrefs, lambda h: h.isNotNull() & (h != ""))


def anchor_links(clean_html: Column) -> Column:
    """``(href, nofollow)`` of every ``<a>`` with a non-empty href, in document order."""
    items = F.transform(tags(clean_html, "a"), lambda t: F.struct(
        decode_entities(attr(t, "href")).alias("href"),
        F.coalesce(F.array_contains(
            F.split(F.lower(F.trim(attr(t, "rel"))), r"\s+"), "nofollow"), F.lit(False)
        ).alias("nofollow")))
    return F.filter(items, lambda e: e["href"].isNotNull() & (e["href"] != ""))


def link_rel_hrefs(clean_html: Column, rel: str) -> Column:
    """Decoded non-empty href of every ``<link>`` whose rel equals ``rel`` exactly."""
    chosen = F.filter(tags(clean_html, "link"), lambda t: decode_entities(attr(t, "rel")) == rel)
    hrefs = F.transform(chosen, lambda t: decode_entities(attr(t, "href")))
    return F.filter(hrefs, lambda h: h.isNotNull() & (h != ""))


def first_base_href(clean_html: Column) -> Column:
    """Decoded href of the first ``<base>`` that has an href attribute; NULL when none."""
    with_href = F.filter(tags(clean_html, "base"), lambda t: has_attr(t, "href"))
    return decode_entities(F.coalesce(attr(F.try_element_at(with_href, F.lit(1)), "href"),
                                      F.when(F.size(with_href) > 0, F.lit(""))))


def robots_meta_tokens(clean_html: Column) -> Column:
    """Lower-cased, trimmed comma-separated tokens of all ``<meta name=robots>`` contents."""
    metas = F.filter(tags(clean_html, "meta"),
                     lambda t: F.lower(trimmed(decode_entities(attr(t, "name")))) == "robots")
    tokens = F.flatten(F.transform(metas, lambda t: F.split(
        F.lower(F.coalesce(decode_entities(attr(t, "content")), F.lit(""))), ",")))
    return F.transform(tokens, trimmed)
