"""Drop lines whose template an earlier document already has, by a log-template tree.

A line's leaf in the tree is given by its number of tokens and its leading tokens.  Tokens with digits
are variable fields from the start; other positions become variable where similar lines of a leaf differ,
as long as most positions behind the leading tokens agree.  A leaf holds any number of templates.  A line
goes if a document with a smaller doc_id has its template, so each template stays once.  All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.llm.storage import stored
from trawl.llm.words import SPACES, WORD

LEADING, MIN_FIXED = 3, 0.7
#: Bits that mark leaves, in rows of 4 KB: 4 MB in all, however many leaves there are.
_MARKS, _ROW_BITS = 1 << 25, 15
_ANY = "<*>"
#: A token with a digit.  It can only start behind white space, so long tokens are read once.
_FIELD = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, pos, tokens (joined by one blank, fields replaced), leaf and template of each line with a word."""
    lines = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .where(F.col("line").rlike(WORD)))
    line = F.col("line")
    uneven = reduce(or_, [line.contains(c) for c in ("  ", "\t", "\v", "\f", "\r")], line.startswith(" ") | line.endswith(" "))
    plain = lines.select("doc_id", "pos", F.when(uneven, F.btrim(F.regexp_replace(line, SPACES, " "))).otherwise(line).alias("line"))
    tokens = plain.select("doc_id", "pos", F.when(line.rlike("[0-9]"), F.regexp_replace(line, _FIELD, _ANY)).otherwise(line).alias("tokens"))
    count = F.octet_length("tokens") - F.octet_length(F.replace("tokens", F.lit(" "), F.lit("")))
    return tokens.select("doc_id", "pos", "tokens", F.xxhash64(count, F.slice(F.split("tokens", " ", LEADING + 1), 1, LEADING)).alias("leaf"),
                         F.xxhash64("tokens").alias("template"))


def _probably_in(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """``lines`` without most of those outside ``leaves``; none inside is lost.

    Each leaf marks one bit, and all bits go to every task, so lines are told apart before their text is shipped.
    """
    mark = F.col("leaf").bitwiseAND(F.lit(_MARKS - 1))
    row, bit = F.shiftright(mark, _ROW_BITS), mark.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    marks = (leaves.select(row.alias("row"), bit.alias("bit")).repartition("row")
             .groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return lines.join(F.broadcast(marks), (row == F.col("row")) & marked, "left_semi")


def general_templates(lines: DataFrame, mixed: DataFrame) -> DataFrame:
    """template, general: the general template of each template that has one, for the leaves of ``mixed``.

    A token's support is the number of templates of its leaf that have it at its place.  Behind the
    leading tokens, the best supported 70 % of places stay fixed, with any others supported as well as
    the last of them; the rest becomes variable.  Templates with equal fixed places are one: they agree on at
    least 70 % of the places, and a leaf can hold many such groups beside templates of their own.
    """
    behind = F.slice(F.split("tokens", " "), LEADING + 1, F.size(F.split("tokens", " ")))
    places = (_probably_in(lines, mixed).join(mixed, "leaf", "left_semi").groupBy("leaf", "template").agg(F.any_value("tokens").alias("tokens"))
              .select("leaf", "template", F.posexplode(behind).alias("at", "token"))
              .select("template", F.xxhash64("leaf", "at", "token").alias("place"), (F.col("token") == _ANY).alias("field")))
    places = stored(places, "places")
    support = places.where("not field").groupBy("place").agg(F.count(F.lit(1)).alias("support")).where("support > 1")
    # places that no other template shares are variable anyway, and only their number matters
    sizes = places.groupBy("template").agg(F.count(F.lit(1)).alias("size"))
    shared = (places.where("not field").join(support, "place").groupBy("template")
              .agg(F.sort_array(F.collect_list(F.struct("support", "place")), asc=False).alias("shared")))
    needed = F.ceil(F.col("size") * MIN_FIXED).cast("int")
    least = F.get("shared", needed - 1)["support"]
    fixed = F.transform(F.filter("shared", lambda p: p["support"] >= F.col("least")), lambda p: p["place"])
    return (shared.join(sizes, "template").select("template", "shared", least.alias("least")).where("least is not null")
            .select("template", F.xxhash64(F.sort_array(fixed)).alias("general")))


def drop_repeated_templates(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines removed from ``text``, and ``n_lines`` and ``n_dropped``.

    Lines without a word always stay.  Null texts stay null and have no lines.  doc_id is a key;
    rows that repeat one count as one document.  Columns of these two names are replaced.
    """
    parsed = _lines(docs.select("doc_id", "text"))
    lines = stored(parsed.drop("tokens"), "lines")               # few lines need their tokens again; those are read anew
    mixed = stored(lines.groupBy("leaf").agg(F.min("template").alias("a"), F.max("template").alias("b"))
                   .where("a <> b").select("leaf"), "mixed_leaves")
    general = stored(general_templates(parsed, mixed), "general_templates")
    keyed = (lines.join(general, "template", "left")
             .select("doc_id", "pos", F.coalesce("general", "template").alias("key")))
    first = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeated = (keyed.join(first, "key").where("doc_id > first").groupBy(F.col("doc_id").alias("_doc"))
                .agg(F.collect_set("pos").alias("_gone")))
    text = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(text) - 1), "_gone")   # linear in lines, unlike a search for each
    kept = F.transform(stay, lambda i: F.get(text, i))
    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return (docs.join(repeated, F.col("doc_id") == F.col("_doc"), "left")
            .select(*columns, F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.coalesce(F.size(text), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped")))
