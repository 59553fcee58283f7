"""Quality rules: documents whose characters or common words do not look like any known language.

Language references are histograms over the corpus itself: the shares of character classes and of
each language's most common words.  A document is compared with every reference by Jensen-Shannon
distance, and passes if one reference is near enough; short documents, whose histograms are noise,
pass.  A text without common words is never near to a reference whose common words are frequent.
All steps are column expressions over whole texts, and no text is shuffled.
"""

from __future__ import annotations

import math
import re
import string
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl.llm.words import WORD, word_array

#: Character classes of the histogram; what is in none of them counts as "other".
#: Marks are listed one by one, which regular expressions match far faster than ranges.
CLASSES = {"lower": "a-z", "upper": "A-Z", "digit": "0-9", "mark": re.escape(string.punctuation)}
SYMBOLS = r"#*$%&|<>"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Largest distances (0 to 1) to the nearest reference, and the words from which they hold.
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE, WORD_HISTOGRAM_FROM = 0.28, 0.45, 100
#: The word limit is at most this part of a reference's distance to a text without common words.
MAX_OF_WORDLESS = 0.9
#: Where common words are rarer, clean texts may lack them, and the character classes decide.
MIN_COMMON_SHARE = 0.2


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _class_counts(text: Column, word_chars: Column) -> Column:
    counts = [_count(text, c) for c in CLASSES.values()]
    return F.array(*counts, word_chars)


def _word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def references(docs: DataFrame, common: int = 40, max_languages: int = 100, tracked: int = 10_000) -> list[tuple[list[float], dict[str, float]]]:
    """Per language: shares of the character classes and of its ``common`` most frequent words.

    Words are counted over all documents in sketches of fixed size.  The result has a fixed bound:
    ``common`` words for each of the ``max_languages`` largest languages.
    """
    words = (docs.where("lang is not null and text is not null")
             .select("lang", "text", word_array(F.col("text")).alias("words")))
    totals = (words.groupBy("lang").agg(F.sum(F.size("words")).alias("n"), *[
        F.sum(_count(F.col("text"), c)).alias(name) for name, c in CLASSES.items()],
        F.sum(_word_chars(F.col("words"))).alias("chars")).where("n > 0").orderBy(F.desc("n"), "lang").limit(max_languages).collect())
    top = (words.select("lang", F.explode("words").alias("word")).groupBy("lang")
           .agg(F.expr(f"approx_top_k(word, {common}, {tracked})").alias("top")).collect())
    tops = {r["lang"]: r["top"] for r in top}
    found = []
    for r in totals:
        classes = [r[name] / r["chars"] for name in CLASSES]
        found.append(([*classes, 1 - sum(classes)], {w["item"]: w["count"] / r["n"] for w in tops[r["lang"]]}))
    return found


def _part(p: Column, q: Column) -> Column:
    """One bin's share of the divergence between p and q, in bits."""
    def side(x, y):
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    return (side(p, q) + side(q, p)) / 2


def _distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def word_limit(words: dict[str, float]) -> float | None:
    """Largest word distance to a reference; None if its common words are too rare to tell."""
    common = min(sum(words.values()), 1.0)
    if common < MIN_COMMON_SHARE:
        return None
    rest = 1 - common
    wordless = (common + math.log2(2 / (1 + rest)) + (rest * math.log2(2 * rest / (1 + rest)) if rest else 0)) / 2
    return min(MAX_WORD_DISTANCE, MAX_OF_WORDLESS * math.sqrt(wordless))


def judge(docs: DataFrame, refs: list, text: str = "text", out: str = "quality") -> DataFrame:
    """Add the struct ``out``: the counts, both distances, base_failed and kept.

    Base rules reject fewer than 50 words, and texts of which more than half the words stand in
    three-word runs that repeat.  Null and empty texts have no words.  Without references only the
    base rules hold.  An existing column ``out`` is replaced.
    """
    columns = [c for c in docs.columns if c != out]
    known = sorted({w for _, words in refs for w in words})
    text_ = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(text_, "\n"), lambda line: line.rlike(WORD))
    steps = docs.select(*columns, word_array(F.col(text)).alias("_words"), lines.alias("_lines"))
    n = F.size("_words")
    run = lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
    common = F.filter("_words", lambda w: w.isin(known)) if known else F.array().cast("array<string>")
    steps = steps.select(
        "*", F.when(n >= 3, F.transform(F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))), run))
        .otherwise(F.array().cast("array<long>")).alias("_runs"),
        F.array_sort(common).alias("_common") if not known else F.sort_array(common).alias("_common"))
    steps = steps.select("*", F.array_distinct("_common").alias("_seen"), F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_order"))
    steps = steps.select(
        "*", F.transform("_seen", lambda w: F.array_position("_common", w)).alias("_from"),
        F.sort_array(F.transform(F.filter("_order", lambda x, k: F.coalesce(
            (x["h"] == F.get("_order", k - 1)["h"]), F.lit(False)) | F.coalesce(x["h"] == F.get("_order", k + 1)["h"], F.lit(False))),
            lambda x: x["i"])).alias("_repeats"))
    # repeated runs in text order: each adds the words that the one before does not cover
    repeated = F.aggregate("_repeats", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda s, i: F.struct(
        (i + 3).alias("end"), (s["n"] + i + 3 - F.greatest(s["end"], i)).alias("n")), lambda s: s["n"])
    counts = F.map_from_arrays("_seen", F.transform("_seen", lambda w, k: F.coalesce(
        F.get("_from", k + 1), F.size("_common") + 1) - F.get("_from", k)))
    steps = steps.select(
        *columns, n.cast("long").alias("_n"), _word_chars(F.col("_words")).alias("_chars"),
        _count(text_, SYMBOLS).alias("_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("_dup_lines"),
        F.coalesce(repeated, F.lit(0)).cast("long").alias("_repeated"),
        *[_count(text_, c).alias(f"_{name}") for name, c in CLASSES.items()], counts.alias("_counts"))
    class_distance, divergences, near = F.lit(0.0), F.array(F.lit(0.0)), F.lit(True)
    if refs:
        shares = [F.col(f"_{name}") / F.greatest("_chars", F.lit(1)) for name in CLASSES]
        shares.append(1 - sum(shares[1:], shares[0]))
        by_class = [sum((_part(p, F.lit(q)) for p, q in zip(shares, classes)), F.lit(0.0)) for classes, _ in refs]
        class_distance = _distance(F.least(*by_class, F.lit(1.0)))
        table = F.array(*[F.array(*[F.struct(F.lit(w).alias("w"), F.lit(float(q)).alias("q")) for w, q in words.items()])
                          for _, words in refs])
        share = lambda x: F.coalesce(F.try_element_at("_counts", x["w"]), F.lit(0)) / F.greatest("_n", F.lit(1))
        divergences = F.transform(table, lambda words: F.aggregate(
            words, F.struct(F.lit(0.0).alias("d"), F.lit(1.0).alias("p"), F.lit(1.0).alias("q")),
            lambda s, x: F.struct((s["d"] + _part(share(x), x["q"])).alias("d"), (s["p"] - share(x)).alias("p"),
                                  (s["q"] - x["q"]).alias("q")),
            lambda s: s["d"] + _part(F.greatest(s["p"], F.lit(0.0)), F.greatest(s["q"], F.lit(0.0)))))
        limits = [word_limit(words) for _, words in refs]
        near = reduce(or_, [_distance(by_class[i]) <= MAX_CLASS_DISTANCE if limit is None
                            else _distance(F.get("_divergences", F.lit(i))) <= limit for i, limit in enumerate(limits)])
    steps = steps.select("*", divergences.alias("_divergences"))
    steps = steps.select("*", class_distance.alias("_class_distance"), _distance(F.array_min("_divergences")).alias("_word_distance"),
                         near.alias("_near"))
    base_failed = (F.col("_n") < MIN_WORDS) | (100 * F.col("_repeated") > MAX_REPEATED_PERCENT * F.col("_n"))
    strange = ((F.col("_class_distance") > MAX_CLASS_DISTANCE)
               | ((F.col("_n") >= WORD_HISTOGRAM_FROM) & ~F.col("_near")))
    # the one-row generator keeps filters on the verdict from copying all steps into themselves
    return steps.select(*columns, F.explode(F.array(F.struct(
        F.col("_n").alias("n_words"), F.col("_chars").alias("word_chars"), F.col("_symbols").alias("n_symbols"),
        F.col("_dup_lines").alias("n_dup_lines"), F.col("_repeated").alias("n_repeat_words"),
        F.col("_class_distance").alias("class_distance"), F.col("_word_distance").alias("word_distance"),
        base_failed.alias("base_failed"), (~base_failed & ~strange).alias("kept")))).alias(out))
