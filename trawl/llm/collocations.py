"""Phrases of two to four words that occur together more often than their parts explain.

Every place in a text is a pointer to the words that follow it.  Pointers are routed by their leading
words, and each task sorts its own by three-way quicksort, word after word, to the longest phrase:
the pointers equal to the pivot are one phrase, and their number is its count.  Ranges with fewer
pointers than a phrase needs are given up at once.

Words that are too rare for any phrase split the text before pointers are made.  Two words that are
both very common may lead a third of all pointers: these are counted once a block and routed by
three or four words, so that no task holds more than a bounded share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trawl.llm.storage import parts, stored
from trawl.operators.ranking import global_rank

LONGEST = 4
UNKNOWN = "und"
_STOP = b"."
#: Lower-cases A-Z and writes everything that ends a piece as one stop.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else _STOP[0] if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))
_POINTER_COLUMNS = "route long, w0 array<int>, w1 array<int>, w2 array<int>, w3 array<int>, routed array<tinyint>, times array<long>"
_POINTERS = pa.schema([("route", pa.int64()), *((f"w{i}", pa.list_(pa.int32())) for i in range(LONGEST)),
                       ("routed", pa.list_(pa.int8())), ("times", pa.list_(pa.int64()))])


def _blocks(docs: DataFrame) -> DataFrame:
    """One row for each language of each batch: its words, how often each occurs, and the text as places in them."""
    def read(batches):
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            raw = batch.column("text").cast(pa.binary()).to_pylist()
            for lang in sorted(set(langs)):
                text = b" . ".join(t for t, of in zip(raw, langs) if of == lang and t)
                words = pa.array(text.translate(_PLAIN).replace(_STOP, b" . ").split(), pa.binary()).dictionary_encode()
                at, names = words.indices.to_numpy(), words.dictionary.cast(pa.string())
                stop = names.index(_STOP.decode()).as_py()
                counts = np.bincount(at, minlength=len(names))
                if stop >= 0:
                    counts[stop] = 0
                yield pa.record_batch({"lang": pa.array([lang]), "words": pa.array([names.to_pylist()], pa.list_(pa.string())),
                                       "counts": pa.array([counts]), "places": pa.array([at.astype(np.int32)])})

    named = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return (named.mapInArrow(read, "lang string, words array<string>, counts array<long>, places array<int>")
            .withColumn("block", F.monotonically_increasing_id()))


def common_prefixes(words: np.ndarray, weights: np.ndarray, shortest: int, least: int) -> list[tuple[int, int, int]]:
    """The phrases of at least ``shortest`` words that begin pointers of a total weight of ``least`` or more.

    Column i of ``words`` holds the words behind pointer i, -1 where its piece has ended.  Gives a
    pointer, the number of words and the weight of each phrase.
    """
    found, ranges = [], [(np.arange(words.shape[1]), 0)]
    while ranges:
        pointers, depth = ranges.pop()
        if not len(pointers):
            continue
        keys = words[depth][pointers]
        pivot = keys[len(keys) // 2]
        same = pointers[keys == pivot]
        if len(same) < len(pointers):
            for side in (pointers[keys < pivot], pointers[keys > pivot]):
                if len(side) and weights[side].sum() >= least:
                    ranges.append((side, depth))
        count = int(weights[same].sum())
        if pivot < 0 or count < least:
            continue
        depth += 1
        if depth >= shortest:
            found.append((int(same[0]), depth, count))
        if depth < len(words):
            ranges.append((same, depth))
    return found


def _pointers(places: np.ndarray, ids: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pointers of a block: their words, the number of words that route them, and their times."""
    text = np.concatenate([ids[places], np.full(LONGEST, -1, np.int32)])
    words = np.stack([text[i:len(text) - LONGEST + i] for i in range(LONGEST)])
    for i in range(1, LONGEST):
        words[i][words[i - 1] < 0] = -1
    words = words[:, words[1] >= 0]
    times, routed = np.ones(words.shape[1], np.int64), np.full(words.shape[1], 2)
    words, routed, times = _merged(words, routed, times)
    found = []
    for length in (2, 3):           # phrases of common words only: count them here, and route what follows by one word more
        hot = (routed == length) & np.isin(words[:length], common).all(axis=0)
        short = words[:, hot]
        short[length:] = -1
        found.append(_merged(short, routed[hot], times[hot]))
        routed[hot] += 1
    whole = words[routed - 1, np.arange(words.shape[1])] >= 0
    found.append((words[:, whole], routed[whole], times[whole]))
    return np.concatenate([f[0] for f in found], axis=1), np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found])


def _merged(words: np.ndarray, routed: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal pointers as one, with the sum of their times."""
    order = np.lexsort(words[::-1])
    words = words[:, order]
    new = np.flatnonzero(np.concatenate([[True], (words[:, 1:] != words[:, :-1]).any(axis=0)])) if len(order) else order
    return words[:, new], routed[order][new], np.add.reduceat(times[order], new) if len(new) else times


def count_phrases(docs: DataFrame, least: int = 30, part_pointers: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """(words, phrases): how often words and phrases of 2 to 4 words occur in each language, at least ``least`` times.

    ``words``: lang, word, id, count, and n, all words of the language.  ``phrases``: phrase (ids of its
    words in order) and count.  A task sorts about ``part_pointers`` distinct pointers.
    """
    blocks = stored(_blocks(docs), "blocks", large_rows=True)
    held = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "held")).select(
        "block", "lang", "at", F.col("held.words").alias("word"), F.col("held.counts").alias("count")).where("count > 0")
    counted = stored(held.groupBy("lang", "word").agg(F.sum("count").alias("count")), "word_counts")
    totals = counted.groupBy("lang").agg(F.sum("count").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    frequent = global_rank(counted.where(F.col("count") >= least), ["lang", "word"], "id").withColumn("id", F.col("id").cast("int"))
    frequent = stored(frequent, "frequent_words")
    known = held.drop("count").join(frequent, ["lang", "word"]).select(F.col("block").alias("of"), "at", "id", (F.col("count") > part_pointers).alias("common"))
    route_count = parts(total, part_pointers)

    def point(block: pa.Table, known: pa.Table) -> pa.Table:
        if not len(block):
            return _POINTERS.empty_table()
        ids = np.full(len(block["words"][0]), -1, np.int32)
        ids[known["at"].to_numpy()] = known["id"].to_numpy()
        common = known["id"].to_numpy()[known["common"].to_numpy()]
        words, routed, times = _pointers(block["places"].combine_chunks().flatten().to_numpy(), ids, common)
        # a route is a hash of the leading words
        lead = np.where(np.arange(LONGEST)[:, None] < routed, words, -1).astype(np.uint64)
        route = np.zeros(words.shape[1], np.uint64)
        for word in lead:
            route = (route ^ word) * np.uint64(0x9E3779B97F4A7C15)
            route ^= route >> np.uint64(29)
        route = (route % np.uint64(route_count)).astype(np.int64)
        order = np.argsort(route, kind="stable")
        bounds = np.searchsorted(route[order], np.arange(route_count + 1))
        offsets = pa.array(bounds.astype(np.int32))
        columns = {f"w{i}": pa.ListArray.from_arrays(offsets, pa.array(words[i][order])) for i in range(LONGEST)}
        return pa.table({"route": np.arange(route_count), **columns, "routed": pa.ListArray.from_arrays(offsets, pa.array(routed[order].astype(np.int8))),
                         "times": pa.ListArray.from_arrays(offsets, pa.array(times[order]))}, _POINTERS).filter(pa.array(np.diff(bounds) > 0))

    def sort(part: pa.Table) -> pa.Table:
        flat = lambda name: part[name].combine_chunks().flatten().to_numpy()
        words, routed, times = np.stack([flat(f"w{i}") for i in range(LONGEST)]), flat("routed"), flat("times")
        phrases, counts = [], []
        for length in range(2, LONGEST + 1):
            mine = np.flatnonzero(routed == length)
            chosen = words[:, mine]
            for pointer, size, count in common_prefixes(chosen, times[mine], length, least):
                phrases.append(chosen[:size, pointer])
                counts.append(count)
        return pa.table({"phrase": pa.array(phrases, pa.list_(pa.int32())), "count": pa.array(counts, pa.int64())})

    pointers = (blocks.select("block", "words", "places").groupBy("block").cogroup(known.groupBy("of"))
                .applyInArrow(point, _POINTER_COLUMNS))
    phrases = stored(pointers.groupBy("route").applyInArrow(sort, "phrase array<int>, count long"), "phrases")
    return frequent.join(totals, "lang"), phrases


def collocations(docs: DataFrame, top: int = 2_000, least: int = 30, part_pointers: int = 2_000_000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    a, l and r count the phrase and the two parts of its weakest cut, n all words of the language.  The
    score is floor(2,000,000 a / (l + r)).  A phrase within a longer one that has at least 80 % of its
    count is left out.  Null languages are ``und``; null and empty texts have no words.  Rows that
    repeat count each time.
    """
    words, phrases = count_phrases(docs, least, part_pointers)
    size = F.size("phrase")
    counts = phrases.select("phrase", "count").union(words.select(F.array("id"), "count"))
    cuts = phrases.select("phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", 1, F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, size).alias("right"))
    cuts = (cuts.join(counts.select(F.col("phrase").alias("left"), F.col("count").alias("l")), "left")
            .join(counts.select(F.col("phrase").alias("right"), F.col("count").alias("r")), "right"))
    wide = "cast({} as decimal(19, 0))".format   # sums and products beyond 64 bits stay exact
    cuts = cuts.withColumn("score", F.expr(f"(2000000 * {wide('a')}) div ({wide('l')} + {wide('r')})"))
    scored = cuts.groupBy("phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = (phrases.where(size > 2).select("phrase", "count", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
             .select("*", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
             .groupBy(F.slice("phrase", F.col("start"), F.col("length")).alias("phrase")).agg(F.max("count").alias("longer")))
    free = (scored.join(inner, "phrase", "left")
            .where(F.expr(f"longer is null or 5 * {wide('longer')} < 4 * {wide('a')}")))

    # words are looked up only for phrases that can be among the first
    lang = words.select(F.col("id").alias("first"), "lang", "n")
    free = free.withColumn("first", F.element_at("phrase", 1)).join(lang, "first")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    free = free.withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
    spelt = (free.select("lang", "n", "a", "cut", "phrase", F.posexplode("phrase").alias("at", "id"))
             .join(words.select("id", "word"), "id").groupBy("phrase")
             .agg(F.first("lang").alias("lang"), F.first("n").alias("n"), F.first("a").alias("a"), F.first("cut").alias("cut"),
                  F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "text")
    return (spelt.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
