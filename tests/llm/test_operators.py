"""Each operator against its plain definition, on odd rows and on an empty table."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute
from trawl.llm import (decontamination, earlier_strings, language, language_model, line_templates, mixing, near_copies,
                       quality, repeated_passages, sharding)


def test_earlier_strings(frame, texts):
    found = earlier_strings.remove_earlier_strings(frame, part_bytes=40_000).collect()
    assert {r["doc_id"]: (len((r["text"] or "").encode()), r["removal"]["n_removed"], len(r["removal"]["spans"]),
                          hashlib.sha256(r["removal"]["kept"]).hexdigest()) for r in found} == brute.earlier_repeats(texts)


def test_repeated_passages(frame, texts):
    found = repeated_passages.remove_repeated_passages(frame, part_bytes=40_000).collect()
    assert {r["doc_id"]: (r["removal"]["n_words"], r["removal"]["n_removed"], hashlib.sha256(r["removal"]["kept"].encode()).hexdigest())
            for r in found} == brute.repeated_windows(texts)


def test_near_copies(frame, texts):
    found = near_copies.near_copies(frame).collect()
    assert {r["doc_id"]: (f"{r['fingerprint'] % 2**64:016x}", r["component_id"]) for r in found} == brute.near_groups(texts)


def test_links_within_a_sliced_bucket(spark):
    """One bucket of many fingerprints, cut into slices, still joins all of them."""
    chain = [v ^ (v >> 1) for v in range(300)]   # a Gray code: one bit a step
    links = near_copies.fingerprint_links(spark.createDataFrame([(v,) for v in chain], "print long"), radius=2, bucket_rows=40)
    root = {v: v for v in chain}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v
    for a, b in links.collect():
        root[top(a)] = top(b)
    assert len({top(v) for v in chain}) == 1


def test_decontamination(frame, texts, spark):
    items = [(1, texts[3][1][:200]), (2, "Two words"), (3, None), (4, "..."), (5, texts[3][1][:200]), (6, texts[9][1])]
    found = decontamination.find_benchmark(frame, spark.createDataFrame(items, "item_id long, text string"), out="size").collect()
    digest = {r["doc_id"]: (r["size"]["n_words"], r["size"]["n_hit"], len(r["size"]["items"]),
                            hashlib.sha256(",".join(r["size"]["items"]).encode()).hexdigest(), r["size"]["n_hit"] > 0) for r in found}
    assert digest == brute.contamination(texts, items)
    for r in found:
        spans = [r["text"][s["start"]:s["end"]] for s in r["size"]["spans"]]
        assert sum(len(decontamination.normal_words(s)) for s in spans) == r["size"]["n_hit"]


def test_quality_counts(frame, texts):
    found = quality.judge(frame, quality.references(frame)).select("doc_id", "quality.*").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in found} == {i: brute.quality_counts(t) for i, t in texts}


def test_quality_rejects_noise_only(frame, spark, texts):
    clean = next(t for _, t in texts if len(t.split()) > 200 and not brute.quality_counts(t)[5])
    noise = " ".join(f"{w}###%%%" for w in clean.split())   # deliberately spoilt text
    made = spark.createDataFrame([(1, clean), (2, noise)], "doc_id long, text string")
    kept = {r["doc_id"]: r["quality"]["kept"] for r in quality.judge(made, quality.references(frame)).collect()}
    assert kept == {1: True, 2: False}


def test_quality_rejects_texts_without_common_words(frame, spark, texts):
    clean = next(t for _, t in texts if len(t.split()) > 200 and not brute.quality_counts(t)[5])
    draw = random.Random(6)
    noise = " ".join("".join(draw.choices("bcdfghklmnprstvz", k=draw.randint(2, 9))) for _ in range(300))   # made-up words
    made = spark.createDataFrame([(1, clean), (2, noise)], "doc_id long, text string")
    refs = quality.references(frame)
    # a made-up language whose words hardly recur, in other letters: its clean texts pass, Latin noise does not
    rare = ([0.0, 0.0, 0.0, 0.05, 0.95], {"また": 0.01})
    other = spark.createDataFrame([(3, " ".join(chr(0x4E00 + i) * 5 for i in range(300)))], "doc_id long, text string")
    for known, docs, expected in ((refs, made, {1: True, 2: False}), ([*refs, rare], made.union(other), {1: True, 2: False, 3: True})):
        assert {r["doc_id"]: r["quality"]["kept"] for r in quality.judge(docs, known).collect()} == expected


def test_shards_grow_by_taking_rows_in(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "key")
    for n in (1, 8, 200):
        rows = sharding.assign(keys, "key", n).collect()
        assert all(r["grown_shard"] in (r["shard"], n) for r in rows)
        sizes = Counter(r["shard"] for r in rows)
        assert max(sizes) < n and max(sizes.values()) < 2 * 20_000 / n
    slots = defaultdict(list)
    for r in sharding.number(sharding.assign(keys, "key", 8), "key", rows_per_part=500).collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_targets_stop_at_the_cap():
    targets = mixing.source_targets({"a": 10, "b": 1000, "c": 1000, None: 0})
    assert targets["a"] == 20 and targets[None] == 0
    assert math.isclose(sum(targets.values()), 1.5 * 2010) and targets["b"] <= 2000


def test_mix_meets_its_targets(spark):
    rows = [(i, f"s{i % 3}", " ".join("w" * (1 + i % 40))) for i in range(6000)]
    items = mixing.mix_items(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    found = mixing.copies(items, rows_per_group=300, fan_in=4).collect()
    taken, target = Counter(), {}
    for r in found:
        assert r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert len(found) == 6000 and all(abs(taken[s] - target[s]) <= 40 for s in target)
    again = {r["doc_id"]: r["copies"] for r in mixing.copies(items, rows_per_group=300, fan_in=4).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in found}


def test_line_templates(spark):
    # made-up log lines
    docs = [(1, "order 17 was sent to Anna today\nfirst text of its own"), (2, "order 95 was sent to Anna today\nsecond text, also its own"),
            (3, "status of host alpha is good now\nx"), (4, "status of host beta is good now\n\ny"), (5, None), (6, "")]
    found = line_templates.drop_repeated_templates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()} == {
        1: (docs[0][1], 2, 0), 2: ("second text, also its own", 2, 1), 3: (docs[2][1], 2, 0), 4: ("\ny", 3, 1), 5: (None, 0, 0), 6: ("", 1, 0)}


def test_line_templates_share_a_leaf(spark):
    """Made-up lines: one place differs, also beside unlike lines of the same length and start; unique lines stay."""
    hosts = ["alpha", "beta", "gamma", "delta"]
    texts = ([f"status of host {h} is good now" for h in hosts] + ["status of host omega was bad yesterday", "status of host alpha is bad now"]
             + [f"The answer is {w}" for w in ("yes", "no", "maybe")])
    found = line_templates.drop_repeated_templates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"] for r in found.collect() if r["n_dropped"]} == {1, 2, 3}


def test_lines_of_other_leaves_are_not_shipped(spark):
    """All lines of the leaves asked for stay, hardly any other does, and the lines themselves are not shuffled."""
    lines = spark.range(50_000).select("id", F.xxhash64("id").alias("leaf"))
    kept = line_templates._probably_in(lines, lines.where("id % 7 = 0").select("leaf"))
    ids = [r["id"] for r in kept.select("id").collect()]
    assert set(range(0, 50_000, 7)) <= set(ids) and len(ids) == len(set(ids)) < 7_243
    assert kept.select(F.spark_partition_id()).distinct().count() == lines.rdd.getNumPartitions()


def test_line_templates_of_real_documents(frame, texts):
    """The plain version compares the lines of each leaf in dictionaries."""
    extra = [f"the {a} {b} cat sat on a {c} mat near {d} door" for a in ("old",) for b in ("big",) for c in ("red", "blue", "wet") for d in ("my", "your", "her")]
    docs = texts + [(2000 + i, t) for i, t in enumerate(extra)]      # made-up lines with two variable places
    assert {r["doc_id"]: (r["text"], r["n_dropped"]) for r in line_templates.drop_repeated_templates(
        frame.sparkSession.createDataFrame(docs, "doc_id long, text string")).collect()} == brute.without_repeated_lines(docs)


def test_language_on_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("length(text) > 100")
    model = language.train(docs.where("doc_id % 4 <> 2"))
    found = language.identify(docs.where("doc_id % 4 = 2"), model).collect()
    assert sum(r["language"]["lang"] == r["lang"] for r in found) >= 0.95 * len(found)
    assert model.predict(None) == model.predict("12 !?") == (language.UNKNOWN, 0.0)


def test_rare_language_is_learnt(spark, small_dir):
    """Ten documents of a made-up language among a hundred times as many others."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("length(text) > 100").select("doc_id", "text", "lang")
    many = docs.select("*", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("copy")).select(F.col("doc_id") * 8 + F.col("copy"), "text", "lang")
    words = random.Random(5)
    rare = [(-i, " ".join("".join(words.choices("kqwxyz", k=4)) for _ in range(60)), "qx") for i in range(1, 16)]
    model = language.train(many.union(spark.createDataFrame(rare[:10], many.schema)).toDF("doc_id", "text", "lang"), rows_per_language=50)
    assert [model.predict(text)[0] for _, text, _ in rare[10:]] == ["qx"] * 5


def test_language_model_counts_and_gain(frame, texts):
    rows = language_model.score(frame.withColumn("training", F.col("doc_id") % 5 > 0), "training", common=50).collect()
    tokens = {i: brute.WORD.findall(brute.lower_ascii(t)) + [None] for i, t in texts}
    counts = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total = sum(counts.values())
    for r in rows:
        ws = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
    assert len(rows) == len(texts)


def test_language_model_learns_word_order_from_every_document(spark):
    # made-up texts, each with a word pair of its own
    docs = [(i, f"left{i} right{i} " * 300, True) for i in range(30)]
    rows = language_model.score(spark.createDataFrame(docs, "doc_id long, text string, training boolean").coalesce(1), "training").collect()
    assert len(rows) == 30 and all(r["score"] > r["base_score"] + 100 for r in rows)


@pytest.mark.parametrize("operator", [
    lambda d: earlier_strings.remove_earlier_strings(d), lambda d: repeated_passages.remove_repeated_passages(d),
    near_copies.near_copies, lambda d: quality.judge(d, quality.references(d)), lambda d: mixing.mix(d),
    line_templates.drop_repeated_templates, lambda d: language.identify(d, language.train(d)),
    lambda d: decontamination.find_benchmark(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    lambda d: language_model.score(d.withColumn("training", F.lit(True)), "training"),
    lambda d: sharding.number(sharding.assign(d.select("doc_id"), "doc_id", 4), "doc_id")])
def test_empty_table(frame, operator):
    assert operator(frame.where("false")).collect() == []


def test_pipeline_keeps_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, small_dir)
    assert found.columns == [*docs.columns, "shard", "grown_shard"]
    assert 0 < found.select("doc_id").distinct().count() <= docs.count()
