"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trawl.llm import collocations
from trawl.llm.storage import stored


def plain(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = defaultdict(int)
        for p, a in common.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    held[p[i:i + n]] = max(held[p[i:i + n]], a)
        ranked = []
        for p, a in common.items():
            if 100 * held[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows(texts):
    """Texts in several languages, and made-up ones in which two words lead a large share of all phrases."""
    rng = random.Random(7)
    rows = [(i, t, [None, "en", "fr", "und"][i % 4]) for i, t in texts]
    rows += [(3000 + i, " ".join(f"of THE w{rng.randint(0, 40)} of the of" for _ in range(60)) + "\tof! é\x85 x", "en") for i in range(20)]
    return rows


@pytest.mark.parametrize("part_pointers", [300, 2_000_000])
def test_collocations(spark, rows, part_pointers):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    found = collocations.collocations(docs, top=150, least=12, part_pointers=part_pointers).collect()
    assert sorted(map(tuple, found)) == plain(rows, 150, 12)


def test_nothing_to_count(spark):
    schema = "doc_id long, text string, lang string"
    assert collocations.collocations(spark.createDataFrame([], schema)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, None, None), (2, " .", "en"), (3, "a b", "en")], schema)).count() == 0


def test_common_prefixes_of_weighted_pointers():
    words = np.array([[1, 1, 2, 1], [5, 5, 5, 6], [7, 8, -1, 7], [-1, 9, -1, 7]])
    found = {(tuple(words[:n, i]), count) for i, n, count in collocations.common_prefixes(words, np.array([2, 3, 4, 1]), 2, 3)}
    assert found == {((1, 5), 5), ((1, 5, 8), 3), ((1, 5, 8, 9), 3), ((2, 5), 4)}


def test_large_rows_are_stored_few_at_a_time(spark):
    """Made-up rows of 20 MB each: none shares its row group with more than one other."""
    rows = spark.range(4, numPartitions=1).select("id", F.expr("transform(sequence(1, 5000000), i -> cast(hash(i, id) as int))").alias("places"))
    files = [f.removeprefix("file://").removeprefix("file:") for f in stored(rows, "large_rows", large_rows=True).inputFiles()]
    groups = [pq.ParquetFile(f).metadata for f in files]
    assert max(m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)) <= 2
