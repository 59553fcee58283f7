"""Plain versions of the operators' definitions, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def earlier_repeats(docs, length=50):
    """doc_id -> (bytes, removed, runs, sha256 of the rest), for strings that an earlier document has."""
    first, raw = {}, {d: (t or "").encode() for d, t in docs}
    for d, b in raw.items():
        for i in range(len(b) - length + 1):
            s = b[i:i + length]
            first[s] = min(first.get(s, d), d)
    out = {}
    for d, b in raw.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if first[b[i:i + length]] < d:
                gone[i:i + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[d] = (len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def repeated_windows(docs, length=35):
    """doc_id -> (words, removed, sha256 of the rest), for word windows that start anywhere else."""
    words, seen = {d: WORD.findall(t or "") for d, t in docs}, Counter()
    for w in words.values():
        seen.update(tuple(w[i:i + length]) for i in range(len(w) - length + 1))
    out = {}
    for d, w in words.items():
        gone = [False] * len(w)
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        out[d] = (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def simhash(text, shingle=3):
    w = WORD.findall(lower_ascii(text))
    if not w:
        return 0
    runs = [" ".join(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(docs, radius=2):
    """doc_id -> (fingerprint as hex, smallest doc_id reachable)."""
    prints = {d: simhash(t) for d, t in docs}
    by, group = defaultdict(list), {}
    for d, p in prints.items():
        by[p].append(d)
    left = set(by)
    while left:
        todo = [left.pop()]
        found = list(todo)
        while todo:
            p = todo.pop()
            near = [q for q in left if (p ^ q).bit_count() <= radius]
            left -= set(near)
            todo += near
            found += near
        low = min(d for p in found for d in by[p])
        group |= {d: low for p in found for d in by[p]}
    return {d: (f"{p:016x}", group[d]) for d, p in prints.items()}


def contamination(docs, items, window=10):
    """doc_id -> (words, hit words, items, sha256 of the item list, contaminated)."""
    windows = defaultdict(set)
    for item, text in items:
        w = ITEM_WORD.findall(lower_ascii(text))
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows[tuple(w[i:i + window])].add(str(item))
    sizes, out = {len(w) for w in windows}, {}
    for d, text in docs:
        w = ITEM_WORD.findall(lower_ascii(text))
        hit, found = [False] * len(w), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit[i:i + size] = [True] * size
                    found |= windows[tuple(w[i:i + size])]
        out[d] = (len(w), sum(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), any(hit))
    return out


def quality_counts(text):
    """words, characters in them, symbols, repeated lines, words in repeated three-word runs, base verdict."""
    w, text = WORD.findall(text or ""), text or ""
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = Counter(zip(w, w[1:], w[2:]))
    inside = {i + k for i, r in enumerate(zip(w, w[1:], w[2:])) if runs[r] > 1 for k in range(3)}
    return (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside),
            len(w) < 50 or 100 * len(inside) > 50 * len(w))


def without_repeated_lines(docs):
    """Text and number of dropped lines by doc_id, with templates found leaf by leaf."""
    lines, leaves = [], defaultdict(set)
    for i, text in docs:
        for at, line in enumerate((text or "").split("\n")):
            tokens = tuple("<*>" if re.search("[0-9]", w) else w for w in WORD.findall(line))
            if tokens:
                lines.append((i, at, tokens))
                leaves[len(tokens), tokens[:3]].add(tokens)
    general = {}
    for leaf, members in leaves.items():
        support = Counter((at, w) for m in members for at, w in enumerate(m) if at >= 3 and w != "<*>")
        for m in members:
            shared = sorted((support[p] for p in enumerate(m) if support[p] > 1), reverse=True)
            needed = math.ceil(0.7 * (len(m) - 3))
            if needed > 0 and len(shared) >= needed:
                general[m] = leaf, tuple(p for p in enumerate(m) if support[p] >= max(2, shared[needed - 1]))
    first = {}
    for i, _, tokens in lines:
        key = general.get(tokens, tokens)
        first[key] = min(i, first.get(key, i))
    gone = {(i, at) for i, at, tokens in lines if first[general.get(tokens, tokens)] < i}
    return {i: (None if text is None else "\n".join(l for at, l in enumerate(text.split("\n")) if (i, at) not in gone),
                sum(g[0] == i for g in gone)) for i, text in docs}
