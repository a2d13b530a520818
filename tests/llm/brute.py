"""Plain Python versions of the corpus operators' definitions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import xxhash

SPACES = re.compile(r"[\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return [w for w in SPACES.split(text or "") if w]


def copies(rows: list[tuple]) -> dict:
    """doc_id -> (keep_id, group_size, sha256) for (doc_id, text) rows with unique ids."""
    groups = defaultdict(list)
    for doc, text in rows:
        groups[SPACES.sub(" ", text or "")].append(doc)
    return {doc: (min(ids), len(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for doc in ids}


def simhash(text: str | None) -> int:
    tokens = words((text or "").translate(LOWER))
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict, radius: int = 3) -> dict:
    """doc_id -> smallest doc_id reachable, by comparing all pairs."""
    distinct = defaultdict(list)
    for doc, value in prints.items():
        distinct[value].append(doc)
    root = {v: v for v in distinct}

    def find(v):
        while root[v] != v:
            root[v] = root[root[v]]
            v = root[v]
        return v

    values = list(distinct)
    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if (a ^ b).bit_count() <= radius:
                root[find(a)] = find(b)
    smallest = defaultdict(list)
    for v, docs in distinct.items():
        smallest[find(v)].extend(docs)
    return {doc: min(docs) for docs in smallest.values() for doc in docs}


def targets(sizes: dict, weights=(1, 2, 3), most: int = 3) -> dict:
    """Share the total by weight; hand the excess above each ceiling on until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = dict.fromkeys(order, 0.0), set(order), float(sum(sizes.values()))
    while free and left > 1e-6:
        share = left / sum(weight[s] for s in free)
        for s in free:
            target[s] += share * weight[s]
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in free)
        for s in list(free):
            if target[s] >= most * sizes[s]:
                target[s] = float(most * sizes[s])
                free.discard(s)
    return target
