"""Connected school identities against union-find; estimates against exact answers."""

import os
import re

import duckdb
import pyarrow.parquet as pq

from admitflow.plans import catalog, shortlists

SPAN = re.compile(r"[(\[（【][^)\]）】\n]*[)\]）】]")
WS = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + \
     "    　"


def _union_find_components(root):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    codes = set()
    for table in ("plan_rows", "school_listings"):
        t = pq.read_table(os.path.join(root, f"{table}.parquet"), columns=["school_code", "school_name"])
        for code, name in zip(t.column(0).to_pylist(), t.column(1).to_pylist()):
            bare = SPAN.sub("", name).strip(WS) if name is not None else None
            bare = bare or None
            if code is not None:
                codes.add(code)
                find(("c", code))
            if bare is not None:
                find(("n", bare))
            if code is not None and bare is not None:
                parent[find(("c", code))] = find(("n", bare))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    result = {}
    for members in groups.values():
        member_codes = sorted(v for k, v in members if k == "c")
        names = sum(1 for k, _ in members if k == "n")
        for code in member_codes:
            result[code] = (member_codes[0], len(member_codes), names)
    return {c: result[c] for c in codes}


def test_identity_components_match_union_find(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {r.school_code: (r.component, r.codes, r.names)
           for r in catalog.school_identity_components(spark, root).collect()}
    assert got == _union_find_components(root)


def test_rank_quantiles_within_rank_error(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    from admitflow.operators.cohort import ranked_pool
    from admitflow.schemas import read_table

    ranked = (ranked_pool(read_table(spark, root, "pool_rows"))
              .where("track_key IS NOT NULL AND prior_rank IS NOT NULL").collect())
    groups = {}
    for r in ranked:
        groups.setdefault((r.region, r.exam_year, r.track_key), []).append(r.prior_rank)
    got = shortlists.approx_rank_quantiles(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.region, r.exam_year, r.track)])
        n = len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = -(-q * n // 1)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_components_of_generated_graphs(spark):
    import random

    from admitflow.operators.graph import min_label_components

    rng = random.Random(7)
    for size in (5, 40, 120):
        # Made-up codes and names; a long chain plus random extra links.
        codes = [f"{i:04d}" for i in range(size)]
        names = [f"n{i}" for i in range(size)]
        edges = [(codes[i], names[i]) for i in range(size)]
        edges += [(codes[i + 1], names[i]) for i in range(0, size - 1, 2)]
        edges += [(rng.choice(codes), rng.choice(names)) for _ in range(size // 4)]
        parent = {}

        def find(x):
            parent.setdefault(x, x)
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for c, n in edges:
            parent[find(("c", c))] = find(("n", n))
        groups = {}
        for c in codes:
            groups.setdefault(find(("c", c)), []).append(c)
        want = {c: min(g) for g in groups.values() for c in g}
        e = spark.createDataFrame(edges, "code string, name string")
        labels = spark.createDataFrame([(c, c) for c in codes], "code string, label string")
        got = {r.code: r.label for r in min_label_components(e, labels).collect()}
        assert got == want
