"""Connected components of school codes and bare school names.

A row holding both a code and a bare name links them; components follow the
links transitively. Components are found by min-label propagation over the
distinct edges: every code starts labelled with itself, and each round every
code takes the smallest label among the codes sharing a name with it. Each
round also jumps pointers: a code takes its label's label when smaller (every
label is a code of the same component), so long chains shrink by half each
round instead of by one link. Each round is a few aggregations and joins with
partial (map-side) combining, and the labels are checkpointed to the shared
checkpoint folder so lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.functions.text import BRACKET_SPAN_ANY_LINE, strip_brackets, trim_ws
from admitflow.session import checkpoint_root


def bare_school_name(c="school_name") -> F.Column:
    """Bracket-free, trimmed name, notes of several lines removed too; empty results count as no name."""
    return F.nullif(trim_ws(strip_brackets(c, BRACKET_SPAN_ANY_LINE)), F.lit(""))


def school_links(*tables: DataFrame) -> DataFrame:
    """Distinct (school_code, bare_name) pairs, either side possibly null."""
    parts = [t.select("school_code", bare_school_name().alias("bare_name")) for t in tables]
    links = parts[0]
    for p in parts[1:]:
        links = links.unionByName(p)
    return links.distinct()


def min_label_components(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate the smallest label along ``edges`` (code, name) until nothing changes.

    ``labels``: (code, label) for every code. Returns (code, label) where label
    is the smallest initial label reachable from the code.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.checkpoint()
    labels = labels.checkpoint()
    while True:
        name_labels = (edges.join(labels, "code").groupBy("name")
                       .agg(F.min("label").alias("name_label")))
        offered = (edges.join(name_labels, "name").groupBy("code")
                   .agg(F.min("name_label").alias("offer")))
        spread = (labels.join(offered, "code", "left")
                  .select("code", "label", F.least("label", F.coalesce("offer", "label")).alias("_new")))
        hops = spread.select(F.col("code").alias("_via"), F.col("_new").alias("_hop"))
        updated = (spread.join(hops, spread["_new"] == hops["_via"], "left")
                   .select("code", F.least("_new", F.coalesce("_hop", "_new")).alias("_next"), "label")
                   .select("code", F.col("_next").alias("label"), (F.col("_next") < F.col("label")).alias("_changed"))
                   .checkpoint())
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels


def school_identity_components(plans: DataFrame, listings: DataFrame) -> DataFrame:
    """Per distinct school code: its component (smallest code), code and name counts."""
    links = school_links(plans, listings)
    codes = links.where(F.col("school_code").isNotNull()).select(F.col("school_code").alias("code")).distinct()
    edges = (links.where(F.col("school_code").isNotNull() & F.col("bare_name").isNotNull())
             .select(F.col("school_code").alias("code"), F.col("bare_name").alias("name")))
    labels = min_label_components(edges, codes.select("code", F.col("code").alias("label")))
    code_counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("codes"))
    name_counts = (edges.join(labels, "code").select("label", "name").distinct()
                   .groupBy("label").agg(F.count(F.lit(1)).alias("names")))
    return (labels.join(code_counts, "label").join(name_counts, "label", "left")
            .select(F.col("code").alias("school_code"), F.col("label").alias("component"),
                    "codes", F.coalesce("names", F.lit(0)).cast("bigint").alias("names")))
