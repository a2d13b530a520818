"""URL verdicts from rules and from path templates learned per host.

Rules decide the urls they fit. Those urls, and urls that hold a word of unwanted
sites, label the rest: per host, paths form a tree of templates whose variable
segments become wildcards; sibling branches with statistically similar labels
merge; and a template is rejected if its smoothed share of blocked urls is high.
A template with few labels leans on its host: on how many of all the host's urls
hold such a word. Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import ascii_lower, stored

WILDCARD = "*"
# Segments that vary by nature: numbers, dates, hex keys of eight or more, with or without a file ending.
VARIABLE = r"^([0-9][0-9_.-]*|[0-9a-fA-F-]{8,})(\.[A-Za-z]{1,5})?$"
BRANCH_SHARE = 0.02           # a literal segment stands for at least this share of its host's urls
SIMILAR = 1.96                # branches merge unless their blocked shares differ by more deviations
PRIOR_URLS = 5.0              # weight of the host's share in a template's purity, and of one half in the host's
REJECT_FROM = 0.9
# Whole words in a host or path that mark gambling, drug, adult and advertising sites.
UNWANTED = ("ads", "adserver", "adult", "betting", "casino", "cialis", "escort", "escorts", "gambling", "jackpot",
            "pills", "poker", "porn", "porno", "sex", "slots", "viagra", "xxx")


@dataclass(frozen=True)
class Rule:
    """``name`` as written, like ``example.net/en/``: a host with its subdomains, then a path prefix."""

    name: str
    verdict: str

    @property
    def host(self) -> str:
        return self.name.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.name.partition("/")[2]


RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"),
         Rule("org/fr/", "allow"))


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a url without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (ascii_lower(F.regexp_extract(rest, r"^([^/?#]*)", 1)),
            F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def fitting_rule(rules) -> F.Column:
    """The longest rule for ``host`` and ``path``, as a struct of rule and verdict, or null."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return F.coalesce(*[
        F.when(((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host)))
               & F.startswith("path", F.lit(r.path)),
               F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in ordered])


def path_templates(judged: DataFrame) -> DataFrame:
    """host, shape and the template it belongs to, with the template's purity.

    ``judged``: host, shape (path segments with variable ones as wildcards), and
    counts of urls: all, labelled, blocked, and flagged for a word. One row per host and shape, so all steps
    work on counts, however many urls share a host.
    """
    nodes = judged.select("host", F.posexplode("shape").alias("depth", "segment"), "urls")
    support = nodes.groupBy("host", "depth", "segment").agg(F.sum("urls").alias("n"))
    levels = nodes.groupBy("host", "depth").agg(F.sum("urls").alias("all"))
    # A host has at most 1 / BRANCH_SHARE frequent segments per depth.
    frequent = (support.join(levels, ["host", "depth"])
                .where((F.col("n") >= BRANCH_SHARE * F.col("all")) & (F.col("segment") != WILDCARD))
                .groupBy("host").agg(F.collect_set(F.concat_ws("/", "depth", "segment")).alias("literals")))
    general = judged.join(frequent, "host", "left").withColumn("template", F.transform(
        "shape", lambda s, i: F.when(F.array_contains("literals", F.concat_ws("/", i, s)), s).otherwise(WILDCARD)))

    # Branches under one parent: the same template but for its last literal segment.
    last = F.coalesce(F.array_max(F.transform("template", lambda s, i: F.when(s != WILDCARD, i))), F.lit(-1))
    branches = (general.groupBy("host", "template")
                .agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
                .withColumn("last", last)
                .withColumn("parent", F.transform("template", lambda s, i: F.when(i == F.col("last"), WILDCARD)
                                                  .otherwise(s))))
    pooled = branches.groupBy("host", "parent").agg(F.sum("labelled").alias("all_labelled"),
                                                    F.sum("blocked").alias("all_blocked"))
    share = F.try_divide("all_blocked", "all_labelled")
    deviation = F.sqrt(F.greatest(share * (1 - share), F.lit(0.01)) / F.col("labelled"))
    similar = (F.col("labelled") > 0) & (F.abs(F.col("blocked") / F.col("labelled") - share) <= SIMILAR * deviation)
    merged = branches.join(pooled, ["host", "parent"]).withColumn(
        "merged", F.when(F.when(F.col("labelled") > 0, similar).otherwise(False), F.col("parent"))
        .otherwise(F.col("template")))
    totals = merged.groupBy("host", "merged").agg(F.sum("labelled").alias("l"), F.sum("blocked").alias("b"))
    flagged = (F.sum("flagged") + PRIOR_URLS / 2) / (F.sum("urls") + PRIOR_URLS)
    purity = (F.col("b") + PRIOR_URLS * F.col("host_share")) / (F.col("l") + PRIOR_URLS)
    rated = (totals.join(judged.groupBy("host").agg(flagged.alias("host_share")), "host")
             .select("host", "merged", purity.alias("purity")))
    return (general.select("host", "shape", "template")
            .join(merged.select("host", "template", "merged"), ["host", "template"])
            .join(rated, ["host", "merged"])
            .select("host", "shape", F.concat(F.lit("/"), F.array_join("merged", "/")).alias("template"), "purity"))


def judge_urls(pages: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Every url's host, path, rule, template, purity and verdict (allow or block).

    The longest fitting rule decides; without one, the url's template does. Null
    urls and urls without ``://`` have an empty host and path and share one
    template. Repeated rows are each judged. Without any label, a url is allowed.
    An empty table gives an empty result, and other columns of ``pages`` are not read.
    """
    host, path = split_url(F.col("url"))
    segments = F.filter(F.split(F.col("path"), "/"), lambda s: s != "")
    parts = (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
             .withColumn("host", host).withColumn("path", path)
             .withColumn("found", fitting_rule(rules))
             .withColumn("flagged", F.arrays_overlap(F.split(F.lower(F.concat_ws("/", "host", "path")), "[^a-z]+"),
                                                     F.array(*map(F.lit, UNWANTED))))
             .withColumn("shape", F.transform(segments, lambda s: F.when(s.rlike(VARIABLE), WILDCARD).otherwise(s))))
    judged = stored(parts.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("urls"), F.count_if("flagged").alias("flagged"),
        F.count_if(F.col("found").isNotNull() | F.col("flagged")).alias("labelled"),
        F.count_if(F.coalesce(F.col("found.verdict") == "block", "flagged")).alias("blocked")), "url-shapes")
    by_template = F.when(F.col("purity") >= REJECT_FROM, "block").otherwise("allow")
    return (parts.join(stored(path_templates(judged), "url-templates"), ["host", "shape"])
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", by_template).alias("verdict"), "template", "purity"))
