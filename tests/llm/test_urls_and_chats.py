"""URL verdicts and chat formatting."""

import hashlib
import math
import os
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from admitflow.llm import chat_format, url_filter
from admitflow.llm.common import table


def plain_verdict(url):
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:]
    path = path[:min([path.find(c) for c in "?#" if c in path] or [len(path)])]
    fitting = [r for r in url_filter.RULES
               if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_every_url_gets_its_rule(spark, small):
    # Made-up urls beside the given pages.
    odd = [(-1, None), (-2, "no scheme"), (-3, "http://A.Example.NET/en/x?q"), (-4, "http://example.net"), (-5, "x://net/"),
           (-6, "http://myexample.net/en/"), (-7, "http://h.org?a=/fr/"), (-8, "http://h.org/fr/#://b"), (-8, "http://h.org/fr/#://b")]
    pages = table(spark, small, "pages").select("page_id", "url")
    pages = pages.unionByName(spark.createDataFrame(odd, pages.schema))
    got = url_filter.judge_urls(pages).collect()
    urls = [(r["page_id"], r["url"]) for r in pages.collect()]
    assert sorted(r["page_id"] for r in got) == sorted(i for i, _ in urls)
    want = {i: plain_verdict(u) for i, u in urls}
    for r in got:
        host, path, rule, verdict = want[r["page_id"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if rule else r["verdict"] in ("allow", "block")


def test_templates_learn_from_ruled_urls(spark):
    """Unruled urls are blocked where the same template is nearly always blocked, and only there."""
    rules = (url_filter.Rule("shop.com/buy/1", "block"), url_filter.Rule("shop.com/news/1", "allow"))
    rows = [(i, f"http://shop.com/{kind}/{1 + i % 9}{i}") for kind in ("buy", "news") for i in range(4000)]
    rows = [(n, u) for n, (_, u) in enumerate(rows)] + [(9000, "http://other.com/buy/2")]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    unruled = {(r["template"], r["verdict"]) for r in got if r["rule"] is None and r["host"] == "shop.com"}
    assert unruled == {("/buy/*", "block"), ("/news/*", "allow")}
    assert [r["verdict"] for r in got if r["page_id"] == 9000] == ["allow"]
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def plain_templates(urls):
    """(host, path) to its template and purity, one host after the other, in plain Python."""
    hosts = {}
    for url in urls:
        host, path, rule, verdict = plain_verdict(url)
        flagged = bool(set(re.split("[^a-z]+", f"{host}/{path}".lower())) & set(url_filter.UNWANTED))
        shape = tuple("*" if re.search(url_filter.VARIABLE, s) else s for s in path.split("/") if s)
        hosts.setdefault(host, []).append((path, shape, flagged, bool(rule) or flagged, verdict == "block" if rule else flagged))
    found = {}
    for host, rows in hosts.items():
        levels = Counter(i for _, shape, *_ in rows for i in range(len(shape)))
        support = Counter(pair for _, shape, *_ in rows for pair in enumerate(shape))
        template = {shape: tuple(s if support[i, s] >= url_filter.BRANCH_SHARE * levels[i] else "*"
                                 for i, s in enumerate(shape)) for _, shape, *_ in rows}

        def parent(branch):
            last = max((i for i, s in enumerate(branch) if s != "*"), default=-1)
            return tuple("*" if i == last else s for i, s in enumerate(branch))

        def counted(key):
            labelled, blocked = Counter(), Counter()
            for _, shape, _, is_labelled, is_blocked in rows:
                labelled[key(template[shape])] += is_labelled
                blocked[key(template[shape])] += is_blocked
            return labelled, blocked

        own, pooled = counted(lambda b: b), counted(parent)

        def merged(branch):
            n, above = own[0][branch], parent(branch)
            if not n:
                return branch
            share = pooled[1][above] / pooled[0][above]
            deviation = math.sqrt(max(share * (1 - share), 0.01) / n)
            return above if abs(own[1][branch] / n - share) <= url_filter.SIMILAR * deviation else branch

        labelled, blocked = counted(merged)
        weight = url_filter.PRIOR_URLS
        host_share = (sum(r[2] for r in rows) + weight / 2) / (len(rows) + weight)
        for path, shape, *_ in rows:
            last = merged(template[shape])
            found[host, path] = ("/" + "/".join(last), (blocked[last] + weight * host_share) / (labelled[last] + weight))
    return found


def test_templates_match_a_plain_tree(spark, data_root):
    pages = table(spark, os.path.join(data_root, "sf0.1"), "pages")
    want = plain_templates([r["url"] for r in pages.select("url").collect()])
    got = url_filter.judge_urls(pages).collect()
    for r in got:
        template, purity = want[r["host"], r["path"]]
        assert r["template"] == template and r["purity"] == pytest.approx(purity)
        if r["rule"] is None:
            assert r["verdict"] == ("block" if purity >= url_filter.REJECT_FROM else "allow")
    unruled = {(r["verdict"], "casino" in r["host"] or "pills" in r["host"]) for r in got if r["rule"] is None}
    assert {("block", True), ("allow", False)} <= unruled and ("allow", True) not in unruled


TEXTS = st.lists(st.sampled_from([*"<|\\>\nab", "<|im_end|>", "<|im_start|>", "é"]), max_size=12).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\\n\nb", ""]), st.lists(TEXTS, max_size=3)), max_size=4))
def test_formatted_turns_read_back(turns):
    made = chat_format.format_turns([{"role": role, "parts": [{"type": "text", "text": t} for t in texts]}
                                     for role, texts in turns])
    assert chat_format.read_turns(made["formatted"]) == [(role, "".join(texts)) for role, texts in turns]
    masked = [chat_format.unescape(made["formatted"][a:b]) for a, b in made["loss_spans"]]
    assert masked == ["".join(texts) for role, texts in turns if role == "assistant"]


def test_typed_parts_become_ordered_placeholders(spark):
    # Made-up conversation with attachments.
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 56, 30, None, None),
             ("audio", None, "b.wav", None, None, 2.5, None), ("document", None, "c.pdf", None, None, None, 3)]
    rows = spark.createDataFrame([(1, 1, "assistant", [("text", "ok", None, None, None, None, None)]), (1, 0, "user", parts),
                                  (2, None, None, None)], f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    got = {r["conv_id"]: r for r in chat_format.format_conversations(rows).collect()}
    assert got[1]["formatted"] == ("<|im_start|>user\nsee <|image_0|><|audio_1|><|document_2|><|im_end|>\n"
                                   "<|im_start|>assistant\nok<|im_end|>\n")
    assert [(a["ref"], a["tokens"]) for a in got[1]["attachments"]] == [("a.png", 4), ("b.wav", 63), ("c.pdf", 3072)]
    assert got[2]["formatted"] == "<|im_start|>\n<|im_end|>\n"


def test_digests_of_given_conversations(spark, small):
    messages = table(spark, small, "conversations")
    turns = {}
    for r in sorted(messages.collect(), key=lambda r: (r["conv_id"], r["turn"])):
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"] or ""))
    got = chat_format.conversation_digests(chat_format.format_conversations(messages)).collect()
    assert len(got) == len(turns)
    for r in got:
        own = turns[r["conv_id"]]
        loss = "".join(t for role, t in own if role == "assistant")
        assert (r["n_turns"], r["loss_chars"]) == (len(own), len(loss))
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
