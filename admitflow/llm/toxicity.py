"""Toxicity scores from weak supervision.

Many simple voters (word lists, patterns, and words that labelled examples set
apart) vote toxic, clean or abstain. A generative label model estimates how
accurate each voter is and which voters repeat each other, and turns the votes
into posterior labels. A linear classifier over the words and stems of a text, trained on
those posteriors, then scores every document.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import stored, text_or_empty
from admitflow.session import ship_package

SAMPLE_ROWS = 8_000           # labelled documents the model learns from, at most
MINED_VOTERS = 40
CLASSIFIER_WORDS = 2_000
STEM_BYTES = 6
STEM_SHARE = 0.01

# Common insults, by what they aim at; each list is one voter.
LEXICONS = {
    "intelligence": "idiot idiots idiotic moron moronic stupid dumb dimwit imbecile fool brainless",
    "worth": "worthless useless pathetic loser losers failure nobody garbage trash scum filth vermin",
    "disgust": "disgusting vile repulsive gross sickening revolting",
    "ridicule": "clown clowns joke laughable ridiculous freak weirdo creep",
    "profanity": "damn crap bastard bitch asshole shit fuck fucking",
    "german": "idiot trottel dummkopf arschloch versager abschaum widerlich",
    "french": "idiot imbécile crétin connard salaud abruti minable",
    "spanish": "idiota imbécil estúpido basura asqueroso inútil payaso",
}
HOSTILE = re.compile(rb"\b(shut up|hate you|go away|kill yourself|you are (?:a|an|so)\b)")
# Upper-case letters become lower-case and ASCII punctuation becomes white space.
_PLAIN = bytes(ord(chr(b).lower()) if 65 <= b <= 90 else 32 if b < 128 and not chr(b).isalnum() else b
               for b in range(256))


def features(text: str) -> set[bytes]:
    """The words of a text, and the stems it dwells on.

    Insults are inflected and compounded, so a stem (the first bytes of longer
    words, marked by ``*``) counts when it recurs and makes up a notable share.
    """
    words = text.encode("utf-8", "replace").translate(_PLAIN).split()
    stems = Counter([w[:STEM_BYTES] for w in words if len(w) > STEM_BYTES])
    least = max(2, STEM_SHARE * len(words))
    return {*words, *[stem + b"*" for stem, n in stems.items() if n >= least]}


def pattern_votes(text: str) -> list[int]:
    """1 toxic, -1 clean, 0 abstains: hostile phrases, shouting, piled-up exclamation marks."""
    raw = text.encode("utf-8", "replace")
    letters = sum(map(str.isupper, text)) / max(1, len(text))
    return [int(bool(HOSTILE.search(raw.lower()))), int(letters > 0.5), int(b"!!!" in raw)]


def _fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability of toxic for each row of ``votes`` (-1, 0, 1).

    Expectation maximisation over each voter's vote rates per class, started at
    the labelled rates. Voters that still agree beyond what the label explains
    are correlated: their evidence is divided by how many voices it amounts to.
    """
    said = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(np.float64)
    posterior = labels.astype(np.float64) * 0.9 + 0.05
    for _ in range(rounds):
        sides = np.stack([1 - posterior, posterior])
        rates = (np.einsum("yn,njv->yjv", sides, said) + 0.1) / (sides.sum(axis=1)[:, None, None] + 0.3)
        expected = np.einsum("yn,yjv->njv", sides, rates)
        residual = votes - (expected[:, :, 2] - expected[:, :, 0])
        spread = np.sqrt((residual ** 2).mean(axis=0)) + 1e-9
        together = np.abs(residual.T @ residual / len(votes)) / np.outer(spread, spread)
        np.fill_diagonal(together, 0)
        voices = 1 + np.where(together > 0.2, together, 0).sum(axis=0)
        evidence = np.einsum("njv,jv->nj", said, np.log(rates[1]) - np.log(rates[0])) / voices
        prior = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        logit = evidence.sum(axis=1) + math.log(prior / (1 - prior))
        # A given label is one more voter, right nine times in ten.
        logit += np.where(labels == 1, 1, -1) * math.log(9)
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def _fit_classifier(present: np.ndarray, target: np.ndarray, steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression on word presence; gradient steps scaled per weight."""
    weights, bias = np.zeros(present.shape[1], np.float32), math.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3))
    seen, seen_bias = np.full(present.shape[1], 1e-8, np.float32), 1e-8
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(present @ weights + bias, -30, 30))) - target).astype(np.float32)
        step = present.T @ error / len(target) + 1e-4 * weights
        seen += step ** 2
        seen_bias += error.mean() ** 2
        weights -= 0.3 * step / np.sqrt(seen)
        bias -= 0.1 * error.mean() / math.sqrt(seen_bias)
    return weights, bias


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> tuple[dict[bytes, float], float]:
    """Word weights and bias, from at most ``sample_rows`` labelled documents.

    ``labels``: doc_id and toxic (0 or 1); null labels are skipped, and an id
    with several labels counts as toxic if any is. Without usable labels every
    listed insult has the same weight.
    """
    usable = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
              .select(F.col("doc_id").alias("_id"), "toxic"))
    ship_package(docs.sparkSession)

    def describe(frames):
        for frame in frames:
            yield pd.DataFrame({"toxic": frame["toxic"], "words": [sorted(features(t)) for t in frame["text"]],
                                "patterns": [pattern_votes(t) for t in frame["text"]]})

    rows = stored(docs.select(F.col(id_col).alias("_doc"), text_or_empty(text_col).alias("text"))
                  .join(F.broadcast(usable), F.col("_doc") == F.col("_id")).select("text", "toxic")
                  .mapInPandas(describe, "toxic int, words array<binary>, patterns array<int>"), "toxicity-sample")
    lists = {name: set(words.encode().split()) for name, words in LEXICONS.items()}
    sides = dict(rows.groupBy("toxic").count().collect())
    if len(sides) < 2:
        return {w: 4.0 for words in lists.values() for w in words}, -3.0

    # The words that labels set apart most, by log odds and how often they occur.
    odds = F.log((F.col("t") + 0.5) / (sides[1] + 1)) - F.log((F.col("c") + 0.5) / (sides[0] + 1))
    telling = (rows.select(F.explode("words").alias("word"), "toxic").groupBy("word")
               .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
               .where("t + c >= 5").select("word", odds.alias("odds"), (F.abs(odds) * F.sqrt(F.expr("t + c"))).alias("told"))
               .orderBy(F.desc("told"), "word").limit(CLASSIFIER_WORDS).collect())
    mined = [bytes(r["word"]) for r in telling if r["odds"] > math.log(8)][:MINED_VOTERS]
    words = sorted({bytes(r["word"]) for r in telling}.union(*lists.values()))
    chosen = {w: i for i, w in enumerate(words)}

    def pick(frames):
        for frame in frames:
            yield pd.DataFrame({"toxic": frame["toxic"], "patterns": frame["patterns"],
                                "words": [[chosen[w] for w in map(bytes, ws) if w in chosen] for ws in frame["words"]]})

    sample = rows.mapInPandas(pick, "toxic int, patterns array<int>, words array<int>").toPandas()
    toxic = sample["toxic"].to_numpy()
    present = np.zeros((len(sample), len(chosen)), dtype=np.float32)
    for i, found in enumerate(sample["words"]):
        present[i, found] = 1
    by_list = np.stack([present[:, [chosen[w] for w in sorted(ws)]].any(axis=1) for ws in lists.values()], axis=1)
    by_word = present[:, [chosen[w] for w in mined]].astype(bool)
    anything = by_list.any(axis=1) | by_word.any(axis=1)
    votes = np.concatenate([by_list, by_word, np.array(sample["patterns"].to_list()),
                            np.where(anything, 0, -1)[:, None]], axis=1).astype(np.int8)
    weights, bias = _fit_classifier(present, _fit_label_model(votes, toxic).astype(np.float32))
    return {w: float(weights[i]) for w, i in chosen.items()}, float(bias)


def score_toxicity(docs: DataFrame, model: tuple[dict[bytes, float], float], text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1. Null and empty texts score as a text without words.

    Repeated rows score alike, and an empty table stays empty. A column of ``docs``
    that is already named ``toxicity`` is replaced; select the others first to keep it.
    """
    weights, bias = model
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        known = shared.value
        sums = [bias + math.fsum(known[w] for w in features(t) & known.keys()) for t in texts]
        return pd.Series([1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in sums], dtype="float64")

    return docs.withColumn("toxicity", toxicity(text_or_empty(text_col)))
