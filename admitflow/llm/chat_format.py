"""Chat formatting of conversations with typed content parts.

A visitor flattens text, image, audio and document parts into one text with
ordered placeholders, recording each attachment and the tokens it expands to.
The template marks turns; control strings inside texts are escaped, so the
formatted text reads back exactly, and a loss mask covers what the assistant said.
"""

from __future__ import annotations

import hashlib
import math
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"
PARTS = "array<struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"

# Expansion of attachments: image patches of 28 pixels a side, audio tokens a
# second, and tokens a document page.
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 1024


def escape(text: str) -> str:
    """Break up ``<|`` by a backslash; longer runs of backslashes grow by one, so it reverses."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def one_line(role: str) -> str:
    """A role ends at the first newline, so newlines in it are spelled out."""
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def many_lines(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


@dataclass
class Flattener:
    """Visits the parts of a conversation in order."""

    attachments: list[dict] = field(default_factory=list)

    def flatten(self, parts) -> str:
        """Neighbouring text parts are escaped as one, so no control string forms where they meet."""
        out, said = [], ""
        for part in parts:
            if (kind := part["type"] or "text") == "text":
                said += part["text"] or ""
                continue
            handler = getattr(self, f"visit_{kind}", None)
            if handler is None:
                raise ValueError(f"unknown part type {kind!r}")
            out += [escape(said), handler(part)]
            said = ""
        return "".join([*out, escape(said)])

    def _attach(self, part, tokens: int) -> str:
        self.attachments.append({"place": len(self.attachments), "type": part["type"], "ref": part["ref"],
                                 "tokens": tokens})
        return f"<|{part['type']}_{len(self.attachments) - 1}|>"

    def visit_image(self, part) -> str:
        sides = (part["width"] or PATCH, part["height"] or PATCH)
        return self._attach(part, math.prod(math.ceil(s / PATCH) for s in sides))

    def visit_audio(self, part) -> str:
        return self._attach(part, math.ceil((part["seconds"] or 0) * AUDIO_RATE))

    def visit_document(self, part) -> str:
        return self._attach(part, (part["pages"] or 1) * PAGE_TOKENS)


def format_turns(turns) -> dict:
    """The formatted text, spans under the loss mask (start, end) and attachments."""
    flattener, text, spans = Flattener(), [], []
    place = 0
    for turn in turns:
        head = f"{START}{escape(one_line(turn['role'] or ''))}\n"
        body = flattener.flatten(turn["parts"])
        if turn["role"] == "assistant":
            spans.append((place + len(head), place + len(head) + len(body)))
        text.append(f"{head}{body}{END}\n")
        place += len(text[-1])
    return {"formatted": "".join(text), "loss_spans": spans, "attachments": flattener.attachments}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn, unescaped; attachment placeholders stay in the text."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, body = part.removesuffix("\n").removesuffix(END).partition("\n")
        turns.append((many_lines(unescape(role)), unescape(body)))
    return turns


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans and attachments.

    ``messages``: conv_id, turn, role and text, or typed ``parts`` instead of
    text. Turns are ordered by number (null last), then role and content;
    repeated rows are turns of their own. Null texts and roles are empty.
    Rows without a conv_id form one conversation.
    """
    ship_package(messages.sparkSession)
    known = ("type", "text", "ref", "width", "height", "seconds", "pages")
    if "parts" not in messages.columns:
        parts = F.array(F.struct(F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"),
                                 *[F.lit(None).alias(k) for k in known[2:]])).cast(PARTS)
    else:
        parts = F.coalesce(F.col("parts"), F.array()).cast(PARTS)
    turns = messages.select("conv_id", F.struct(F.col("turn").isNull().alias("late"), "turn", "role",
                                                parts.alias("parts")).alias("t"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    schema = ("formatted string, loss_spans array<struct<start: int, end: int>>, "
              "attachments array<struct<place: int, type: string, ref: string, tokens: int>>")

    @F.udf(schema, useArrow=True)
    def formatted(turns):
        return format_turns(turns)

    return grouped.select("conv_id", formatted("turns").alias("f")).select("conv_id", "f.*")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What reading the formatted texts back gives, as counts and digests.

    turns_sha256 covers role, newline, text, newline per turn; the loss digest
    covers the unescaped text under the loss mask, in order.
    """
    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    @F.pandas_udf(schema)
    def digests(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for formatted_text, masked in zip(text, spans):
            turns = read_turns(formatted_text)
            loss = "".join(unescape(formatted_text[s["start"]:s["end"]]) for s in masked)
            rows.append((len(turns), _sha("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss), _sha(loss),
                         len(formatted_text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", digests("formatted", "loss_spans").alias("d")).select("conv_id", "d.*")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
