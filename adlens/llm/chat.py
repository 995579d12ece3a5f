"""Training texts from chat event logs.

A chat service logs what happened, not what was finally said: a message starts, its text
streams in as deltas, it may be edited, or an answer thrown away and generated again.
The log of each conversation is replayed in sequence to get its final messages, which
are then written with a template that marks turns.

Text that looks like a control string is escaped, so the formatted text can be read
back exactly and no user can end a turn or pose as another role.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A turn is BEGIN, the role, a line end, the text, END and a line end.
BEGIN, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts a model is trained to produce.
LEARNED_ROLE = "assistant"

#: What may start a control string of this or other common templates: ``<|``, ``<s>``,
#: ``</s>``, ``[INST]`` and ``[/INST]``, with any backslashes behind the bracket.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")
_TURN = re.compile(rf"{re.escape(BEGIN)}([^\n]*)\n(.*?){re.escape(END)}\n", re.S)


def escape(text: str) -> str:
    """Puts a backslash into everything that looks like a control string."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def replay(events: Iterable[tuple[str, int, str | None, str | None]]) -> list[tuple[str, str]]:
    """The final (role, text) of each message, in the order of the message numbers.

    Events are (kind, message, role, text) in sequence.  ``start`` opens a message with
    its role, ``delta`` adds text, ``regenerate`` throws the text so far away, and
    ``edit`` puts another in its place.  Null roles and texts are empty; events of a
    message that never started give it an empty role.
    """
    roles: dict[int, str] = {}
    texts: dict[int, list[str]] = {}
    for kind, message, role, text in events:
        parts = texts.setdefault(message, [])
        if kind == "start":
            roles[message] = role or ""
        elif kind in ("regenerate", "edit"):
            parts.clear()
        if kind in ("delta", "edit"):
            parts.append(text or "")
    return [(roles.get(m, ""), "".join(texts[m])) for m in sorted(texts)]


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[int]]:
    """The formatted conversation and its loss mask: where each learned text begins and
    ends in it, one number after the other."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head = f"{BEGIN}{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n"
        body = escape(text)
        if role == LEARNED_ROLE:
            mask += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), mask


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation as they were before."""
    return [(unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)) for role, text in _TURN.findall(formatted)]


def learned_texts(formatted: str, mask: list[int]) -> list[str]:
    """The texts under the loss mask as they were before formatting."""
    return [unescape(formatted[begin:end]) for begin, end in zip(mask[::2], mask[1::2])]


def format_conversations(events: DataFrame) -> DataFrame:
    """Replays and formats every conversation of an event log.

    ``events`` has ``conv_id``, ``seq`` (the order within the conversation), ``kind``,
    ``message``, ``role`` and ``text``; see ``replay``.  Returns ``conv_id``,
    ``formatted`` and ``loss_mask`` (see ``render``), one row per conversation.  The log
    is sorted on disk, and a task holds one conversation at a time.
    """
    columns = ["conv_id", "kind", "message", "role", "text"]

    def replayed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held = None, []
        for batch in batches:
            done = []
            for conv, *event in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                if held and conv != current:
                    done.append((current, *render(replay(held))))
                    held = []
                current = conv
                held.append(event)
            yield pd.DataFrame(done, columns=["conv_id", "formatted", "loss_mask"])
        if held:
            yield pd.DataFrame([(current, *render(replay(held)))], columns=["conv_id", "formatted", "loss_mask"])

    log = events.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "seq")
    return log.select(*columns).mapInPandas(replayed, "conv_id long, formatted string, loss_mask array<int>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and digests.

    ``turns_sha256`` covers each turn's role and text, a line end behind either;
    ``loss_sha256`` the learned texts without anything between.
    """

    @F.pandas_udf("n_turns long, turns string, learned string")
    def contents(texts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, mask in zip(texts, masks):
            turns = read_back(text)
            rows.append((len(turns), "".join(f"{role}\n{said}\n" for role, said in turns), "".join(learned_texts(text, mask))))
        return pd.DataFrame(rows, columns=["n_turns", "turns", "learned"])

    read = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), contents("formatted", "loss_mask").alias("read"))
    return read.select(
        "conv_id",
        "read.n_turns",
        F.sha2(F.col("read.turns").cast("binary"), 256).alias("turns_sha256"),
        F.length("read.learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("read.learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
