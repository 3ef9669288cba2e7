"""Chat formatting from event logs.

A log is partitioned by conversation and sorted by sequence; streamed deltas,
edits and regenerations are folded into final messages, which are rendered with
a template.  Control strings inside messages are escaped, so a message can
neither end its turn nor open another, and the output can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>\n", re.S)
#: Strings that common chat templates and tokenizers give a meaning.
CONTROL = re.compile(r"\\|<(?=\|[^|<>]*\|>|/?s>|</?SYS>>)|\[(?=/?INST\])")
HIDDEN = {"\\": "\\\\", "<": "\\l", "[": "\\b"}
#: A role ends with its line, so a line break inside it is escaped, too.
LINE_BREAK = "\\n"
SHOWN = {v: k for k, v in HIDDEN.items()} | {LINE_BREAK: "\n"}
LEARNED = "assistant"


class Turn(NamedTuple):
    role: str
    text: str
    start: int
    end: int


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: HIDDEN[m.group()], text)


def unescape(text: str) -> str:
    return re.sub(r"\\[\\lbn]", lambda m: SHOWN[m.group()], text)


def read_turns(formatted: str) -> list[Turn]:
    """Turns of a rendered conversation; ``start`` and ``end`` bound the escaped text."""
    return [Turn(unescape(m[1]), unescape(m[2]), m.start(2), m.end(2)) for m in TURN.finditer(formatted)]


def format_chats(events: DataFrame, order: list[str]) -> DataFrame:
    """(conv_id, formatted, mask_start, mask_end): one row for each conversation.

    ``events`` has conv_id, message, kind, role and text, and is sorted by
    ``order``.  The first event of a message places it.  ``delta`` adds text,
    ``edit`` replaces it, ``regenerate`` discards it before new deltas.  The
    masks bound the texts to learn from: those of the assistant, escaped and
    without the template.  A null text, role or message is an empty one; a null
    conv_id is a conversation of its own; unknown kinds are an error.
    """

    def rendered(conv: int | None, messages: dict[str, list]) -> tuple:
        out, at, starts, ends = [], 0, [], []
        for role, parts in messages.values():
            head, body = f"<|turn|>{escape(role).replace(chr(10), LINE_BREAK)}\n", escape("".join(parts))
            if role == LEARNED:
                starts.append(at + len(head))
                ends.append(at + len(head) + len(body))
            out.append(f"{head}{body}<|end|>\n")
            at += len(out[-1])
        return conv, "".join(out), starts, ends

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, messages, begun = None, {}, False
        for batch in batches:
            done = []
            for conv, message, kind, role, text in zip(*(batch[c].astype(object) for c in ("conv_id", "message", "kind", "role", "text"))):
                conv = None if pd.isna(conv) else int(conv)
                if begun and conv != now:
                    done.append(rendered(now, messages))
                    messages = {}
                now, begun = conv, True
                parts = messages.setdefault(message or "", [role or "", []])[1]
                if kind not in ("delta", "edit", "regenerate"):
                    raise ValueError(f"unknown kind of event: {kind}")
                if kind != "delta":
                    parts.clear()
                if kind != "regenerate":
                    parts.append(text or "")
            if done:
                yield pd.DataFrame(done, columns=["conv_id", "formatted", "mask_start", "mask_end"])
        if begun:
            yield pd.DataFrame([rendered(now, messages)], columns=["conv_id", "formatted", "mask_start", "mask_end"])

    dealt = events.repartition("conv_id").sortWithinPartitions("conv_id", *order).select("conv_id", "message", "kind", "role", "text")
    return dealt.mapInPandas(fold, "conv_id long, formatted string, mask_start array<long>, mask_end array<long>")
