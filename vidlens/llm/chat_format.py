"""Format conversations for training, with the spans that the loss applies to.

A chat template is a function from a list of turns to text, and nothing else is known about it. To
find where a turn ends up, successive prefixes of the conversation are rendered: what a turn adds to
the output of the turns before it is its piece. Rendering the turn once more with a placeholder for
its text shows what the template puts around the text. If an output does not start with the one
before it, the template has rewritten history, and the turn is marked so.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlens.llm.common import small_batches

Turn = tuple[str, str]  # role, text
PLACEHOLDER = "\ue000"
CONTROL = re.compile(r"(\[|<)(/?INST\]|/?ROLE|/?s>|</?SYS>>)")
AROUND = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>"), "system": ("<<SYS>> ", " <</SYS>>")}


def escape(text: str) -> str:
    """Break up control strings with a backslash; backslashes themselves are doubled."""
    return CONTROL.sub(r"\1\\\2", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def instruction_template(turns: list[Turn]) -> str:
    """Instructions in brackets, answers closed by an end mark; other roles are named in their mark."""
    out = []
    for role, text in turns:
        before, after = AROUND.get(role) or ("[ROLE " + escape(role).replace(" ", "\\ ") + "] ", " [/ROLE]")
        out.append(before + escape(text) + after)
    return "".join(out)


def read_piece(piece: str) -> Turn:
    """The turn that ``instruction_template`` made a piece of."""
    for role, (before, after) in AROUND.items():
        if piece.startswith(before) and piece.endswith(after):
            return role, unescape(piece[len(before):len(piece) - len(after)])
    role, text = re.fullmatch(r"(?s)\[ROLE ((?:\\.|[^\\ ])*)\] (.*) \[/ROLE\]", piece).groups()
    return unescape(role), unescape(text)


def turn_pieces(render: Callable[[list[Turn]], str], turns: Iterator[Turn], look_back: int | None = None) -> Iterator[tuple[str, int, int, bool]]:
    """For each turn: its piece, where its text starts and ends in it, and whether history was rewritten.

    All earlier turns are rendered with each turn, which takes time by the square of a conversation's
    length. For a template that looks back at no more than so many turns, ``look_back`` limits them without
    changing the result. If history was rewritten, the piece is the whole output.
    """
    window: list[Turn] = []
    before = ""
    for role, text in turns:
        after = render([*window, (role, text)])
        kept = after.startswith(before)
        piece = after[len(before):] if kept else after
        around = render([*window, (role, PLACEHOLDER)])
        head, _, tail = (around[len(before):] if kept else around).partition(PLACEHOLDER)
        yield piece, len(head), max(len(head), len(piece) - len(tail)), not kept
        window.append((role, text))
        before = after
        if look_back is not None and len(window) > look_back:
            del window[0]
            before = render(window)


def format_conversations(conversations: DataFrame, render: Callable[[list[Turn]], str] = instruction_template,
                         learn: tuple[str, ...] = ("assistant",), look_back: int | None = None) -> DataFrame:
    """One row per turn, conversations together and turns in order within each partition.

    ``piece`` is what the turn adds to the formatted conversation, ``loss_start`` and ``loss_end``
    the characters of it that are learned (null for other roles), ``rewritten`` whether the template
    changed earlier output. Null roles and texts are empty; turns with equal numbers are ordered by
    role and text; null ids form one conversation. Rows stream through; a task holds the earlier turns
    of one conversation, ``look_back`` at most if that is given. An empty table gives an empty one.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    small_batches(rows.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, feed, pieces = object(), [], None
        for batch in batches:
            out = []
            for conv_id, role, text in zip(batch["conv_id"].astype("Int64").astype(object).where(batch["conv_id"].notna(), None), batch["role"], batch["text"]):
                if conv_id != current:
                    current, feed = conv_id, []
                    pieces = turn_pieces(render, iter(lambda f=feed: f.pop(), None), look_back)
                feed.append((role, text))
                piece, start, end, rewritten = next(pieces)
                learned = role in learn
                out.append((piece, start if learned else None, end if learned else None, rewritten))
            made = pd.DataFrame(out, columns=["piece", "loss_start", "loss_end", "rewritten"]).astype({"loss_start": "Int64", "loss_end": "Int64"})
            yield pd.concat([batch[["conv_id", "turn", "role"]].reset_index(drop=True), made], axis=1)

    return rows.mapInPandas(run, "conv_id long, turn long, role string, piece string, loss_start long, loss_end long, rewritten boolean")
