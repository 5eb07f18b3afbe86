"""Chat formatting: rebuild conversations from their event log, then render them.

Events are dealt by conversation and sorted by turn and sequence. Streamed
deltas, edits and regenerations are folded into final messages one at a time,
so a conversation of any length needs memory for one message only. Rendering
gives one piece of formatted text per message; the pieces of a conversation in
order are its formatted text, and each marks the span that a model learns from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.text_batches import bound_arrow_batches

OPEN, MIDDLE, CLOSE = "### ", ": ", "</turn>\n"
SPECIAL = re.compile(r"[\\#:]|<(?=/turn>)")  # what a role or text must not show plainly
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
PIECE = re.compile(r"### ((?:[^\\:]|\\.)*): (.*)</turn>\n", re.DOTALL)

PIECES = "conv_id long, place long, formatted string, loss_start int, loss_end int"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    """Text in which no control string of the template can be read."""
    return SPECIAL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def message_events(conversations: DataFrame) -> DataFrame:
    """Finished turns (conv_id, turn, role, text) as events; every row is a message of its own."""
    return conversations.select("conv_id", "turn", F.lit(0).cast("long").alias("seq"), F.lit("message").alias("kind"), "role", "text")


def fold_messages(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Final messages (conv_id, role, text) of sorted events (conv_id, turn, kind, role, text).

    ``message`` starts a message, ``delta`` adds to it, ``edit`` replaces its
    text and ``regenerate`` starts its text anew. The last three start a
    message if the turn has none yet.
    """
    owner, role, parts = None, "", []
    for conv_id, turn, kind, new_role, text in rows:
        if kind == "message" or owner != (conv_id, turn):
            if owner:
                yield owner[0], role, "".join(parts)
            owner, role, parts = (conv_id, turn), new_role, []
        elif kind != "delta":
            parts = []
        role = role or new_role
        parts.append(text)
    if owner:
        yield owner[0], role, "".join(parts)


def format_conversations(events: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Formatted pieces of every conversation, in order, with the learned span of each.

    ``events`` has conv_id, turn, seq, kind, role and text. Null roles and texts
    are empty; events that tie in turn and sequence go by role and text;
    repeated messages are kept; an empty log gives no rows; other columns are
    not read. ``loss_start`` and ``loss_end`` are equal where nothing is learned.
    """
    bound_arrow_batches(events.sparkSession)
    filled = events.select("conv_id", "turn", "seq", F.coalesce("kind", F.lit("message")).alias("kind"),
                           *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    dealt = filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "role", "text")

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(
            *(batch[name] for name in ("conv_id", "turn", "kind", "role", "text")), strict=True))
        pieces, size, last, place = [], 0, None, 0
        for conv_id, role, text in fold_messages(rows):
            place = place + 1 if conv_id == last else 0
            last, start = conv_id, OPEN + escape(role) + MIDDLE
            body = escape(text)
            end = len(start) + (len(body) if role == learned_role else 0)
            pieces.append((conv_id, place, start + body + CLOSE, len(start), end))
            size += len(body)
            if len(pieces) >= 2000 or size > 4 << 20:
                yield pd.DataFrame(pieces, columns=["conv_id", "place", "formatted", "loss_start", "loss_end"])
                pieces, size = [], 0
        if pieces:
            yield pd.DataFrame(pieces, columns=["conv_id", "place", "formatted", "loss_start", "loss_end"])

    return dealt.drop("seq").mapInPandas(render, PIECES)


def digest_conversations(pieces: DataFrame) -> DataFrame:
    """Digests of each conversation, read back from its formatted pieces.

    ``pieces`` must come straight from ``format_conversations``, whose order
    they keep.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, turns, learned, sums = None, None, None, None

        def row() -> tuple:
            return last, sums[0], turns.hexdigest(), sums[1], learned.hexdigest(), sums[2]

        columns = [part.split()[0] for part in DIGESTS.split(", ")]
        for batch in batches:
            done = []
            for conv_id, _, formatted, start, end in batch.itertuples(index=False):
                if last is None or conv_id != last:
                    if last is not None:
                        done.append(row())
                    last, turns, learned, sums = conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, text = (unescape(part) for part in PIECE.fullmatch(formatted).groups())
                turns.update(f"{role}\n{text}\n".encode())
                target = unescape(formatted[start:end])
                learned.update(target.encode())
                sums = [sums[0] + 1, sums[1] + len(target), sums[2] + len(formatted)]
            yield pd.DataFrame(done, columns=columns)
        if last is not None:
            yield pd.DataFrame([row()], columns=columns)

    return pieces.mapInPandas(read, DIGESTS)
