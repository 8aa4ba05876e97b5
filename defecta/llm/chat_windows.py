"""Format conversations for training in windows of bounded length.

A conversation that doesn't fit in one window continues in the next, which begins with the
system turn and a limited part of the history. Windows are cut between turns, at places found
in the running sums of the turns' tokens. Only assistant turns that no earlier window
had are trained on; repeated ones are masked.

Control strings inside texts get a backslash after their first character, one more than they
had, so that reading back restores every text.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defecta.llm.common import small_side, written

MAX_TOKENS = 1_024
HISTORY_TOKENS = 256
# Turns of one conversation that a task handles together.
PART_TURNS = 1_024

# The strings around each role's text. Other roles are named between two [ROLE].
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[ROLE]", "[/ROLE]")
_REST = r"(?=/?(?:SYS|INST|ROLE)\]|/?s>)"
_CONTROL = re.compile(r"(\[/?(?:SYS|INST|ROLE)\]|</?s>)")
_ESCAPE, _UNESCAPE = re.compile(r"([\[<]\\*)" + _REST), re.compile(r"([\[<]\\*)\\" + _REST)

WINDOW = ("conv_id long, part long, window int, n_tokens long, text string, repeated_chars int, "
          "loss_starts array<int>, loss_ends array<int>")


def escaped(text: str) -> str:
    return _ESCAPE.sub(r"\1\\", text)


def unescaped(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def marked(role: str, text: str) -> tuple[str, str, str]:
    """A turn's opening, text and end as they stand in a window."""
    opening, end = MARKS.get(role, OTHER)
    if role not in MARKS:
        opening += escaped(role) + opening
    return opening, escaped(text), end


def turns_of(text: str) -> list[tuple[str, str]]:
    """The roles and texts of the turns in a part of a window."""
    pieces, roles, found, at = _CONTROL.split(text), {opening: role for role, (opening, _) in MARKS.items()}, [], 1
    while at < len(pieces):
        role = roles.get(pieces[at])
        if role is None:  # named between two marks
            role, at = unescaped(pieces[at + 1]), at + 2
        found.append((role, unescaped(pieces[at + 1])))
        at += 4
    return found


def window_spans(tokens: np.ndarray, lead: int, first: int, max_tokens: int, history: int) -> Iterator[tuple[int, int, int]]:
    """Cut turns into windows: first repeated turn, first new turn and end of each.

    A system turn of ``lead`` tokens comes before every window; ``first`` is 1 if it is the
    first of the turns, which then has it already. A window is longer than ``max_tokens`` only
    if it has a single new turn and no history.
    """
    until = np.cumsum(tokens)
    before, start = until - tokens, 0
    while start < len(tokens):
        room = max_tokens - (lead if start or not first else 0)
        back = max(int(np.searchsorted(before, before[start] - history)), first) if start else 0
        end = int(np.searchsorted(until, before[back] + room, side="right"))
        if end <= start:  # no new turn fits beside the history
            back, end = start, max(int(np.searchsorted(until, before[start] + room, side="right")), start + 1)
        yield back, start, end
        start = end


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    return Tokenizer.from_file(path)


def _windows(turns: list[tuple[str, str]], system: tuple[str, str] | None, tokenizer, max_tokens: int, history: int):
    """Rows of WINDOW from ``window`` on for one part of a conversation.

    ``system`` is the system turn of a conversation whose earlier parts lie elsewhere.
    """
    pieces = [marked(*turn) for turn in turns]
    whole = ["".join(p) for p in pieces]
    leading = [] if system is None else ["".join(marked(*system))]
    sizes = np.array([len(e.ids) for e in tokenizer.encode_batch_fast(leading + whole, add_special_tokens=False)], int)
    lead, sizes = (int(sizes[0]), sizes[1:]) if leading else (0, sizes)
    first = 0
    if not leading and turns[0][0] == "system":
        leading, lead, first = whole[:1], int(sizes[0]), 1
    for number, (back, start, end) in enumerate(window_spans(sizes, lead, first, max_tokens, history)):
        begins = leading if start or not first else []
        repeated = "".join(begins + whole[back:start])
        at, starts, ends = len(repeated), [], []
        for (role, _), (opening, text, _), turn in zip(turns[start:end], pieces[start:end], whole[start:end]):
            if role == "assistant":
                starts.append(at + len(opening))
                ends.append(at + len(opening) + len(text))
            at += len(turn)
        tokens = int(sizes[back:end].sum()) + (lead if begins else 0)
        yield number, tokens, repeated + "".join(whole[start:end]), len(repeated), starts, ends


def format_conversations(conversations: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS,
                         history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of formatted turns with their loss mask.

    Columns: conv_id, part and window (their order), n_tokens, text, repeated_chars (length of
    the beginning that repeats the system turn and history) and loss_starts and loss_ends, the
    places of the texts to train on.

    Turns are ordered by ``turn``, null first, and those with one number by role and text. Null
    roles and texts read as empty. Every turn is new in exactly one window; a turn longer than
    a window has one of its own. ``turn`` counts a conversation's turns: after each
    ``PART_TURNS`` a new part begins, which repeats the system turn but no history, so that a
    huge conversation is spread over tasks. An empty table gives no rows; other columns are
    ignored.
    """
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)).cast("long")
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"), part.alias("part"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Few conversations have several parts; each of their later parts gets the system turn too.
    parts = written(rows.select("conv_id", "part").distinct(), "conversation-parts")
    first = parts.groupBy("conv_id").agg(F.min("part").alias("first"), F.max("part").alias("last")).filter("first < last")
    later = written(parts.join(first, "conv_id").filter("part > first").select("conv_id", "part", "first"), "later-parts")
    systems = rows.filter("role = 'system'").withColumnRenamed("part", "first").join(small_side(later), ["conv_id", "first"])
    systems = systems.groupBy("conv_id", "part").agg(F.min(F.struct("turn", "text"))["text"].alias("text")).select(
        "conv_id", F.lit(None).cast("long").alias("turn"), "part", F.lit("system").alias("role"), "text", F.lit(0).alias("own"))
    dealt = rows.withColumn("own", F.lit(1)).unionByName(systems).repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", "own", "turn", "role", "text")

    def render(batches):
        tokenizer, key, turns, system, out = _tokenizer(tokenizer_path), None, [], None, []

        def finished():
            return [(*key, *w) for w in _windows(turns, system, tokenizer, max_tokens, history)] if turns else []

        for batch in batches:
            for conv_id, at, role, text, own in zip(*(batch[c] for c in ("conv_id", "part", "role", "text", "own"))):
                if (conv_id, at) != key:
                    out += finished()
                    key, turns, system = (conv_id, at), [], None
                if own:
                    turns.append((role, text))
                else:
                    system = (role, text)
            yield pd.DataFrame(out, columns=[c.split()[0] for c in WINDOW.split(", ")])
            out = []
        if key is not None:
            yield pd.DataFrame(finished(), columns=[c.split()[0] for c in WINDOW.split(", ")])

    return dealt.select("conv_id", "part", "role", "text", "own").mapInPandas(render, WINDOW)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them, to compare them with their source.

    Columns: conv_id, n_turns, turns_sha256 (of role, line end, text and line end of each turn),
    loss_chars and loss_sha256 (of all text to train on) and formatted_chars. A digest runs
    over its conversation in order, a window at a time.
    """
    def read(batches):
        key, state = None, None

        def finished():
            turns, n_turns, loss, loss_chars, chars = state
            return pd.DataFrame([(key, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)], columns=[
                "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in batches:
            done = []
            for row in batch.itertuples():
                if state is None or row.conv_id != key:
                    if state is not None:
                        done.append(finished())
                    key, state = row.conv_id, [hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for role, text in turns_of(row.text[row.repeated_chars:]):
                    state[0].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                    state[1] += 1
                for start, end in zip(row.loss_starts, row.loss_ends):
                    text = unescaped(row.text[start:end])
                    state[2].update(text.encode("utf-8", "replace"))
                    state[3] += len(text)
                state[4] += len(row.text)
            if done:
                yield pd.concat(done)
        if state is not None:
            yield finished()

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "window")
    return ordered.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
