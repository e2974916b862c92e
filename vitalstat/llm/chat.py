"""Format conversations as training windows within a token budget.

A window is a run of whole turns, chosen by running sums of turn tokens so that it fits the
budget. Later windows open with the conversation's system turn and a few turns of history;
these repeat what earlier windows hold, so only new assistant turns count for the loss and
every assistant text is trained on once.

Turns are marked by the control strings below. A text that contains one is written with a
backslash in it, one more than it had, and read back with one less.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TARGET_ROLE, SYSTEM_ROLE = "assistant", "system"
_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)

WINDOW = ("conv_id long, window long, repeated int, n_tokens long, formatted string, "
          "loss array<struct<start: int, end: int>>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a window."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@dataclass
class _Turn:
    role: str
    text: str
    tokens: int


class _Conversation:
    """Windows of one conversation, built from its turns one at a time."""

    def __init__(self, conv_id: int | None, budget: int, history: int) -> None:
        self.conv_id, self.budget = conv_id, budget
        self.system: _Turn | None = None
        self.recent: deque[_Turn] = deque(maxlen=history)
        self.opening: list[_Turn] = []
        self.new: list[_Turn] = []
        self.total = self.base = 0  # tokens up to here, and up to where the new turns begin
        self.windows = 0

    def add(self, turn: _Turn) -> Iterator[dict]:
        opening = sum(t.tokens for t in self.opening)
        if self.new and opening + self.total + turn.tokens - self.base > self.budget:
            yield self.window()
            self.base = self.total
            self.opening = self._opening(self.budget - turn.tokens)
        if not self.windows and not self.new and turn.role == SYSTEM_ROLE:
            self.system = turn
        elif self.recent.maxlen:
            self.recent.append(turn)
        self.new.append(turn)
        self.total += turn.tokens

    def _opening(self, room: int) -> list[_Turn]:
        """The system turn, then the latest turns that fit into half of the budget and the room left.

        Nothing is repeated if the system turn does not fit beside the next one.
        """
        room -= self.system.tokens if self.system else 0
        if room < 0:
            return []
        room = min(room, self.budget // 2)
        held: list[_Turn] = []
        for turn in reversed(self.recent):
            room -= turn.tokens
            if room < 0:
                break
            held.insert(0, turn)
        return [self.system, *held] if self.system else held

    def window(self) -> dict:
        parts, loss, at = [], [], 0
        for i, turn in enumerate([*self.opening, *self.new]):
            head, text = f"{TURN}{escape(turn.role)}{TEXT}", escape(turn.text)
            if i >= len(self.opening) and turn.role == TARGET_ROLE:
                loss.append({"start": at + len(head), "end": at + len(head) + len(text)})
            parts.append(head + text + END)
            at += len(parts[-1])
        out = {"conv_id": self.conv_id, "window": self.windows, "repeated": len(self.opening),
               "n_tokens": sum(t.tokens for t in [*self.opening, *self.new]),
               "formatted": "".join(parts), "loss": loss}
        self.windows += 1
        self.new = []
        return out


_WINDOW_TYPE = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("repeated", pa.int32()),
                          ("n_tokens", pa.int64()), ("formatted", pa.string()),
                          ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 2) -> DataFrame:
    """Windows of at most ``budget`` tokens for each conversation in ``turns``.

    ``turns`` has one row per turn with ``conv_id``, ``turn`` (its place), ``role`` and ``text``;
    other columns are ignored. A token is a run of letters, a digit or a mark. Each window has
    its number, the count of its first turns that ``repeated`` earlier windows, the formatted
    text and the character ranges that count for the loss. A window whose first new turn does not
    fit beside the system turn goes without it. A turn that alone exceeds the budget gets a window
    of its own and is never cut; control strings are not counted.

    Null texts and roles are empty. Repeated rows are turns of their own; turns of the same
    place follow each other by role and text. Turns without a ``conv_id`` form one
    conversation. Turns stream through memory one window at a time, so a conversation may be
    of any length. An empty table gives an empty result.
    """
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\p{L}+|[^\s\p{L}]"))
    order = ("conv_id", "turn", "role", "text")
    rows = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text", tokens.alias("tokens"))
            .repartition("conv_id").sortWithinPartitions(*order))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one: _Conversation | None = None
        for batch in batches:
            done: list[dict] = []
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "tokens"))
            for conv_id, role, text, count in zip(*columns):
                if open_one is None or open_one.conv_id != conv_id:
                    if open_one is not None:
                        done.append(open_one.window())
                    open_one = _Conversation(conv_id, budget, history)
                done.extend(open_one.add(_Turn(role or "", text or "", count)))
            yield pa.RecordBatch.from_pylist(done, _WINDOW_TYPE)
        if open_one is not None:
            yield pa.RecordBatch.from_pylist([open_one.window()], _WINDOW_TYPE)

    return rows.mapInArrow(run, WINDOW)


def summarise_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: per conversation, its turns and what the loss covers.

    ``turns_sha256`` digests role and text of every turn, each followed by a line feed, without
    repeated turns; ``loss_sha256`` digests all text under the loss mask as it was before
    escaping. ``formatted_chars`` counts the characters of all windows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, loss, counts = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
        started = False

        def row() -> dict:
            return {"conv_id": current, "n_turns": counts[0], "turns_sha256": turns.hexdigest(),
                    "loss_chars": counts[1], "loss_sha256": loss.hexdigest(), "formatted_chars": counts[2]}

        for batch in batches:
            done = []
            for window in batch.to_pylist():
                if not started or window["conv_id"] != current:
                    if started:
                        done.append(row())
                    started, current = True, window["conv_id"]
                    turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                text = window["formatted"]
                for role, said in read_turns(text)[window["repeated"]:]:
                    turns.update(f"{role}\n{said}\n".encode())
                    counts[0] += 1
                for span in window["loss"]:
                    said = unescape(text[span["start"]:span["end"]])
                    loss.update(said.encode())
                    counts[1] += len(said)
                counts[2] += len(text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if started:
            yield pa.RecordBatch.from_pylist([row()], schema)

    return (windows.select("conv_id", "window", "repeated", "formatted", "loss")
            .repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long"))
