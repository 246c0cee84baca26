"""Chat conversations as training text that reads back exactly.

A turn is written as ``### role: text``, a line break and ``</turn>``. A parser reads every written
turn back; it takes no text that holds a control string without a backslash before it. If role and text
do not come out as they went in, a backslash is put before each control string, and the turn is read again.

Turns are formatted one by one wherever they are stored. Only what needs the order of a whole
conversation, such as its digests, brings its turns together, and then as a stream in turn order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN = "### "
CLOSE = "</turn>"
END = f"\n{CLOSE}\n"
ANSWERING_ROLE = "assistant"
# What a role must not hold, and how it is written instead.
_ROLE_CODES = (("%", "%25"), (":", "%3A"), ("\n", "%0A"), ("#", "%23"), ("<", "%3C"))


def escape(text: str) -> str:
    """Put a backslash before every control string."""
    return text.replace(OPEN, f"\\{OPEN}").replace(CLOSE, f"\\{CLOSE}")


def unescape(text: str) -> str:
    """Take away the backslash directly before every control string that has one."""
    return text.replace(f"\\{OPEN}", OPEN).replace(f"\\{CLOSE}", CLOSE)


def _next_control(control: str, formatted: str, at: int) -> int:
    """Where ``control`` next stands without a backslash before it, from character ``at`` on; -1 if nowhere."""
    found = formatted.find(control, at)
    while found > 0 and formatted[found - 1] == "\\":
        found = formatted.find(control, found + 1)
    return found


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn. Raises ``ValueError`` if the text is not made of whole turns."""
    turns, at = [], 0
    while at < len(formatted):
        colon = formatted.find(": ", at)
        if not formatted.startswith(OPEN, at) or colon < 0:
            raise ValueError(f"no turn begins at character {at}")
        stop = _next_control(CLOSE, formatted, colon + 2)
        if stop < 0 or formatted[stop - 1 : stop + len(CLOSE) + 1] != END:
            raise ValueError(f"the turn at character {at} does not end")
        if _next_control(OPEN, formatted[colon + 2 : stop], 0) >= 0:
            raise ValueError(f"another turn begins inside the one at character {at}")
        role = formatted[at + len(OPEN) : colon]
        for plain, code in reversed(_ROLE_CODES):
            role = role.replace(code, plain)
        turns.append((role, unescape(formatted[colon + 2 : stop - 1])))
        at = stop + len(CLOSE) + 1
    return turns


def format_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """The written turn, and the span of its text in it. A null role or text is an empty one."""
    role, text = role or "", text or ""
    name = role
    for plain, code in _ROLE_CODES:
        name = name.replace(plain, code)
    head = f"{OPEN}{name}: "
    for body in (text, escape(text)):
        written = f"{head}{body}{END}"
        try:
            same = parse_turns(written) == [(role, text)]
        except ValueError:
            same = False
        if same:
            return written, len(head), len(head) + len(body)
    raise ValueError("the turn does not read back even when it is escaped")


def format_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, formatted, loss_start, loss_end)`` for every row of ``conversations (conv_id, turn, role, text)``.

    A conversation's training text is its ``formatted`` pieces in the order of ``turn``, then of
    ``formatted``. The characters from ``loss_start`` to ``loss_end`` of a piece are to be learned; the
    span is empty for all roles but the assistant. Null roles and texts are empty ones, a null ``turn``
    comes first, repeated rows stay, and other columns are ignored.
    """

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            made = [format_turn(role, text) for role, text in zip(roles, texts, strict=True)]
            ends = [end if role == ANSWERING_ROLE else start for role, (_, start, end) in zip(roles, made, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"),
                    batch.column("turn"),
                    pa.array([written for written, _, _ in made], pa.string()),
                    pa.array([start for _, start, _ in made], pa.int32()),
                    pa.array(ends, pa.int32()),
                ],
                names=["conv_id", "turn", "formatted", "loss_start", "loss_end"],
            )

    narrow = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")
    )
    return narrow.mapInArrow(batches, "conv_id long, turn long, formatted string, loss_start int, loss_end int")


class _Digest:
    """What one conversation's formatted turns say when they are read back."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, loss_start: int, loss_end: int) -> None:
        for role, text in parse_turns(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        learned = unescape(formatted[loss_start:loss_end])
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back: one row per conversation with digests of its turns and of what is learned.

    A digest depends on the order of all turns, so a conversation is read by one task, as a stream of
    sorted rows that is never held in memory. Turns without a ``conv_id`` form one conversation.
    """

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in rows:
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, *digest.row()))
                    current, digest = conv_id, _Digest()
                digest.add(*turn)
            yield _digest_batch(done)
        if digest is not None:
            yield _digest_batch([(current, *digest.row())])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        batches,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
