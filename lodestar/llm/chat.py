"""Turn chat records of many layouts into one marked-up text with a loss mask.

A record's layout is known by its fingerprint: a hash of its nested field paths.  Each
layout is declared once, as data: which fields hold the turns and who speaks in them.
Formatted output has one row for each turn; a conversation's text is its pieces in
order, so a conversation of any length streams through a task.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.batches import add_columns
from lodestar.llm.words import ship_package

SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


class Layout(NamedTuple):
    """How to read one record shape.

    ``turns`` names the list of turns, or is empty if the record is itself a turn;
    ``role`` and ``text`` are fields of a turn.  ``fixed`` lists (role, field) pairs for
    records that have one field for each speaker.
    """

    paths: tuple[str, ...]
    turns: str = ""
    role: str = ""
    text: str = ""
    fixed: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("role", "content"), role="role", text="content"),
    Layout(("from", "value"), role="from", text="value"),
    Layout(("messages[].role", "messages[].content"), "messages", "role", "content"),
    Layout(("conversations[].from", "conversations[].value"), "conversations", "from", "value"),
    Layout(("prompt",), fixed=(("user", "prompt"),)),
    Layout(("completion",), fixed=(("assistant", "completion"),)),
    Layout(("prompt", "completion"), fixed=(("user", "prompt"), ("assistant", "completion"))),
    Layout(("prompt", "response"), fixed=(("user", "prompt"), ("assistant", "response"))),
    Layout(("question", "answer"), fixed=(("user", "question"), ("assistant", "answer"))),
    Layout(("instruction", "output"), fixed=(("user", "instruction"), ("assistant", "output"))),
    Layout(("instruction", "input", "output"), fixed=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all leaves, with ``[]`` for list elements; a backslash marks ``.`` and ``[`` inside names."""
    if isinstance(value, dict) and value:
        names = {k: re.sub(r"([\\.\[])", r"\\\1", k) for k in value}
        return set().union(*(field_paths(v, f"{at}.{names[k]}" if at else names[k]) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    """A short hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode("utf-8", "surrogatepass")).hexdigest()[:16]


def _text(value: object) -> str:
    """A field's text; null is empty, and half a surrogate pair becomes U+FFFD, as UTF-8 can't hold it."""
    text = "" if value is None else str(value)
    return text if text.isascii() else text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row for each turn of each JSON record: the record's other columns, ``layout``, ``part``, ``role``, ``text``.

    ``layout`` is the fingerprint and ``part`` the turn's number in its record.  A null text
    or role counts as empty.  A record of no known layout, that is no JSON object or is nested
    too deeply to be read, gives one row with null role and text, so that nothing is lost unseen.
    Repeated records each give their rows; input columns of the added names are replaced.
    """
    known = {fingerprint(layout.paths): layout for layout in layouts}

    def read(line: str | None) -> tuple[str | None, list[dict[str, str | None]]]:
        try:
            value = json.loads(line or "")
            name = fingerprint(field_paths(value))
        except (ValueError, RecursionError):
            return None, [{"role": None, "text": None}]
        layout = known.get(name)
        if layout is None or not isinstance(value, dict):
            return name, [{"role": None, "text": None}]
        if layout.fixed:
            found = [(role, value[field]) for role, field in layout.fixed]
        else:
            found = [(turn.get(layout.role), turn.get(layout.text)) for turn in (value[layout.turns] if layout.turns else [value])]
        return name, [{"role": SPEAKERS.get(_text(role), _text(role)), "text": _text(text)} for role, text in found]

    keep = [c for c in records.columns if c != record and c not in ("layout", "part", "role", "text", "turns__")]
    read_all = lambda column: list(zip(*map(read, column.to_pylist()), strict=True))
    turns = add_columns(records, record, "layout string, turns__ array<struct<role: string, text: string>>", read_all, keep)
    return (turns.select(*keep, "layout", F.posexplode("turns__").alias("part", "turn__"))
            .select(*keep, "layout", "part", F.col("turn__.role").alias("role"), F.col("turn__.text").alias("text")))


_PIECE = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", re.DOTALL)


def format_turns(turns: DataFrame) -> DataFrame:
    """Replace ``role`` and ``text`` by ``piece``, ``loss_start`` and ``loss_stop`` (code points of the piece).

    Every turn is marked as ``<|im_start|>role``, its text and ``<|im_end|>``.  A control string
    inside a text gets a backslash after its ``<``, and one more where there already are some,
    which :func:`read_piece` takes out again.  Only an assistant's text is under the loss mask.
    """
    escape = lambda c: F.regexp_replace(F.coalesce(F.col(c), F.lit("")), r"<(\\*)\|", r"<\\$1|")
    role = F.regexp_replace(F.regexp_replace(escape("role"), r"\\", r"\\\\"), "\n", r"\\n")
    keep = [c for c in turns.columns if c not in ("role", "text", "piece", "loss_start", "loss_stop")]
    head = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))
    start = F.when(F.col("role") == "assistant", F.char_length(head))
    return turns.select(*keep, F.concat(head, escape("text"), F.lit("<|im_end|>\n")).alias("piece"),
                        start.alias("loss_start"), (start + F.char_length(escape("text"))).alias("loss_stop"))


def _plain(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_piece(piece: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = _PIECE.fullmatch(piece).groups()
    return _plain(re.sub(r"\\(n|\\)", lambda m: "\n" if m[1] == "n" else "\\", role)), _plain(text)


def conversation_digests(pieces: DataFrame, conversation: str, *order: str) -> DataFrame:
    """Read formatted conversations back: turns, text under the loss mask and formatted length of each.

    Pieces are sorted by ``order`` (ties by their text) and stream through; no conversation is
    held as a whole.  Rows with a null conversation form one conversation.
    """
    ship_package(pieces.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, rows = object(), None, []

        def close() -> None:
            if state:
                rows.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

        def batch_of() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                              names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in batches:
            for conv, piece, start, stop in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != current or state is None:
                    close()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_piece(piece)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[4] += len(piece)
                if start is not None:
                    learnt = _plain(piece[start:stop])
                    state[2] += len(learnt)
                    state[3].update(learnt.encode())
            if len(rows) > 1000:
                yield batch_of()
                rows.clear()
        close()
        yield batch_of()

    return (pieces.repartition(F.col(conversation)).sortWithinPartitions(conversation, *order, "piece")
            .select(F.col(conversation).cast("long").alias("conv_id"), "piece", "loss_start", "loss_stop")
            .mapInArrow(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"))
