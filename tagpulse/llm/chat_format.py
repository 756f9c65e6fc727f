"""Conversations as training text, put together column by column.

A turn is written as ``<turn>ROLE<text>TEXT</turn>`` and a line feed.  Where a role or a
text holds such a mark itself, a backslash is put behind its ``<`` (one more, if it has
some already), so the marks of the template stay the only ones and every text can be
read back.

A task takes the turns of many conversations at once.  From the lengths of all segments
(marks, roles, texts) it computes where each one goes, and numpy copies the bytes there,
into one Arrow buffer that is the column of formatted conversations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

# The marks before a role, before a text and after it.
TURN, TEXT, END = b"<turn>", b"<text>", b"</turn>\n"

MARK_IN_TEXT = r"<(\\*(?:turn|text|/turn)>)"
ESCAPED_MARK = re.compile(rb"<\\(\\*(?:turn|text|/turn)>)")
FORMATTED_TURN = re.compile(re.escape(TURN) + rb"(.*?)" + re.escape(TEXT) + rb"(.*?)" + re.escape(END), re.DOTALL)

# The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"

# Bytes of text assembled in one buffer; a longer text has a buffer of its own.
BUFFER_BYTES = 1 << 23

# Bytes copied at a time: the indices take eight times that.
COPY_BYTES = 1 << 20

FORMATTED = "conversation {id}, part long, whole boolean, text string, loss array<struct<start:int,end:int>>"


def escape(texts: pa.Array) -> pa.Array:
    """The texts with their own marks made harmless; null becomes empty."""
    return pc.replace_substring_regex(pc.fill_null(texts, ""), MARK_IN_TEXT, r"<\\\1")


def unescape(text: bytes) -> bytes:
    return ESCAPED_MARK.sub(rb"<\1", text)


def _bytes_and_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and where in them each text starts and the last one ends."""
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), places


def interleave(columns: Sequence[pa.Array | bytes], rows: int) -> tuple[pa.Buffer, np.ndarray]:
    """All rows in one buffer, each with its columns one after the other, and where every segment ends.

    A column is an array of strings without nulls, or bytes that every row repeats.
    The ends have one row per row and one column per column.
    """
    sources, starts, sizes, before = [], [], [], 0
    for column in columns:
        if isinstance(column, bytes):
            source, start, size = np.frombuffer(column, np.uint8), np.zeros(rows, np.int64), np.full(rows, len(column))
        else:
            source, places = _bytes_and_ends(column)
            start, size = places[:-1], np.diff(places)
        sources.append(source)
        starts.append(start + before)
        sizes.append(size)
        before += len(source)
    source = np.concatenate(sources)
    size = np.stack(sizes, axis=1).ravel()
    ends = np.cumsum(size)
    begins = ends - size
    shift = np.stack(starts, axis=1).ravel() - begins
    total = int(ends[-1]) if len(ends) else 0
    buffer = pa.allocate_buffer(total)
    target = np.frombuffer(buffer, np.uint8)
    for low in range(0, total, COPY_BYTES):
        high = min(low + COPY_BYTES, total)
        first, last = np.searchsorted(ends, [low, high - 1], side="right")
        part = slice(first, last + 1)
        lengths = np.minimum(ends[part], high) - np.maximum(begins[part], low)
        np.take(source, np.arange(low, high) + np.repeat(shift[part], lengths), out=target[low:high], mode="clip")
    return buffer, ends.reshape(rows, len(columns))


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Consecutive rows, about ``BUFFER_BYTES`` of text at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        limit = (ends[start - 1] if start else 0) + BUFFER_BYTES
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield start, stop
        start = stop


def _format(turns: pa.RecordBatch) -> pa.RecordBatch:
    """One row per conversation in the turns, which stand in order.  The first and the last may go on elsewhere."""
    ids, roles, texts = turns.columns
    rows = len(turns)
    buffer, ends = interleave([TURN, escape(roles), TEXT, escape(texts), END], rows)
    # Where the next turn has another id, a conversation ends.
    here, after = ids.slice(0, rows - 1), ids.slice(1)
    same = pc.or_(pc.fill_null(pc.equal(here, after), False), pc.and_(pc.is_null(here), pc.is_null(after)))
    stops = np.append(np.flatnonzero(~same.to_numpy(zero_copy_only=False)) + 1, rows)
    offsets = np.append(0, ends[stops - 1, -1])
    formatted = pa.StringArray.from_buffers(len(stops), pa.py_buffer(offsets.astype(np.int32)), buffer)

    learned = np.flatnonzero(pc.fill_null(pc.equal(roles, LEARNED_ROLE), False).to_numpy(zero_copy_only=False))
    base = offsets[np.searchsorted(stops, learned, side="right")]
    spans = pa.StructArray.from_arrays([pa.array(ends[learned, 2] - base, pa.int32()),
                                        pa.array(ends[learned, 3] - base, pa.int32())], ["start", "end"])
    loss = pa.ListArray.from_arrays(np.append(0, np.searchsorted(learned, stops)).astype(np.int32), spans)
    whole = np.ones(len(stops), bool)
    whole[[0, -1]] = False
    return pa.RecordBatch.from_arrays([ids.take(pa.array(stops - 1)), pa.array(whole), formatted, loss],
                                      ["conversation", "whole", "text", "loss"])


def format_conversations(turns: DataFrame, id_col: str = "conv_id", order: Sequence[str] = ("turn",),
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Columns conversation, part, whole, text and loss: the formatted text, and the bytes of it to learn from.

    ``loss`` has the start and end of each assistant text.  Turns are sorted over all
    tasks, so a conversation with very many turns is formatted by several of them and
    comes as several rows, in the order of ``part``.  Rows with ``whole`` are complete; the
    others have to be joined, even if there is but one.

    A null text or role counts as empty.  Turns without a number come first; turns with
    equal numbers are ordered by role and text, and repeated ones stay.  Turns without
    a conversation's id form one.  An empty table gives no rows.
    """
    id_type = turns.schema[id_col].dataType
    arrow_id = to_arrow_type(id_type)
    names = ["conversation", "part", "whole", "text", "loss"]

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for start, stop in _slices(batch.column(2)):
                found = _format(batch.slice(start, stop - start))
                parts = pa.array([next(part) for _ in range(len(found))], pa.int64())
                yield pa.RecordBatch.from_arrays([found["conversation"].cast(arrow_id), parts, *found.columns[1:]], names)

    keys = [F.col(c) for c in (id_col, *order, role_col, text_col)]
    ordered = turns.repartitionByRange(*keys[:-1]).sortWithinPartitions(*keys)
    return ordered.select(id_col, role_col, text_col).mapInArrow(
        assemble, FORMATTED.format(id=id_type.simpleString()))


def read_turns(text: bytes) -> list[tuple[bytes, bytes]]:
    """The roles and texts that a formatted text was made from."""
    return [(unescape(role), unescape(said)) for role, said in FORMATTED_TURN.findall(text)]


def read_learned(text: bytes, loss: Sequence[dict]) -> bytes:
    """All text to learn from, as its author wrote it."""
    return b"".join(unescape(text[span["start"]:span["end"]]) for span in loss)


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(batch["conversation"], batch["text"], batch["loss"]):
            yield tuple(value.as_py() for value in row)


def describe_conversations(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from it: one row per conversation.

    Columns: conversation, n_turns, turns_sha256 (over role, line feed, text, line feed of
    each turn), loss_chars, loss_sha256 and formatted_chars.  The parts of a conversation
    have to follow each other within a partition.
    """
    id_type = formatted.schema["conversation"].dataType
    schema = (f"conversation {id_type.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
              "loss_sha256 string, formatted_chars long")
    arrow_types = [to_arrow_type(id_type), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, parts in groupby(_in_order(batches), key=lambda row: row[0]):
            turns, learned = sha256(), sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, loss in parts:
                for role, said in read_turns(text):
                    turns.update(role + b"\n" + said + b"\n")
                    n_turns += 1
                to_learn = read_learned(text, loss)
                learned.update(to_learn)
                loss_chars += len(to_learn.decode())
                formatted_chars += len(text.decode())
            row = [conversation, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), formatted_chars]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, arrow_types)],
                                             [field.split()[0] for field in schema.split(", ")])

    return formatted.select("conversation", F.col("text").cast("binary").alias("text"), "loss").mapInArrow(describe, schema)
