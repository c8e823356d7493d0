"""Exact repeated substrings of a minimum length, by depth-limited radix passes over text windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.anchors import text_sums, window_anchors
from llm.frames import settled, with_squeezed_text
from llm.textarrays import expanded, mix, range_hashes, text_blocks

GRAM = 64
DIGITS = (16, 1)
_LOW = (1 << 16) - 1
ROW = "cell long, class long, key long, span long"


def text_key(id_col: str, text_col: str) -> Column:
    """Names a row by its id and text, whichever way the table is read."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def repeated_spans(docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What repeats in the texts: (text_key, n_bytes, spans, kept) for each text that holds a repeat.

    A window is a string of `window` UTF-8 bytes. `spans` lists the maximal runs of bytes covered by
    windows that also start anywhere else, in the same text or another; `kept` is the other bytes.
    `text_key` is `text_key(id_col, text_col)` of the row. Texts without a repeat are not listed, which
    holds for null, empty and short ones.

    Windows (suffixes cut at their first `window` bytes) are ordered by digits. The first digit is the
    window's anchor, a string chosen by content, with the text around it: consecutive windows share an
    anchor, so one row stands for a run of them. Runs that are equal as a whole repeat; runs that only
    share an anchor go to the next pass in pieces of 16 windows, then window by window; there only pieces
    with an equal core, the bytes that all their windows hold, are compared. One run of each
    equal group goes along, for others to match a part of it. A string met once is never sorted further.
    """
    rows = docs.select(text_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for a, _, data, offsets in text_blocks(batch.column(1)):
                sums = text_sums(data)
                cell, place, low, high = window_anchors(data, offsets, sums, window, GRAM)
                own = np.searchsorted(offsets, low, side="right") - 1
                yield _rows(cell, sums, keys[a + own], low, high, place, offsets[own], window)

    marks, left = _divide(rows.mapInArrow(runs, ROW))
    touched = marks.select("key").unionByName(left.select("key")).distinct()

    packed = with_squeezed_text(rows.where(F.octet_length("text") >= window), "text")
    # Rows equal in id and text have one key; one copy of their text is enough.
    texts = settled(packed.join(touched, "key").dropDuplicates(["key"]))
    found = [marks]
    for digit in DIGITS:
        pieces = texts.join(left.groupBy("key").agg(F.collect_list("span").alias("runs")), "key").select(
            "key", "text", "runs").mapInArrow(_pieces(digit, window), ROW)
        marks, left = _divide(pieces)
        found.append(marks)
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    covered = found[0].groupBy("key").agg(F.collect_set("span").alias("runs"))
    return texts.join(covered, "key").select("key", "text", "runs").mapInArrow(
        _cut(window), "text_key long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def _rows(cell: np.ndarray, sums: np.ndarray, keys: np.ndarray, low: np.ndarray, high: np.ndarray, place: np.ndarray,
          start: np.ndarray, window: int) -> pa.RecordBatch:
    """Runs of window starts low..high: their class is what they hold and where the anchor lies in it."""
    shape = ((place - low) << 16 | (place - high)).astype(np.uint64)
    kind = mix(range_hashes(sums, low, high + window) ^ mix(shape)) ^ cell
    span = (low - start) << 32 | (high - low) << 16 | (place - high)
    return pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(kind.view(np.int64)), pa.array(keys),
                                       pa.array(span)], ["cell", "class", "key", "span"])


def _divide(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, span) of runs in a class of two or more, and one run of each class that shares its cell with others."""
    often = rows.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    rows = settled(rows.join(often, "cell"))
    classes = settled(rows.groupBy("cell", "class").agg(F.count("*").alias("n"), F.min(F.struct("key", "span")).alias("one")))
    marks = rows.join(classes.where("n > 1").select("cell", "class"), ["cell", "class"]).select("key", "span")
    split = classes.groupBy("cell").agg(F.count("*").alias("classes")).where("classes > 1").select("cell")
    return marks, classes.join(split, "cell").select("one.key", "one.span")


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for key, text, runs in zip(*(batch.column(i) for i in range(3))):
        yield key.as_py(), np.frombuffer(expanded(text), np.uint8), np.unique(runs.values.to_numpy())


def _pieces(digit: int, window: int):
    """Cuts runs of window starts at distances from the anchor that are multiples of `digit`."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data, runs in _texts(batch):
                sums = text_sums(data)
                low, wide, near = runs >> 32, runs >> 16 & _LOW, runs & _LOW
                place = low + wide + near
                first, last = near // digit, (near + wide) // digit  # distances from the anchor, in digits
                n = last - first + 1
                who = np.repeat(np.arange(len(runs)), n)
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[who]
                a = np.maximum(low[who], place[who] - (step + 1) * digit + 1)
                b = np.minimum((low + wide)[who], place[who] - step * digit)
                anchor = range_hashes(sums, place, place + GRAM)[who]
                # All windows of a piece hold its core; without an equal core no window of it repeats.
                core = range_hashes(sums, place[who] - step * digit, place[who] - (step + 1) * digit + 1 + window)
                yield _rows(mix(anchor ^ mix(core + step.astype(np.uint64))), sums, np.full(len(a), key), a, b, place[who],
                            np.zeros(len(a), np.int64), window)
    return made


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for _, data, runs in _texts(batch):
                low = runs >> 32
                depth = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(depth, low, 1)
                np.add.at(depth, low + (runs >> 16 & _LOW) + window, -1)
                gone = np.cumsum(depth)[:-1] > 0
                edge = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
                spans.append([{"start": int(a), "end": int(b)} for a, b in edge.reshape(-1, 2)])
                kept.append(data[~gone].tobytes())
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["text_key", "n_bytes", "spans", "kept"])
    return cut
