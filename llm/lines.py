"""Removal of lines that repeat, exactly or nearly, by a set-similarity join with prefix filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.components import connected_components
from llm.frames import settled, stored, with_squeezed_text
from llm.overlaps import links_in_groups, spanning_forest
from llm.textarrays import ASCII_LOWER, expanded, mix, prefix_hashes, range_hashes, shingle_hashes, span_hashes, text_blocks, word_spans

COUNTERS = 1 << 16
RANKS = 64
MARK_WORDS = 1 << 20
NEWLINE = 10


class Lines:
    """The lines of a block of texts that hold words: text, number, words, and `name`, a hash of all their words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        cuts = np.union1d(offsets, np.flatnonzero(data == NEWLINE) + 1)
        starts, ends = word_spans(data, cuts)
        self._words = span_hashes(data, starts, ends, ASCII_LOWER)
        edge = np.searchsorted(starts, cuts)
        full = np.flatnonzero(np.diff(edge))
        text = np.searchsorted(offsets, cuts[:-1], side="right") - 1
        self.text, self.number = text[full], (np.arange(len(text)) - np.searchsorted(text, text))[full]
        self.words, self._first = np.diff(edge)[full], edge[full]
        self.name = range_hashes(prefix_hashes(self._words), edge[full], edge[full + 1])

    def tokens(self, some: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of `width` words of the lines at `some`, and the place of each one's line in it."""
        words = self.words[some]
        ends = np.cumsum(words)
        held = self._words[np.repeat(self._first[some] - (ends - words), words) + np.arange(ends[-1] if len(some) else 0)]
        hashes, made = shingle_hashes(held, words, width)
        return hashes, np.repeat(np.arange(len(some)), made)


def _sets(tokens: np.ndarray, line: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's distinct tokens, rarest first by `rank`, and the line of each."""
    if not len(tokens):
        return tokens, line
    # Line, rank and the first bits of the token in one number sort fastest; the rest is needed where two tokens agree so far.
    spare = 64 - int(line[-1]).bit_length()
    place = rank[_counter(tokens)].astype(np.uint64) << np.uint64(spare - 6) | tokens >> np.uint64(64 - spare + 6)
    key = place if spare == 64 else line.astype(np.uint64) << np.uint64(spare) | place
    order = np.argsort(key)
    key, ranked = key[order], tokens[order]
    if ((key[1:] == key[:-1]) & (ranked[1:] != ranked[:-1])).any():
        order = np.lexsort((tokens, rank[_counter(tokens)], line))
        ranked = tokens[order]
    line = line[order]
    fresh = np.concatenate(([True], (ranked[1:] != ranked[:-1]) | (line[1:] != line[:-1])))
    return ranked[fresh], line[fresh]


def _counter(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(48)).astype(np.int64)


def repeated_lines(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(key, lines): the numbers (from 0) of the lines to remove from each text that has any.

    A line's tokens are its distinct runs of `width` words. Two lines match if 100 * intersection >=
    `percent` * union. Of lines that match, also by way of others, the first stays, by ascending id
    (null first), text key and line number. A line of fewer than `width` words matches lines of the same
    words only; lines without words are left alone. `key` is `line_key(id_col, text_col)`; rows equal in
    id and text are one text.

    Lines of the same words become one class first. Tokens are ordered by rarity, counted over all lines,
    and only so many of the rarest are posted that two matching lines must share one (prefix filter). The
    classes that post a token make a list; there, sizes (length filter) and the places of the token
    (positional filter) sort out classes that can match no other of the list. Token sets are then built for
    the classes that are left and compared in full, list by list; many tokens have the same list, which is
    compared once.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), line_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                lines = Lines(data, offsets)
                total += np.bincount(_counter(lines.tokens(np.flatnonzero(lines.words >= width), width)[0]), minlength=COUNTERS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["counter", "n"])

    counted = rows.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n")).toPandas().to_numpy()
    often = np.zeros(COUNTERS, dtype=np.int64)
    often[counted[:, 0]] = counted[:, 1]
    rank = np.minimum(2 * np.log2(often + 1), RANKS - 1).astype(np.int8)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, data, offsets in text_blocks(batch.column(2)):
                lines = Lines(data, offsets)
                long = np.flatnonzero(lines.words >= width)
                tokens, line = _sets(*lines.tokens(long, width), rank)
                held = np.bincount(line, minlength=len(long))
                first = np.cumsum(held) - held
                size, posted = np.zeros((2, len(lines.name)), dtype=np.int64)
                size[long], posted[long] = held, held - -(-held * percent // 100) + 1
                prefix = tokens[np.arange(len(line)) - first[line] < posted[long][line]]
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(posted))), pa.int32()), pa.array(prefix.view(np.int64)))
                own = pa.array(a + lines.text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), pa.array(lines.number), pa.array(lines.name.view(np.int64)),
                     pa.array(size), lists], ["id", "key", "line", "class", "size", "prefix"])

    lines = stored(rows.mapInArrow(post, "id long, key long, line long, class long, size long, prefix array<long>"))
    lists = _lists(lines.select("class", "size", F.posexplode("prefix").alias("place", "token")), percent)
    marks = _marks(lists)

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                lines = Lines(data, offsets)
                names, first = np.unique(lines.name, return_index=True)
                some = first[marks[_mark_word(names)] >> (names & np.uint64(63)) & np.uint64(1) == 1]
                some = some[lines.words[some] >= width]
                tokens, line = _sets(*lines.tokens(some, width), rank)
                cuts = np.searchsorted(line, np.arange(len(some) + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lines.name[some].view(np.int64)),
                     pa.array([tokens[lo:hi].tobytes() for lo, hi in zip(cuts, cuts[1:])], pa.binary())], ["id", "elements"])

    # A class is met in many texts; any of its copies will do.
    sets = rows.select("text").mapInArrow(elements, "id long, elements binary").groupBy("id").agg(F.any_value("elements").alias("elements"))
    links = links_in_groups(sets.join(lists.withColumnRenamed("class", "id"), "id"), lists, "list", spanning_forest, percent)
    alike = settled(connected_components(links, "a", "b"))
    # Most lines occur once and match nothing; they leave here.
    where = F.struct("id", "key", "line")
    several = lines.groupBy("class").agg(F.min(where).alias("at"), F.count("*").alias("n")).join(
        alike, F.col("class") == F.col("node"), "left").where("n > 1 or component is not null")
    several = stored(several.select("class", "at", F.coalesce("component", "class").alias("group")))
    first = several.groupBy("group").agg(F.min("at").alias("first"))
    late = lines.select("id", "key", "line", "class").join(several.join(first, "group").select("class", "first"), "class")
    return late.where(where != F.col("first")).groupBy("key").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def _lists(posted: DataFrame, percent: int) -> DataFrame:
    """(list, class) of classes that share a posted token and may match by their sizes and the token's places.

    Rows are sorted by token and class over all tasks, so a token that very many classes post is spread over
    tasks too. A list is named by its classes if it lies within a task, and by its token if it may go on in
    the next one; there the filters leave all classes in.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        # A task's share of the rows, a few numbers each.
        names, sizes, places, tokens = (x.to_numpy() for x in pa.Table.from_batches(held).columns)
        fresh = np.concatenate(([True], (names[1:] != names[:-1]) | (tokens[1:] != tokens[:-1])))
        names, sizes, places, tokens = names[fresh], sizes[fresh], places[fresh], tokens[fresh]
        starts = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
        ends = np.append(starts[1:], len(tokens))
        rest, held_by, whole = sizes - places, ends - starts, np.ones(len(starts), dtype=bool)
        whole[[0, -1]] = False
        fit = np.zeros(len(tokens), dtype=bool)
        pair = starts[whole & (held_by == 2)]
        good = pair[(100 + percent) * np.minimum(rest[pair], rest[pair + 1]) >= percent * (sizes[pair] + sizes[pair + 1])]
        fit[good] = fit[good + 1] = True
        for i in np.flatnonzero(whole & (held_by > 2)):
            part = slice(starts[i], ends[i])
            fit[part] = _may_match(sizes[part], rest[part], percent)
        sums = np.add.reduceat(np.where(fit, mix(names.view(np.uint64)), np.uint64(0)), starts).view(np.int64)
        for i in {0, len(starts) - 1}:
            fit[starts[i]:ends[i]], sums[i] = True, tokens[starts[i]]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(sums, held_by)[fit]), pa.array(names[fit])], ["list", "class"])

    ordered = posted.select("class", "size", "place", "token").repartitionByRange("token", "class").sortWithinPartitions("token", "class")
    found = stored(ordered.mapInArrow(gather, "list long, class long").distinct())
    alone = found.groupBy("list").agg(F.count("*").alias("n")).where("n = 1").select("list")
    return stored(found.join(alone, "list", "left_anti"))


def _may_match(sizes: np.ndarray, rest: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a list can match another one of it, if the list's token is the first they share.

    Then both share at most `rest` tokens, from that one on. A match needs percent / (100 + percent) of both
    sizes in common, so a set has a largest partner it can match, and must not be too large for it.
    """
    order = np.argsort(sizes, kind="stable")
    size = sizes[order]
    reach = (100 + percent) * rest[order] // percent - size
    # The largest and the second largest reach among the sets up to each place.
    top = np.maximum.accumulate(reach)
    second = np.maximum.accumulate(np.minimum(reach, np.concatenate(([-1], top[:-1]))))
    last = np.searchsorted(size, reach, side="right") - 1
    own = (last >= np.arange(len(reach))) & (reach == top[last])
    out = np.zeros(len(sizes), dtype=bool)
    out[order] = (last >= 0) & (np.where(own, second[last], top[last]) >= size)
    return out


def _mark_word(names: np.ndarray) -> np.ndarray:
    return (names >> np.uint64(44)).astype(np.int64)


def _marks(lists: DataFrame) -> np.ndarray:
    """A bit map of 8 MB in which the classes of `lists` are marked; a few others are too, and drop out in a join."""
    word, bit = F.shiftrightunsigned("class", 44).alias("word"), F.expr("shiftleft(1L, cast(class & 63 as int))")
    found = lists.groupBy(word).agg(F.bit_or(bit).alias("bits")).toPandas()
    marks = np.zeros(MARK_WORDS, dtype=np.uint64)
    marks[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return marks


def line_key(id_col: str, text_col: str) -> Column:
    """Names a row by its id and text, whichever way the table is read."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def without_lines(docs: DataFrame, lines: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the lines that `repeated_lines` lists; a text that has only white space left goes.

    Texts that keep all their lines, null ones included, stay as they are.
    """
    schema, names, place = docs.schema, docs.columns, docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept = [], []
            for i, (text, gone) in enumerate(zip(batch.column(place), batch.column(len(names)))):
                left = expanded(text) if text.is_valid else None
                if gone.is_valid:
                    numbers = set(gone.as_py())
                    left = b"\n".join(x for k, x in enumerate(left.split(b"\n")) if k not in numbers)
                    if not left.strip():
                        continue
                kept.append(i)
                texts.append(left)
            columns = batch.take(pa.array(kept, pa.int64())).columns[:len(names)]
            columns[place] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    packed = with_squeezed_text(docs.withColumn("_key", line_key(id_col, text_col)), text_col)
    found = lines.select(F.col("key").alias("_key"), F.col("lines").alias("_lines"))
    return packed.join(found, "_key", "left").select(*names, "_lines").mapInArrow(cut, schema)
