"""Packing of documents into training sequences of several lengths, without padding."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from llm.textarrays import give_back_memory, text_bytes
from llm.tokens import word_tokenizer

TOKENS_AT_ONCE = 1 << 21
Piece = tuple[int, int, int]  # length, row of the document, tokens of the document before the piece


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 4096, shortest: int = 512,
                   end_id: int = 2, step_tokens: int = 1 << 16, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of `window` tokens and of its halves down to `shortest`.

    Each document is its token ids and `end_id`; a null text is empty. Whole windows are cut from long
    documents. What is left goes to the tier of the smallest sequence that holds it. Tiers are packed
    from the longest down: a document opens a sequence, the largest fitting documents of shorter tiers
    fill its gap, and the last one is cut to fit. So every sequence is exactly full; only the last
    tokens of a task go to sequences of smaller powers of two.

    Returns a row per piece: the id, start (the document's tokens before it), length, ids (32-bit
    little-endian), doc_tokens, sequence_id, offset in the sequence, sequence_tokens, and step_group:
    sequences of one length that together hold `step_tokens` tokens, so that steps cost alike. Tasks
    pack on their own and hold a bounded number of tokens. Null and repeated ids are documents too.
    """
    rows = docs.select(id_col, text_col)
    tiers = [window >> i for i in range((window // shortest).bit_length())]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        task = TaskContext.get().partitionId() << 32
        packer = Packer(tiers, end_id, step_tokens, id_col)
        for batch in batches:
            for part in _parts(batch):
                ids, counts = tokenizer.encode(*text_bytes(part.column(1)))
                packer.add(part.column(0), ids, counts)
                if packer.held > TOKENS_AT_ONCE:
                    yield packer.take(task, last=False)
            give_back_memory()
        yield packer.take(task, last=True)

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(packed, f"`{id_col}` {kind}, start long, length long, ids binary, doc_tokens long, "
                                   "sequence_id long, offset long, sequence_tokens long, step_group long")


def _parts(batch: pa.RecordBatch, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of about `size` bytes of text."""
    ends = text_bytes(batch.column(1))[1]
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + size, size)).clip(0, batch.num_rows))
    for a, b in zip(cuts, [*cuts[1:], batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


class Packer:
    """Documents that wait for a sequence, by tier, and the sequences filled so far."""

    def __init__(self, tiers: list[int], end_id: int, step_tokens: int, id_col: str) -> None:
        self.tiers, self.end, self.step_tokens, self.id_col = tiers, end_id, step_tokens, id_col
        self.held = 0
        self._made = {2**i: 0 for i in range(tiers[0].bit_length())}
        self._names: list[pa.Array] = []
        self._docs: list[np.ndarray] = []
        self._waiting: list[Piece] = []
        self._type: pa.DataType = pa.int64()

    def add(self, names: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        self._type = names.type
        ends = np.cumsum(counts)
        whole = np.insert(ids, ends, self.end).astype("<u4")
        stops = ends + np.arange(1, len(ends) + 1)
        base = len(self._docs)
        self._docs += np.split(whole, stops[:-1])
        self._names.append(names.take(pa.array(np.arange(len(names)))))  # a slice would hold its whole batch, texts included
        self._waiting += [(len(x), base + i, 0) for i, x in enumerate(self._docs[base:])]
        self.held += len(whole)

    def _fill(self, last: bool) -> list[tuple[int, list[Piece]]]:
        """Full sequences; without `last`, pieces that fill none stay in waiting."""
        longest, full = self.tiers[0], []
        pools: dict[int, list[Piece]] = {t: [] for t in self.tiers}

        def put(piece: Piece) -> None:
            insort(pools[next(t for t in reversed(self.tiers) if piece[0] <= t)], piece)

        for length, doc, start in self._waiting:
            while length >= longest:
                full.append((longest, [(longest, doc, start)]))
                length, start = length - longest, start + longest
            if length:
                pools[next(t for t in reversed(self.tiers) if length <= t)].append((length, doc, start))
        for pool in pools.values():
            pool.sort()
        self._waiting = []
        for k, tier in enumerate(self.tiers):
            while pools[tier]:
                pieces = [pools[tier].pop()]
                gap = tier - pieces[0][0]
                for other in [*self.tiers[k + 1:], tier]:
                    pool = pools[other]
                    while gap and (i := bisect_right(pool, (gap, 1 << 62, 0))):
                        pieces.append(pool.pop(i - 1))
                        gap -= pieces[-1][0]
                if gap and (pool := next((pools[t] for t in [*self.tiers[k + 1:], tier] if pools[t]), None)):
                    length, doc, start = pool.pop()
                    pieces.append((gap, doc, start))
                    put((length - gap, doc, start + gap))
                    gap = 0
                if not gap:
                    full.append((tier, pieces))
                elif last:
                    full += _powers_of_two(pieces)
                else:
                    self._waiting += pieces
        return full

    def take(self, task: int, last: bool) -> pa.RecordBatch:
        """Rows of the sequences that are full now."""
        rows: list[tuple] = []
        for size, pieces in self._fill(last):
            number = sum(self._made.values())
            group = self._made[size] // max(1, self.step_tokens // size)
            self._made[size] += 1
            offset = 0
            for length, doc, start in pieces:
                ids = self._docs[doc]
                rows.append((doc, start, length, ids[start:start + length].tobytes(), len(ids), task + number, offset,
                             size, task + (size.bit_length() << 26) + group))
                offset += length
        names = pa.concat_arrays(self._names) if self._names else pa.array([], self._type)
        columns = [list(x) for x in zip(*rows)] or [[] for _ in range(9)]
        kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
        out = [names.take(pa.array(columns[0], pa.int64())), *(pa.array(x, t) for x, t in zip(columns[1:], kinds))]
        kept = sorted({doc for _, doc, _ in self._waiting})
        place = {doc: i for i, doc in enumerate(kept)}
        self._waiting = [(n, place[doc], start) for n, doc, start in self._waiting]
        self._names = [names.take(pa.array(kept, pa.int64()))]
        self._docs = [self._docs[doc] for doc in kept]
        self.held = sum(n for n, _, _ in self._waiting)
        return pa.RecordBatch.from_arrays(out, names=[self.id_col, "start", "length", "ids", "doc_tokens", "sequence_id",
                                                      "offset", "sequence_tokens", "step_group"])


def _powers_of_two(pieces: list[Piece]) -> list[tuple[int, list[Piece]]]:
    """The pieces cut into sequences whose sizes are the binary digits of their total, largest first."""
    left, total, out = list(pieces), sum(p[0] for p in pieces), []
    while total:
        size = 1 << (total.bit_length() - 1)
        total, gap, taken = total - size, size, []
        while gap:
            length, doc, start = left.pop(0)
            taken.append((min(gap, length), doc, start))
            if length > gap:
                left.insert(0, (length - gap, doc, start + gap))
            gap -= taken[-1][0]
        out.append((size, taken))
    return out
