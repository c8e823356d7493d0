"""Alignment of two tokenizers on the same documents, and how common each pair of linked tokens is."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm.frames import stored
from llm.textarrays import text_blocks

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 1 << 20
MOST_WINDOWS = 1 << 18
FREQUENT_PAIRS = 1 << 17
SECOND = 1 << 31  # marks ids of the second tokenizer in a window's key
BLANKS = 500
SPACE = 0x20


class Spellings:
    """The bytes of every token of a vocabulary, in one array."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.size = np.array([len(p) for p in pieces], dtype=np.int64)
        self._at = np.cumsum(self.size) - self.size
        self._bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.marked = np.array([p[:1] == b" " for p in pieces])

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The tokens' bytes, one after the other."""
        size = self.size[ids]
        ends = np.cumsum(size)
        return self._bytes[np.repeat(self._at[ids] - (ends - size), size) + np.arange(ends[-1] if len(ids) else 0)]


def byte_alphabet() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies: printable Latin-1 for itself, the rest from U+0100 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """A byte-level BPE tokenizer file whose ids follow its merges; special tokens in texts are plain text."""

    def __init__(self, path: str) -> None:
        self._whole = Tokenizer.from_file(path)
        self._whole.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            special = {t["id"] for t in json.load(file)["added_tokens"]}
        alphabet, pieces = byte_alphabet(), [b""] * self._whole.get_vocab_size()
        for token, i in self._whole.get_vocab().items():
            pieces[i] = token.encode() if i in special else bytes(alphabet[c] for c in token)
        self.spellings = Spellings(pieces)
        ranks = {p: i for i, p in enumerate(pieces) if i not in special}
        self._fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encode(" " + t) for t in texts]

    def _encode(self, text: str) -> np.ndarray:
        # The faster encoder's pattern runs out of stack on very long runs of white space.
        if any(text[i:i + BLANKS].isspace() for i in range(0, len(text) - BLANKS, BLANKS)):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return self._fast.encode_to_numpy(text, disallowed_special=())


class PieceTokenizer:
    """A sentence-piece model file with byte fallback; it puts a space before each text itself."""

    def __init__(self, path: str) -> None:
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.spellings = Spellings([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                                    for i, p in ((i, model.id_to_piece(i)) for i in range(len(model)))])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x, dtype=np.uint32) for x in self._model.encode(texts, num_threads=1)]


class Windows(dict):
    """Numbers of windows by their key, the ids of both tokenizers; each distinct window is aligned once.

    A link is stored as first id * size of the second vocabulary + second id.
    """

    def __init__(self, a: Spellings, b: Spellings) -> None:
        self._sides = a.size, b.size
        self._decimals = Spellings([b"%d," % i for i in range(max(len(a.size), len(b.size)))])
        self._new: list[bytes] = []
        self.groups: list[str] = []
        self.n_groups, self.links, self.link_at = array("q"), array("q"), array("q", [0])

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        self._new.append(key)
        return number

    def numbers(self, keys: list[bytes]) -> np.ndarray:
        """The number of each key's window; those not met before are aligned together."""
        found = np.fromiter(map(self.__getitem__, keys), dtype=np.int64, count=len(keys))
        if self._new:
            self._align(self._new)
            self._new = []
        return found

    def _align(self, keys: list[bytes]) -> None:
        ids = np.frombuffer(b"".join(keys), dtype=np.uint32)
        window = np.repeat(np.arange(len(keys)), [len(k) // 4 for k in keys])
        second = ids >= SECOND
        a, b = ids[~second].astype(np.int64), ids[second].astype(np.int64) - SECOND
        # Both sides of a window hold the same bytes, so ends of either side can be compared across all windows.
        a_end, b_end = (np.cumsum(size[side]) for size, side in zip(self._sides, (a, b)))
        sides = np.zeros(a_end[-1] + 1, dtype=np.int8)
        sides[a_end] = 1
        sides[b_end] += 2
        end = np.flatnonzero(sides)
        a_at = np.searchsorted(a_end, end)
        owner = window[~second][a_at]
        shared = end[sides[end] == 3]
        self.links.frombytes((a[a_at] * len(self._sides[1]) + b[np.searchsorted(b_end, end)]).tobytes())
        self.link_at.frombytes((self.link_at[-1] + np.cumsum(np.bincount(owner))).tobytes())
        self.n_groups.frombytes(np.bincount(owner[sides[end] == 3]).tobytes())
        # Each group's tokens in order: first side, then second.
        a_group, b_group = np.searchsorted(shared, a_end), np.searchsorted(shared, b_end)
        a_last, b_last = np.searchsorted(a_end, shared, side="right"), np.searchsorted(b_end, shared, side="right")
        order = np.empty(len(ids), dtype=np.int64)
        order[np.arange(len(a)) + np.concatenate(([0], b_last))[a_group]] = a
        order[np.arange(len(b)) + a_last[b_group]] = b
        text = self._decimals.spell(order)
        after = np.cumsum(self._decimals.size[order])
        text[after[a_last + np.concatenate(([0], b_last[:-1])) - 1] - 1] = ord("|")
        text[after[a_last + b_last - 1] - 1] = ord(";")
        last = after[np.flatnonzero(np.diff(window, append=len(keys)))].tolist()
        whole = text.tobytes().decode("ascii")
        self.groups += [whole[lo:hi - 1] for lo, hi in zip([0, *last], last)]


class Aligner:
    """Both tokenizers of a worker process and the windows it has met."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self._a, self._b = ByteTokenizer(byte_path), PieceTokenizer(piece_path)
        self._forget()

    def _forget(self) -> None:
        self._windows = Windows(self._a.spellings, self._b.spellings)

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Columns with a value per text: numbers of tokens, groups and links, the groups, and the linked pairs."""
        if len(self._windows) > MOST_WINDOWS:
            self._forget()
        kept, a, b, size = self._faithful(texts)
        n_a, n_b, n_groups, n_links = np.zeros((4, len(texts)), dtype=np.int64)
        groups, pairs, counts = [""] * len(texts), np.zeros((2, 0), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        if len(kept):
            n_a[kept], n_b[kept] = [len(x) for x in a], [len(x) for x in b]
            start, window = self._split(np.concatenate(a), np.concatenate(b))
            first = np.searchsorted(start, np.cumsum(size) - size)
            known = self._windows
            n_groups[kept] = np.add.reduceat(np.array(known.n_groups)[window], first)
            link_at = np.array(known.link_at)
            held = np.diff(link_at)[window]
            n_links[kept] = np.add.reduceat(held, first)
            numbers, last = window.tolist(), [*first[1:].tolist(), len(window)]
            for row, lo, hi in zip(kept.tolist(), first.tolist(), last):
                groups[row] = ";".join(map(known.groups.__getitem__, numbers[lo:hi]))
            ends = np.cumsum(held)
            link = np.array(known.links)[np.repeat(link_at[window] - (ends - held), held) + np.arange(ends[-1])]
            second = len(self._b.spellings.size)
            kinds = second * len(self._a.spellings.size)
            found, times = np.unique(np.repeat(kept, n_links[kept]) * kinds + link, return_counts=True)
            row, code = np.divmod(found, kinds)
            pairs = code // second << 32 | code % second, times
            counts = np.bincount(row, minlength=len(texts))
        linked = pa.StructArray.from_arrays([pa.array(pairs[0], pa.int64()), pa.array(pairs[1], pa.int64())], ["pair", "times"])
        at = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
        return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups), "n_links": pa.array(n_links),
                "groups": pa.array(groups, pa.string()), "links": pa.ListArray.from_arrays(at, linked)}

    def _faithful(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Places, ids and sizes of the texts that both tokenizers spell exactly."""
        full = [i for i, t in enumerate(texts) if t]
        some = [texts[i] for i in full]
        raw = [b" " + t.encode() for t in some]
        right, sides = np.ones(len(some), dtype=bool), []
        for tokenizer in (self._a, self._b):
            ids = tokenizer.encode(some)
            if ids:
                spelt = tokenizer.spellings.spell(np.concatenate(ids)).tobytes()
                ends = np.cumsum([int(tokenizer.spellings.size[x].sum()) for x in ids]).tolist()
                right &= [spelt[lo:hi] == text for lo, hi, text in zip([0, *ends], ends, raw)]
            sides.append(ids)
        good = np.flatnonzero(right)
        return np.array(full, dtype=np.int64)[good], *([ids[i] for i in good] for ids in sides), np.array([len(raw[i]) for i in good])

    def _split(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and number of each window, in order.

        A window starts where a token of either side starts with a space, so both sides end there as well.
        """
        a_at, b_at = (np.cumsum(x.spellings.size[ids]) - x.spellings.size[ids] for x, ids in ((self._a, a), (self._b, b)))
        both = np.zeros(max(a_at[-1], b_at[-1]) + 1, dtype=np.int8)
        a_marked, b_marked = self._a.spellings.marked[a], self._b.spellings.marked[b]
        both[a_at[a_marked]] += 1
        both[b_at[b_marked]] += 1
        a_first, b_first = (np.flatnonzero(marked & (both[at] == 2)) for marked, at in ((a_marked, a_at), (b_marked, b_at)))
        a_last, b_last = np.append(a_first[1:], len(a)), np.append(b_first[1:], len(b))
        keys = np.empty(len(a) + len(b), dtype=np.uint32)
        keys[np.arange(len(a)) + np.repeat(b_first, a_last - a_first)] = a
        keys[np.arange(len(b)) + np.repeat(a_last, b_last - b_first)] = b | np.uint32(SECOND)
        packed, cuts = keys.tobytes(), (4 * np.append(a_first + b_first, len(keys))).tolist()
        return a_at[a_first], self._windows.numbers([packed[lo:hi] for lo, hi in zip(cuts, cuts[1:])])


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Which tokens of two tokenizers stand for the same bytes of each document.

    The first tokenizer is a byte-level BPE file and reads a space and the text, the second a sentence-piece
    model that adds the space itself. Both read whole texts. Where a token that starts with a space begins on
    both sides, both sides end as well: there a document is split into windows. Equal windows, by their token
    ids, are aligned once in a worker process.

    Returns a row per document: the id, `row` (a number of its own), n_a and n_b tokens, n_groups, n_links,
    `groups` and `links`. Groups are cut wherever both sides end, as in `a1,a2|b1;a3|b2,b3` with ids of either
    side. A link is a pair of tokens whose bytes overlap; `links` has each distinct pair (first id << 32 |
    second id) and how often it occurs. Texts that are null or empty, or that a tokenizer does not spell
    byte for byte, have no tokens. Repeated and null ids are documents too; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, row = aligner(byte_path, piece_path), TaskContext.get().partitionId() << 33
        for batch in batches:
            for a, b, _, _ in text_blocks(batch.column(1), BLOCK_BYTES):
                found = tools.align(batch.column(1).slice(a, b - a).to_pylist())
                numbers = pa.array(np.arange(row, row + b - a))
                row += b - a
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), numbers, *found.values()], [id_col, "row", *found])

    return rows.mapInArrow(aligned, f"`{id_col}` {kind}, row long, n_a long, n_b long, n_groups long, n_links long, "
                                    "groups string, links array<struct<pair: long, times: long>>")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """`aligned` without `links`, and how its links fare in all documents: `count_sum` and `n_best`.

    A pair's count is the number of documents that hold it linked. `count_sum` adds it up over a document's
    links; `n_best` counts links whose pair is the most common one of its first id, ties included.

    The alignments are written once. Pairs that hold more than their share of all (document, pair) rows are
    few, at most `FREQUENT_PAIRS` however large the corpus is, so they are broadcast; the rest are joined by
    a shuffle in which no key is common.
    """
    aligned = stored(aligned)
    counts = stored(aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    first = F.shiftright("pair", 32).alias("first")
    most = counts.groupBy(first).agg(F.max("n").alias("most"))
    counts = stored(counts.select("pair", "n", first).join(most, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))
    share = (counts.agg(F.sum("n")).first()[0] or 0) / FREQUENT_PAIRS
    frequent = F.broadcast(counts.where(F.col("n") > share))
    links = aligned.select("row", F.inline("links"))
    known = links.join(frequent, "pair")
    rare = links.join(frequent.select("pair"), "pair", "left_anti").join(counts.where(F.col("n") <= share), "pair")
    sums = known.unionByName(rare).groupBy("row").agg(
        F.sum(F.col("times") * F.col("n")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"))
    return aligned.drop("links").join(sums, "row", "left").fillna(0, ["count_sum", "n_best"])
