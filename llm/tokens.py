"""Token ids of whole texts, with each distinct word given to the tokenizer once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from llm.textarrays import ASCII_LOWER, SPACE, span_hashes

SEPARATOR = "<|endoftext|>"
WORDS_AT_ONCE = 256
RUNS_AT_ONCE = 32
_GLUE = {ord("'"), ord("|")}
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_PUNCT = np.array([32 < b < 127 and not chr(b).isalnum() and b not in _GLUE for b in range(256)])


def unit_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that a word-level tokenizer treats one by one.

    Texts are cut at white space and between an ASCII letter or digit and ASCII punctuation. Around
    apostrophes (contractions), bars (special tokens) and beyond ASCII (marks that join) nothing is cut.
    """
    solid = np.concatenate(([False], ~SPACE[data], [False]))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    alnum, punct = _ALNUM[data], _PUNCT[data]
    edge[1:-1] |= (alnum[:-1] & punct[1:]) | (punct[:-1] & alnum[1:])
    return np.flatnonzero(solid[1:] & (~solid[:-1] | edge)), np.flatnonzero(solid[:-1] & (~solid[1:] | edge))


class WordTokenizer:
    """Ids of texts for a tokenizer file that lower-cases and drops white space.

    Equal to encoding each text as a whole without added special tokens. Ids of up to `most_words`
    distinct words are remembered between calls; then memory starts anew, which changes no result.
    """

    def __init__(self, path: str, most_words: int = 1 << 19) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._separator = self._tokenizer.token_to_id(SEPARATOR)
        self._most = most_words
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, dtype=np.uint64)
        self._at = np.zeros(0, dtype=np.int64)
        self._size = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after the other, and the number of ids of each text."""
        starts, ends = unit_spans(data, offsets)
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets) - 1, dtype=np.int64)
        hashes = span_hashes(data, starts, ends, ASCII_LOWER)
        bars = np.flatnonzero(data == ord("|"))
        barred = np.flatnonzero(np.searchsorted(bars, ends) > np.searchsorted(bars, starts))  # special tokens are case-sensitive
        hashes[barred] = span_hashes(data, starts[barred], ends[barred]) ^ np.uint64(1)
        words, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self._known, words)
        new = np.ones(len(words), dtype=bool)
        inside = place < len(self._known)
        new[inside] = self._known[place[inside]] != words[inside]
        if new.any():
            if len(self._known) + new.sum() > self._most:
                self._forget()
                new[:] = True
            self._learn(words[new], data, starts[first[new]], ends[first[new]])
            place = np.searchsorted(self._known, words)
        at, size = self._at[place][which], self._size[place][which]
        last = np.cumsum(size)
        ids = self._ids[np.repeat(at - (last - size), size) + np.arange(last[-1])]
        done = np.concatenate(([0], last))
        return ids, np.diff(done[np.searchsorted(starts, offsets)])

    def _learn(self, words: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        alone = [i for i, x in enumerate(texts) if "|" in x]
        special = dict(zip(alone, self._tokenizer.encode_batch([texts[i] for i in alone], add_special_tokens=False)))
        for i in alone:
            texts[i] = ""
        runs = [SEPARATOR.join(texts[i:i + WORDS_AT_ONCE]) + SEPARATOR for i in range(0, len(texts), WORDS_AT_ONCE)]
        ids = np.concatenate([np.array(x.ids, dtype=np.uint32) for i in range(0, len(runs), RUNS_AT_ONCE)
                              for x in self._tokenizer.encode_batch_fast(runs[i:i + RUNS_AT_ONCE], add_special_tokens=False)])
        stops = np.flatnonzero(ids == self._separator)
        at = np.concatenate(([0], stops[:-1] + 1))
        size = stops - at
        extra = [np.array(special[i].ids, dtype=np.uint32) for i in alone]
        size[alone] = [len(x) for x in extra]
        at[alone] = len(ids) + np.cumsum(size[alone]) - size[alone]
        base = len(self._ids)
        self._ids = np.concatenate([self._ids, ids, *extra])
        place = np.searchsorted(self._known, words)
        self._known = np.insert(self._known, place, words)
        self._at = np.insert(self._at, place, at + base)
        self._size = np.insert(self._size, place, size)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, which keeps its words from task to task."""
    return WordTokenizer(path)
