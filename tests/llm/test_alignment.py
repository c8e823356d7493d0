"""Token alignment against a byte-by-byte version, on small texts invented for the tests."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from llm.alignment import align_tokenizers, with_link_counts

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, row string, links string, pair long"  # columns named like internal ones
TEXTS = [None, "", " ", "  two  spaces ", "Plain words, twice. Plain words!", "Plain words, twice. Plain words!", "naïve café 東京 🙂🙂 x",
         "\n\nlines\r\n\tand tabs\n", "a▁b", "<|endoftext|> </s> <0x41> <unk>", "unbrokenunbrokenunbroken" * 40, " " * 1700 + "far", "\x00\x7f z",
         "antidisestablishmentarianism " * 30]


def byte_tokens() -> tuple[list[list[bytes]], list[list[int]], list[list[bytes]], list[list[int]]]:
    """Both sides' token bytes and ids of each text, straight from the tokenizers."""
    first = Tokenizer.from_file(PATHS[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    marks = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    alphabet = {chr(b): b for b in marks} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in marks)}
    a_ids = [first.encode(" " + (t or ""), add_special_tokens=False).ids for t in TEXTS]
    b_ids = [second.encode(t or "") for t in TEXTS]
    a = [[bytes(alphabet[c] for c in first.id_to_token(i)) for i in ids] for ids in a_ids]
    b = [[bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in ids] for ids in b_ids]
    return a, a_ids, b, b_ids


def brute_force() -> list[tuple]:
    found, held = [], []
    for text, a, a_ids, b, b_ids in zip(TEXTS, *byte_tokens()):
        raw = b" " + (text or "").encode()
        links, groups = Counter(), ""
        if text and b"".join(a) == raw == b"".join(b):
            owner = [[k for k, t in enumerate(side) for _ in t] for side in (a, b)]
            pairs = set(zip(*owner))
            links = Counter((a_ids[i], b_ids[j]) for i, j in pairs)
            ends = [{sum(map(len, side[:k + 1])) for k in range(len(side))} for side in (a, b)]
            cuts = sorted(ends[0] & ends[1])
            parts = []
            for lo, hi in zip([0, *cuts], cuts):
                parts.append("|".join(",".join(str(ids[k]) for k in dict.fromkeys(own[lo:hi])) for ids, own in zip((a_ids, b_ids), owner)))
            groups = ";".join(parts)
        found.append((len(a) * bool(links), len(b) * bool(links), groups.count(";") + bool(groups), sum(links.values()), groups))
        held.append(links)
    count = Counter(pair for links in held for pair in links)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    return [(*row, sum(n * count[p] for p, n in links.items()), sum(n for p, n in links.items() if count[p] == most[p[0]]))
            for row, links in zip(found, held)]


def test_alignment_equals_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "x", None, 1) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.count_sum, r.n_best)
           for r in with_link_counts(align_tokenizers(docs, *PATHS)).collect()}
    want = dict(enumerate(brute_force()))
    assert got == want
    assert got[8][0] == 0 and got[11][0] > 0  # one tokenizer reads the mark as a space, so it does not spell this text


def test_alignment_of_empty_tables_and_repeated_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert with_link_counts(align_tokenizers(empty, *PATHS)).count() == 0
    twice = spark.createDataFrame([(1, "one text", None, None, 0), (1, "one text", None, None, 0), (None, "one", None, None, 0)], SCHEMA)
    rows = with_link_counts(align_tokenizers(twice, *PATHS)).orderBy("doc_id", "row").collect()
    assert [r.doc_id for r in rows] == [None, 1, 1]
    assert rows[1].count_sum == rows[2].count_sum == 3 + 2  # " one" is in three documents, " text" in two


def test_rare_pairs_are_joined_like_frequent_ones(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(TEXTS)], SCHEMA)
    whole = {tuple(r) for r in with_link_counts(align_tokenizers(docs, *PATHS)).drop("row").collect()}
    monkeypatch.setattr("llm.alignment.FREQUENT_PAIRS", 60)
    assert {tuple(r) for r in with_link_counts(align_tokenizers(docs, *PATHS)).drop("row").collect()} == whole
