"""Document operators against brute-force versions, on small texts invented for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm.fingerprints import combined, fingerprints, likeness
from llm.language import fit_language_model, identify_languages
from llm.lines import line_key, repeated_lines, without_lines
from llm.mixing import mix_to_targets, rake
from llm.near_duplicates import near_duplicates
from llm.neighbours import nearest
from llm.ordering import with_next
from llm.packing import _parts, pack_documents
from llm.repeats import repeated_spans, text_key
from llm.sharding import assign_shards
from llm.stages import mix_sources
from llm.toxicity import build_toxicity_index, score_toxicity

SCHEMA = "doc_id long, text string, score string, bands string"  # two columns named like internal ones


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=5)) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, periodic and long texts, and edited copies."""
    rng = random.Random(5)
    base = words(rng, 120)
    edited = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in (3, 50, 90)]
    passage = " ".join(words(rng, 90))
    return [None, "", "  \n ", "one two", "One  TWO", "é " * 300, "a" * 1500, " ".join(base), " ".join(base), *edited,
            "x " + passage + " tail\n" + passage[:450], " ".join(words(rng, 30)) + "\n" + passage, " ".join(words(rng, 9000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", None) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[7], (None, "a lone row", "x", None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    w = (text or "").lower().split()
    return frozenset([tuple(w)] if 0 < len(w) < 5 else [tuple(w[i:i + 5]) for i in range(len(w) - 4)])


def test_near_duplicates_equal_brute_force(docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    sets = {i: shingles(t) for i, t in enumerate(odd_texts())}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert got == {i: (len(s), group[i]) for i, s in sets.items()} | {None: (1, None)}
    assert near_duplicates(empty).count() == 0


def test_repeated_windows_equal_brute_force(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    raw = [(r.text or "").encode() for r in rows]
    seen = Counter(b[i:i + 400] for b in raw for i in range(len(b) - 399))
    want = {}
    for r, b in zip(rows, raw):
        gone = np.zeros(len(b), dtype=bool)
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                gone[i:i + 400] = True
        if gone.any():
            want[r.doc_id] = np.frombuffer(b, np.uint8)[~gone].tobytes()
    got = repeated_spans(docs).join(docs.select("doc_id", text_key("doc_id", "text").alias("text_key")), "text_key").collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == want
    assert repeated_spans(empty).count() == 0


def test_short_texts_hold_no_repeated_windows(spark):
    # Together they are longer than a window, none of them is.
    texts = spark.createDataFrame([(i, "short text " * 9) for i in range(20)], "doc_id long, text string").coalesce(1)
    assert repeated_spans(texts).count() == 0


def test_line_dedup_keeps_the_first_of_each_group(spark, empty):
    line = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    near = line + " fifteen"
    texts = [(1, f"{line}\nshort\n{near}"), (2, f"short\n{line.upper()}\nsomething else entirely stands on this line"), (3, None), (4, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = repeated_lines(docs)
    got = {r.doc_id: r.lines for r in docs.withColumn("key", line_key("doc_id", "text")).join(found, "key").collect()}
    assert got == {1: [2], 2: [0, 1]}
    left = {r.doc_id: r.text for r in without_lines(docs, found).collect()}
    assert left == {1: f"{line}\nshort", 2: "something else entirely stands on this line", 3: None, 4: ""}
    assert repeated_lines(empty).count() == 0


def test_short_lines_go_only_when_all_their_words_repeat(spark):
    texts = [(1, "All rights reserved.\n\nRead more\n}"), (2, "all  rights reserved.\n\nRead more now\nmore Read\n}\nRead more"), (3, "Read more")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = repeated_lines(docs)
    got = {r.doc_id: r.lines for r in docs.withColumn("key", line_key("doc_id", "text")).join(found, "key").collect()}
    assert got == {2: [0, 4, 5], 3: [0]}
    assert {r.doc_id: r.text for r in without_lines(docs, found).collect()} == {1: texts[0][1], 2: "\nRead more now\nmore Read"}


def test_packing_takes_small_slices_of_a_batch():
    batch = pa.record_batch({"doc_id": list(range(1000)), "text": ["some words " * 1000] * 1000})
    parts = list(_parts(batch))
    assert sum(p.num_rows for p in parts) == 1000 and max(p.nbytes for p in parts) < 2 << 20


def test_packing_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path).collect():
        got[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(odd_texts()):
        assert sum((x for _, x in sorted(got[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for pieces in sequences.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total <= 4096 and total & (total - 1) == 0
    assert pack_documents(empty, path).count() == 0


def test_shards_fit_and_hot_keys_are_spread(spark, empty):
    rows = spark.createDataFrame([(i if i % 3 else 7, "x" * (i % 50)) for i in range(3000)] + [(None, None), (1, "y" * 5000)],
                                 "doc_id long, text string")
    got = assign_shards(rows, "doc_id", F.octet_length("text"), 1000).toPandas()
    assert len(got) == 3002
    sums = got.groupby("shard").n_bytes.agg(["sum", "size"])
    assert ((sums["sum"] <= 1000) | (sums["size"] == 1)).all()
    names = sorted(sums.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert assign_shards(empty, "doc_id", F.octet_length("text"), 1000).count() == 0


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(300, 8)))]
    rows += [(300, rows[4][1]), (301, [0.0] * 8), (302, None), (303, [float("nan")] * 8), (304, [1.0, None] * 4), (None, rows[1][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest(vectors, vectors.where("vec_id % 50 = 0"), 5, query_block=3, block=40).orderBy("rank").collect():
        got[r.query_id].append(r.id)
    x = np.array([v for _, v in rows[:301]])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    for q in range(0, 301, 50):
        score = unit @ unit[q]
        score[q] = -9
        assert got[q] == np.lexsort((np.arange(301), -np.round(score, 12)))[:5].tolist()


def test_fingerprints_ignore_order_and_add_up(spark):
    a, b = "First. Second.\nThird.", " Fourth. Fifth."
    rows = spark.createDataFrame([(1, a), (2, b), (3, a + b), (4, b + a), (5, None), (6, "")], "doc_id long, text string")
    f = {r.doc_id: r.fingerprint for r in fingerprints(rows, ["doc_id"], "text").collect()}
    assert f[5] == f[6] and f[1] != f[2]
    one = spark.createDataFrame([(f[1], f[2], f[3])], "a array<long>, b array<long>, c array<long>")
    r = one.select(combined(F.col("c"), F.col("a"), -1).alias("rest"), likeness(F.col("a"), F.col("a")).alias("same"),
                   likeness(F.col("a"), F.col("b")).alias("other")).first()
    assert r.same == 1 and r.other < 0.5 and r.rest[-1] == f[3][-1] - f[1][-1]


def test_next_row_wraps_around(spark):
    rows = spark.createDataFrame([(i * i, str(i)) for i in range(50)], "doc_id long, text string").repartition(4)
    got = {r.text: r.next_value for r in with_next(rows, "doc_id", "text", 7).collect()}
    assert got == {str(i): str((i + 1) % 50) for i in range(50)}


def test_mixing_meets_targets(spark, empty):
    rows = [(i, "big" if i % 10 else "small", None if i % 7 == 0 else "en", 10) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n long")
    got = mix_to_targets(docs, F.col("n"), ["source", "lang"], power=0.5, keep=0.5).toPandas()
    assert len(got) == 6000 and abs(got.copies.mean() - 0.5) < 0.03
    assert ((got.copies > 0) == got.sampled).all() and got.probability.between(0, 1).all()
    for drawn, rare in ((got.source == "small", 1 / 10), (got.lang.isna(), 1 / 7)):
        target = rare ** 0.5 / (rare ** 0.5 + (1 - rare) ** 0.5)
        assert abs(got.copies[drawn].sum() / got.copies.sum() - target) < 0.02
    assert mix_to_targets(empty, F.length("text"), ["score"]).count() == 0


def test_mixed_documents_stand_once_for_each_copy(spark):
    rows = [(i, "small" if i % 50 == 0 else "big", "en", "the same words in every text") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    got = mix_sources(spark, docs, "")
    assert got.columns == docs.columns
    count = Counter(r.doc_id for r in got.select("doc_id").collect())
    assert {count[i] for i in range(0, 2000, 50)} == {2, 3}
    assert {n for i, n in count.items() if i % 50} == {1}


def test_raking_fits_every_dimension(spark):
    # One source fits from the start; languages and topics pull at each other.
    rows = [("s", "a", 0, 800), ("s", "a", 1, 50), ("s", "b", 0, 50), ("s", "b", 1, 100)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic long, tokens long")
    half = {c: cells.select(c).distinct().withColumn("target", F.lit(0.5)) for c in ("lang", "topic")}
    one = cells.select("source").distinct().withColumn("target", F.lit(1.0))
    got = rake(cells, {"source": one, **half}).toPandas()
    for column in half:
        assert np.allclose(got.groupby(column).weight.sum(), 500, rtol=0.002)


def test_language_of_held_out_texts(spark, empty):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, 30, "abcdefg" if i % 2 else "nopqrst")), "aa" if i % 2 else "nn") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 120"))
    odd = spark.createDataFrame([(200, None, None), (201, "", None), (202, "12 !?", None)], docs.schema)
    got = {r.doc_id: r for r in identify_languages(docs.unionByName(odd), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert [(got[i].lang_pred, got[i].score) for i in (200, 201, 202)] == [("und", 0.0)] * 3
    nothing = fit_language_model(empty.withColumn("lang", F.lit(None).cast("string")))
    assert identify_languages(docs, nothing).where("lang_pred = 'und'").count() == 200


def test_toxicity_of_held_out_texts(spark, docs, empty):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, 40) + ["zzzrude"] * (3 * (i % 4 == 0)))) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(texts, build_toxicity_index(texts, labels)).collect()}
    assert all((got[i] >= 0.7) == (i % 4 == 0) for i in range(400))
    assert score_toxicity(docs, build_toxicity_index(empty, labels)).where("score between 0 and 1").count() == docs.count()


def test_hash_of_ids_matches_zlib(spark):
    assert spark.range(5).select(F.crc32(F.col("id").cast("string").cast("binary"))).first()[0] == zlib.crc32(b"0")
