"""Every step of the corpus pipeline on odd tables, with texts invented for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from llm import stages
from llm.mixing import rake

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score double, evidence string, topic string, words int, "
          "copies string, probability string, sampled string, lines int, component_id int")  # the last ones named like made columns


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with labels of made-up documents: every fourth holds a rude word."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)] + [(None, 1), (3, None)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def rows() -> list[tuple]:
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) + " zzzrude" * (3 * (i % 4 == 0)) for i in range(60)]
    texts += [None, "", " \n", texts[1], texts[1]]
    made = [(i, t, ["aa", "bb", None][i % 3], ["x", "x", "y"][i % 3], None if t is None else len(t)) for i, t in enumerate(texts)]
    made += [made[2], (None, texts[5], "aa", "x", 1), (None, texts[6] + " more", None, None, 1), (None, None, None, None, None)]
    return [(*r, 0.5, "own", "own", 7, "own", "own", "own", 1, 2) for r in made]


STEPS = [stages.drop_toxic, stages.drop_repeated_lines, stages.drop_near_copies, stages.mix_sources, stages.pack]


@pytest.mark.parametrize("step", STEPS, ids=lambda f: f.__name__)
def test_step_handles_odd_and_empty_tables(spark, folder, step):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    found = step(spark, docs, folder)
    if step is not stages.pack:
        assert found.columns == docs.columns
        kept = found.collect()
        assert kept and all(r.topic == r.copies == r.evidence == "own" and r.score == 0.5 for r in kept)
    empty = step(spark, spark.createDataFrame([], SCHEMA), folder)
    assert empty.count() == 0


def test_each_step_acts_on_its_decisions(spark, folder):
    docs = spark.createDataFrame(rows(), SCHEMA)
    clean = {r.doc_id for r in stages.drop_toxic(spark, docs, folder).collect()}
    assert clean >= {i for i in range(60) if i % 4} and not clean & {i for i in range(60) if i % 4 == 0}
    single = stages.drop_near_copies(spark, docs, folder)
    texts = [r.text for r in single.collect()]
    assert len([t for t in texts if t and t.strip()]) == 60  # the copies with other ids, and the repeated row, are gone
    assert texts.count(None) == 2 and texts.count("") == 1


def test_raking_ends_when_targets_cannot_be_met(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("b", "y", 90)], "left string, right string, tokens long")
    def target(name, share):
        return spark.createDataFrame(list(share.items()), f"{name} string, target double")
    fitted = rake(cells, {"left": target("left", {"a": 0.5, "b": 0.5}), "right": target("right", {"x": 0.9, "y": 0.1})})
    assert fitted.agg(F.round(F.sum("weight"), 6)).first()[0] == 100
