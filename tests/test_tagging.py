"""Product-tag suggestions beat the most-frequent-tag baseline on held-out posts."""

from reachlens.plans import organic, tagging
from reachlens.sources.tables import Tables
from tests.conftest import data_dir


def test_holdout_accuracy_at_least_majority(spark):
    labels = tagging.labelled_posts(Tables(spark, data_dir("sf0.1")).post_snapshot)
    acc, base = tagging.holdout_accuracy(labels, seed=7)
    assert acc >= base


def test_one_suggestion_per_untagged_permalink(spark):
    t = Tables(spark, data_dir())
    facts = organic._facts(t)
    out = tagging.suggest_tags(tagging.labelled_posts(t.post_snapshot), tagging.untagged_posts(facts))
    got = out.collect()
    wanted = {r.permalink for r in facts.where("product = '' AND permalink <> ''").select("permalink").distinct().collect()}
    labels = {r.product for r in tagging.labelled_posts(t.post_snapshot).collect()}
    assert {r.permalink for r in got} == wanted and len(got) == len(wanted)
    assert all(r.product in labels and 0.0 <= r.score <= 1.0 for r in got)


def test_captions_that_name_their_product_beat_the_most_frequent_tag(spark):
    # Made-up captions: each names its product among words that all posts share.
    tags = ["oak desk", "wool rug", "brass lamp", "wool rug"]
    posts = [(f"p{i}", tags[i % 4], f"new in my room today {tags[i % 4]} love it {i}", "c", "Reel") for i in range(80)]
    labels = spark.createDataFrame(posts, "permalink string, product string, description string, creator string, content_type string")
    acc, base = tagging.holdout_accuracy(labels)
    assert acc == 1.0 > base


def test_scores_equal_naive_bayes_by_hand(spark):
    schema = "permalink string, product string, description string, creator string, content_type string"
    labels = spark.createDataFrame([("a", "rug", "soft soft", "x", "Reel"), ("b", "lamp", "bright", "x", "Reel"),
                                    ("c", "lamp", None, "y", "Reel")], schema)
    posts = spark.createDataFrame([("n1", None, "soft unseen", "x", "Reel"), ("n2", None, "other", "z", "Image")], schema)
    got = {r.permalink: (r.product, round(r.score, 9)) for r in tagging.suggest_tags(labels, posts.drop("product")).collect()}
    # Five known tokens; rug holds 4 and lamp 5. n1 has soft, creator:x and type:Reel.
    rug, lamp = 1 * 3 * 2 * 2 / 9 ** 3, 2 * 1 * 2 * 3 / 10 ** 3
    assert got == {"n1": ("rug", round(rug / (rug + lamp), 9)), "n2": ("lamp", round(2 / 3, 9))}
    assert tagging.suggest_tags(labels.limit(0), posts.drop("product")).count() == 0
