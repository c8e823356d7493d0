"""Suggest product tags for untagged creator posts.

Hand-entered tags of the previous snapshot are the labels. A post is a bag of
tokens: caption words and hashtags, its creator and its content type. A
multinomial Naive Bayes model is kept as exact (tag, token) counts in a
DataFrame, so neither the vocabulary nor the number of tags has a limit, and
both learning and scoring are joins and aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.plans.organic import _facts
from reachlens.sources.tables import Tables


@dataclass
class TagModel:
    words: DataFrame  # product, token, n: how often the tag's posts hold the token
    tags: DataFrame   # product, posts, total: posts of the tag and tokens in them


def post_tokens(description, creator, content_type):
    """Lower-cased caption words and hashtags plus creator and content-type tokens."""
    words = F.filter(F.split(F.lower(F.coalesce(description, F.lit(""))), r"[^\p{L}\p{N}#@_]+"),
                     lambda w: F.length(w) > 1)
    extra = F.array(F.concat(F.lit("creator:"), F.coalesce(creator, F.lit(""))),
                    F.concat(F.lit("type:"), F.coalesce(content_type, F.lit(""))))
    return F.concat(words, extra)


def labelled_posts(snapshot: DataFrame) -> DataFrame:
    """Permalinks with a non-empty carried tag, with the text of the record the tag came from."""
    keyed = snapshot.where(F.col("permalink").isNotNull() & (F.col("permalink") != ""))
    rec = keyed.groupBy("permalink").agg(F.max_by(
        F.struct(F.coalesce(F.col("product"), F.lit("")).alias("product"), "description", "creator",
                 "content_type"), F.col("id")).alias("r"))
    return rec.select("permalink", "r.*").where(F.col("product") != "")


def untagged_posts(facts: DataFrame) -> DataFrame:
    """One row per non-empty permalink of the new snapshot whose product is ''."""
    t = facts.where((F.col("product") == "") & (F.col("permalink") != ""))
    return t.groupBy("permalink").agg(F.max_by(F.struct("description", "creator", "content_type"),
                                               F.col("id")).alias("r")).select("permalink", "r.*")


def _token_rows(posts: DataFrame, *columns: str) -> DataFrame:
    tokens = post_tokens(F.col("description"), F.col("creator"), F.col("content_type"))
    return posts.select(*columns, F.explode(tokens).alias("token"))


def fit_tagger(labels: DataFrame) -> TagModel:
    """Token counts per tag, and each tag's posts and tokens."""
    words = _token_rows(labels, "product").groupBy("product", "token").agg(F.count(F.lit(1)).alias("n"))
    totals = words.groupBy("product").agg(F.sum("n").alias("total"))
    return TagModel(words, labels.groupBy("product").agg(F.count(F.lit(1)).alias("posts")).join(totals, "product"))


def apply_tagger(model: TagModel, posts: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Likeliest tag of each post and its probability among the post's candidates.

    Candidates are the tags with a token of the post; tokens that no tagged post
    holds say nothing. A post without candidates gets the most frequent tag, with
    its share of the tagged posts. Ties go to the more frequent tag.
    """
    vocabulary = model.words.select(F.count_distinct("token")).scalar()
    known = model.words.select("token").distinct()
    held = _token_rows(posts, "permalink").groupBy("permalink", "token").agg(F.count(F.lit(1)).alias("k")).join(known, "token")
    sizes = held.groupBy("permalink").agg(F.sum("k").alias("size"))
    matched = held.join(model.words, "token").groupBy("permalink", "product").agg(
        F.sum(F.col("k") * F.log((F.col("n") + smoothing) / smoothing)).alias("_gain"))
    scored = matched.join(sizes, "permalink").join(model.tags, "product").withColumn(
        "_s", F.log("posts") + F.col("_gain")
        - F.col("size") * F.log((F.col("total") + smoothing * vocabulary) / smoothing))
    best = scored.groupBy("permalink").agg(
        F.max(F.struct("_s", "posts", "product")).alias("_best"), F.collect_list("_s").alias("_all"))
    weight = F.aggregate("_all", F.lit(0.0), lambda total, s: total + F.exp(s - F.col("_best._s")))
    found = best.select("permalink", F.col("_best.product").alias("product"), (1 / weight).alias("score"))
    common = model.tags.select(F.max(F.struct("posts", "product"))).scalar()
    labelled = model.tags.select(F.sum("posts")).scalar()
    return posts.select("permalink").join(found, "permalink", "left").select(
        "permalink", F.coalesce("product", common["product"]).alias("product"),
        F.coalesce("score", common["posts"] / labelled).alias("score")).where(F.col("product").isNotNull())


def suggest_tags(labels: DataFrame, targets: DataFrame) -> DataFrame:
    """Suggested tag and confidence in [0, 1] for each target post; no rows without labels."""
    return apply_tagger(fit_tagger(labels), targets)


def holdout_accuracy(labels: DataFrame, seed: int = 7, folds: int = 5) -> tuple[float, float]:
    """Top-1 accuracy on a held-out fold of labelled permalinks (chosen by a hash of
    the permalink and ``seed``) against always predicting the most frequent tag."""
    fold = F.pmod(F.xxhash64(F.col("permalink"), F.lit(seed)), F.lit(folds))
    train, test = labels.where(fold != 0), labels.where(fold == 0)
    pred = apply_tagger(fit_tagger(train), test.drop("product"))
    joined = pred.join(test.select("permalink", F.col("product").alias("truth")), "permalink")
    majority = train.groupBy("product").count().orderBy(F.desc("count"), "product").first()["product"]
    row = joined.agg(F.avg((F.col("product") == F.col("truth")).cast("double")).alias("acc"),
                     F.avg((F.lit(majority) == F.col("truth")).cast("double")).alias("base")).first()
    return float(row["acc"] or 0.0), float(row["base"] or 0.0)


def suggest_product_tags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return suggest_tags(labelled_posts(t.post_snapshot), untagged_posts(_facts(t)))
