"""Jobs over a folder of corpus tables, each with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.alignment import align_tokenizers, with_link_counts
from llm.fingerprints import fingerprints, likeness, printed
from llm.language import fit_language_model, identify_languages
from llm.lines import line_key, repeated_lines
from llm.mixing import mix_to_targets, with_topics
from llm.near_duplicates import near_duplicates
from llm.neighbours import nearest
from llm.ordering import with_next
from llm.packing import pack_documents
from llm.repeats import repeated_spans, text_key
from llm.sharding import assign_shards
from llm.toxicity import build_toxicity_index, score_toxicity

SHARD_BYTES = 64 << 20
TOXIC_FROM = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(doc_id: Column) -> Column:
    """A third of the documents, kept from learning so that accuracy can be measured on them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    index = build_toxicity_index(docs, table(spark, folder, "labels").where(~_held_out(F.col("doc_id"))))
    return score_toxicity(docs, index).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = table(spark, folder, "documents")
    model = fit_language_model(docs.where(~_held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5).withColumnRenamed("id", "vec_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of at most 64 MB of text for every document."""
    size = F.octet_length(F.coalesce("text", F.lit("")))
    return assign_shards(table(spark, folder, "documents"), "doc_id", size, SHARD_BYTES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 4096 tokens."""
    packed = pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are 85 % alike; one of each group is kept."""
    found = near_duplicates(table(spark, folder, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that also occur elsewhere."""
    docs = table(spark, folder, "documents")
    cut = repeated_spans(docs, window=400).select(
        "text_key", F.sha2("kept", 256).alias("cut_sha256"), F.size("spans").cast("long").alias("spans"),
        (F.col("n_bytes") - F.octet_length("kept")).alias("removed"))
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", text_key("doc_id", "text").alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("sha256"))
    return whole.join(cut, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, and how alike they and its successor are.

    The edit replaces the second half of a text by as much of the beginning of the next document.
    """
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = (with_next(docs, "doc_id", "text", buckets).withColumn("n_chars", F.char_length("text").cast("long"))
            .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                                           F.substring("next_value", F.lit(1), half)))
            .withColumn("edited_sha256", F.sha2("edited", 256)))
    # The successor's own row has its fingerprint, but for the last row of a range.
    texts = F.array(F.struct(F.lit(0).alias("kind"), F.col("text")), F.struct(F.lit(1).alias("kind"), F.col("edited").alias("text")),
                    F.struct(F.lit(2).alias("kind"), F.when(F.col("is_last"), F.col("next_value")).alias("text")))
    row = ["bucket", "place", "doc_id", "n_chars", "edited_sha256"]
    versions = rows.select(*row, F.inline(texts)).where("text is not null")
    found = fingerprints(versions, [*row, "kind"], "text").groupBy(*row).agg(
        *(F.first(F.when(F.col("kind") == i, F.col("fingerprint")), ignorenulls=True).alias(name)
          for i, name in enumerate(("own", "edit", "after"))))
    after = F.coalesce("after", F.lead("own").over(Window.partitionBy("bucket").orderBy("place")))
    return found.withColumn("after", after).select(
        "doc_id", "n_chars", "edited_sha256", printed(F.col("own")).alias("fingerprint"), printed(F.col("edit")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edit")).alias("near_edited"), likeness(F.col("own"), F.col("after")).alias("near_next"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many copies of every document are drawn, and the chance of any, for balanced sources, languages and topics."""
    docs = with_topics(table(spark, folder, "documents").select("doc_id", "source", "lang", "text")).drop("text")
    return mix_to_targets(docs, F.col("words"), ["source", "lang", "topic"])


def lines_to_remove(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the numbers of the lines that match an earlier line, in it or in another."""
    docs = table(spark, folder, "documents")
    found = repeated_lines(docs)
    return docs.select("doc_id", line_key("doc_id", "text").alias("key"), F.size(F.split("text", "\n")).alias("n_lines")).join(
        found, "key", "left").select("doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("lines", F.array().cast("array<long>")).alias("removed"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how common the linked pairs are."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(table(spark, folder, "documents"), os.path.join(tokenizers, BYTE_TOKENIZER_FILE),
                             os.path.join(tokenizers, PIECE_TOKENIZER_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(found.withColumn("groups_sha256", digest).drop("groups")).drop("row")
