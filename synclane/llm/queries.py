"""Jobs over a folder of tables, one for each operator of this package.

Each takes the session and the folder that holds ``documents.parquet`` and the
other tables, and runs over whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.llm import (
    context_tree, item_search, language, licenses, mixing, neighbours, packing, sharding, simhash, token_files, toxicity,
)
from synclane.llm.text import in_fold, words
from synclane.sources.sinks import output_dir
from synclane.sources.tables import table_path


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = simhash.near_duplicates(read(spark, root, "documents"))
    return groups.select("doc_id", simhash.fingerprint_text().alias("fingerprint"), "component_id")


SHARDS = 40
# What a stored row takes besides its text.
ROW_BYTES = 16


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """A place for every document in one of 40 shards of equal row counts."""
    docs = read(spark, root, "documents")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("bigint")
    narrow = docs.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.shuffle_into_shards(narrow, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


# Sources weigh so much in turn, share 150% of all words, and give each document twice at most.
WEIGHTS, BUDGET, MOST = (5, 2, 1), 1.5, 2


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted."""
    sizes = read(spark, root, "documents").select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size"))
    sizes = mixing.stage(sizes)
    mix = mixing.whole_copies(sizes, mixing.source_targets(sizes, WEIGHTS, BUDGET, MOST))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into training sequences, near copies apart.

    Groups grow with the corpus, so they meet the texts in a merge join.
    """
    docs = read(spark, root, "documents").select("doc_id", "text", "source")
    groups = simhash.near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return packing.pack(docs.join(groups.hint("merge"), "doc_id", "left"), cluster="component_id").drop("text")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labelled ones."""
    docs, held_out = read(spark, root, "documents"), in_fold(F.col("doc_id"), 3, 1)
    model = toxicity.train(docs, read(spark, root, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


TOXIC = 0.7


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs, held_out = read(spark, root, "documents"), in_fold(F.col("doc_id"), 4, 2)
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_languages")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id divides by 100."""
    vectors = read(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.scan_licenses(read(spark, root, "documents"))


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from nine tenths of them."""
    docs, held_out = read(spark, root, "documents"), in_fold(F.col("doc_id"), 10, 0)
    return context_tree.score_texts(docs, ~held_out).withColumn("held_out", held_out)


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return item_search.rank_documents(read(spark, root, "benchmark"), read(spark, root, "documents"))


# Ends a document in the token files.
END_ID = 2


def document_token_ids(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the files that hold them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_files(read(spark, root, "documents"), output_dir(spark, "token_files"), tokenizer, END_ID)
    return token_files.read_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
