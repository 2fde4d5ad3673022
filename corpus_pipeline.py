"""From raw documents to training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir) and
returns what it keeps, with the columns of documents; the last returns packed
sequences. ``run`` applies them, storing each step's result. The keys of kept
rows grow with the corpus, so texts meet them in merge joins and never in a
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.llm import language, mixing, packing, simhash, toxicity
from synclane.llm.queries import BUDGET, MOST, TOXIC, WEIGHTS, read
from synclane.llm.text import words
from synclane.sources.sinks import stage


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a key of its own for every row, as documents may share an id or have none; and the key's name."""
    key = "_row"
    while key in docs.columns:
        key += "_"
    return stage(docs.withColumn(key, F.monotonically_increasing_id())), key


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier, fitted to the labelled ones, doesn't call toxic."""
    return toxicity.clean(docs, toxicity.train(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")), TOXIC)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the learned languages explain, one alone or several together."""
    return language.explained(docs, language.train(read(spark, sf_dir, "documents")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group: that with the least id, if any has one."""
    docs, key = _keyed(docs)
    groups = simhash.near_duplicates(docs.select(F.col(key).alias("doc_id"), "text"))
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    ids = docs.select(F.col("doc_id").alias("id"), F.col(key).alias("row"))
    first = ids.join(groups, F.col("row") == F.col("doc_id")).groupBy("component_id").agg(F.min(order).alias("first"))
    kept = stage(first.select(F.col("first.row").alias(key)))
    return docs.join(kept.hint("merge"), key, "left_semi").drop(key)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their targets."""
    columns = docs.columns
    docs, key = _keyed(docs)
    sizes = stage(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size"), F.col(key).alias("row")))
    mix = mixing.whole_copies(sizes, mixing.source_targets(sizes, WEIGHTS, BUDGET, MOST), carry=["row"]).where("copies > 0")
    copies = mix.select(F.col("row").alias(key), F.explode(F.sequence(F.lit(1), "copies")))
    return docs.join(copies.hint("merge"), key).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences, one row for each piece of text."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = read(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir))
    return docs
