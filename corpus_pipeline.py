"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents in the same columns; the last returns
the packed pieces. A stage's result is written as Parquet before the next one reads it.

Every stage takes rows with nulls in any column and keeps all columns. A null text counts as an empty one, which the quality rules
drop. Equal texts get equal verdicts, and a repeated row stays repeated until the near duplicates are dropped. An empty table gives an
empty result; without labels no text is trusted above others and none is toxic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm import packing, simhash, substring, toxicity
from wardline.llm.queries import judge_documents, tokenizer_file, toxicity_model
from wardline.session import fresh_dir


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one value ``row`` beside its id and text, so a verdict comes back with its document."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules, empty and null texts among them."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return judge_documents(_whole_rows(docs), labels, key="row").filter("kept").select("row.*")


def toxic_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are toxic; none is if the labels don't show both kinds."""
    model = toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(_whole_rows(docs), model, key="row").filter("predicted = 0").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the lowest id; rows repeated whole count once."""
    keyed = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key"), "text")
    groups = simhash.near_duplicates(keyed, shingle=3, distance=2, key="key")
    first = groups.filter(F.col("key") == F.col("component_id")).select("key").distinct()
    once = Window.partitionBy("key").orderBy("key")
    return keyed.select("row", "key").join(first, "key").withColumn("copy", F.row_number().over(once)).filter(
        "copy = 1").select("row.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has too; ``n_chars`` follows the text, which may become empty."""
    return substring.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens into sequences of 2048; an empty text still has its end token."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxic_passages),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written to a new shared folder and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
