"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables folder) and works on the
documents that the one before it kept. ``run`` writes every stage's result as
Parquet in the shared checkpoint folder and reads it again, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.llm import language, minhash, mixing, packing, repeats
from ridetime.llm.samples import held_out
from ridetime.llm.storage import stored
from ridetime.sources.tables import read_table

#: Shingle similarity from which edited copies count as one document in training data.
NEAR_DUPLICATE_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language is one of those the labelled ones have."""
    model = language.train_language_model(docs.where(~held_out("doc_id")))
    return language.identify_languages(docs, model).where("not rejected").select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return minhash.one_of_each(docs, NEAR_DUPLICATE_PERCENT)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the long strings that occur more than once."""
    left = repeats.without_repeats(docs)
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents sampled to the target shares of sources, languages and topics;
    those of scarce ones may come more than once."""
    mixed = mixing.mix_documents(docs).where("sampled")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy")).drop("_copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places of all token pieces in training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_near_duplicate),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last result."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables))
    return docs
