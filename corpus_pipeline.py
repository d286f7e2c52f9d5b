"""From raw documents to packed training sequences, in five stages.

Each stage works on the documents that the one before it left, stored as Parquet.
``run`` applies all stages; ``STAGES`` lists them for running or replacing one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.neardup import keep_first_copies
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import keep_good
from ledgerlens.llm.repeats import remove_repeats
from ledgerlens.llm.toxicity import keep_civil, train
from ledgerlens.sources import read_table, stage_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are too short or mostly repetition or symbols."""
    return keep_good(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents, by a model learned from those that are labelled."""
    return keep_civil(docs, train(docs, read_table(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_first_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 100 bytes and more that occurred before; documents of which nothing is left go.

    ``n_chars`` is counted anew where the documents have it. A character cut in half
    becomes a replacement character, and null text becomes empty.
    """
    rows = docs.select("doc_id", "text", F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text")).alias("row"))
    cut = remove_repeats(rows, keep=("row",)).filter("n_removed < n_bytes or n_bytes = 0")
    new = {"text": F.make_valid_utf8(F.col("remaining").cast("string"))}
    if "n_chars" in docs.columns:
        counted = F.when(F.col("n_removed") > 0, F.length(new["text"])).otherwise(F.col("row.n_chars"))
        new["n_chars"] = counted.cast(docs.schema["n_chars"].dataType)
    return cut.select(*(new[name].alias(name) if name in new else F.col(f"row.`{name}`") for name in docs.columns))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces of token ids and say which pieces share a training sequence."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
