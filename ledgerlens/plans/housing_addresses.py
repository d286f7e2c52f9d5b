"""Property addresses that are probably one address spelled in different ways.

Input: ``property_sales``.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.pairs import pairs_within_keys
from ledgerlens.operators.similar import similar_sets
from ledgerlens.plans.housing import sales

PIECE = 3


def plain_spelling(address: str) -> Column:
    """The address in lower case (ASCII letters), each run of white space as one space and none at the ends."""
    lower = F.translate(address, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lower, r"\p{IsWhite_Space}+", " "))


def leading_number(text: str | Column) -> Column:
    """The ASCII digits that the text starts with, possibly none."""
    return F.regexp_extract(text, r"\A[0-9]*", 0)


def text_pieces(text: str) -> Column:
    """The different substrings of ``PIECE`` characters; a shorter text is one piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - PIECE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.col(text).substr(at, F.lit(PIECE))))


def similar_addresses(addresses: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs of different texts of the column ``address`` with equal leading numbers and similar pieces."""
    texts = addresses.select("address").distinct().withColumn("plain", plain_spelling("address"))
    forms = texts.select("address", leading_number("plain").alias("number"), text_pieces("plain").alias("pieces"))
    return similar_sets(forms, "address", "number", "pieces", min_similarity).toDF("address_a", "address_b", "similarity")


def address_variants(spark: SparkSession, data_dir: str, min_similarity: float = 0.7) -> DataFrame:
    """Similar addresses, and how many parcels have records with both spellings.

    Parcels are few rows beside the pairs, so the addresses of each parcel are paired first and the similar pairs are joined once.
    """
    used = sales(spark, data_dir).where("property_address is not null").select(F.col("property_address").alias("address"), "parcel_id").distinct()
    there = used.where("parcel_id is not null").withColumn("place", F.struct("parcel_id", leading_number(plain_spelling("address"))))
    left, right = (there.select(F.col("address").alias(f"address_{side}"), F.col("place").alias(f"place_{side}")) for side in "ab")
    both = pairs_within_keys(left, right, "place_a", "place_b", "address_a", F.col("address_a") < F.col("address_b"))
    shared = both.groupBy("address_a", "address_b").agg(F.count(F.lit(1)).alias("n"))
    pairs = similar_addresses(used, min_similarity)
    return pairs.join(shared, ["address_a", "address_b"], "left").select("address_a", "address_b", "similarity", F.coalesce("n", F.lit(0)).alias("shared_parcels"))
