"""Cumulative vaccination coverage kept current while daily panel files keep arriving.

Spark's state store holds the rows of both panels per location and day. A batch stores
the days that it touched, so its cost follows what arrived, late or not. Reading the
result takes each day as last stored and runs the batch job's own code on it, which
corrects the totals of all later dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.plans.epidemic import progress_from
from ledgerlens.sources.tables import TABLE_SCHEMAS
from ledgerlens.streaming.latest import file_stream, latest_groups, start

_COLUMNS = ["continent", "location", "date", "population", "new_vaccinations"]


def start_vaccination_progress(
    spark: SparkSession, deaths_dir: str, vaccinations_dir: str, state_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Take in the panel files that have arrived since the last start, or go on watching both folders.

    ``state_dir`` holds checkpoint and results. It must be on shared storage and be
    the same after a restart, which neither loses nor repeats a file.
    """
    deaths = file_stream(spark, TABLE_SCHEMAS["covid_deaths"], deaths_dir, max_files_per_trigger)
    vaccinations = file_stream(spark, TABLE_SCHEMAS["covid_vaccinations"], vaccinations_dir, max_files_per_trigger)
    deaths = deaths.select(F.lit(True).alias("is_death"), *_COLUMNS[:-1], F.lit(None).cast("string").alias("new_vaccinations"))
    vaccinations = vaccinations.select(F.lit(False).alias("is_death"), "continent", "location", "date", F.lit(None).cast("double").alias("population"), "new_vaccinations")
    row = F.struct("is_death", *_COLUMNS)
    days = deaths.union(vaccinations).groupBy(F.col("location").alias("place"), F.col("date").alias("day")).agg(F.collect_list(row).alias("rows"))
    return start(days, state_dir, "update", available_now)


def current_vaccination_progress(spark: SparkSession, state_dir: str) -> DataFrame:
    """Cumulative doses and coverage from all rows taken in so far."""
    rows = latest_groups(spark, state_dir, ["place", "day"], "rows")
    return progress_from(rows.where("is_death"), rows.where("not is_death"))
