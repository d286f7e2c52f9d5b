"""Per-country summaries of the epidemic: a scorecard and the seven-day incidence.

Only country rows (those with a continent) count. Text counters are read as
whole numbers, blank text as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import percent, whole_number
from ledgerlens.plans.epidemic import VACCINATIONS, countries, deaths, vaccination_view
from ledgerlens.sources.tables import read_table


def scorecard(panel: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per country: its latest population, peak counts, doses given, and their shares.

    Doses count on every day the vaccination panel has, a repeated day once.
    Countries without vaccination rows stay, with null doses.
    """
    latest = F.max(F.struct("date", "continent", "population"))
    peaks = countries(panel).groupBy("location").agg(
        latest.alias("latest"),
        F.max("total_cases").cast("double").alias("HighestInfect"),
        F.max(whole_number("total_deaths")).alias("TotalDeathCount"),
    )
    days = vaccinations.select("location", "date", "new_vaccinations").dropDuplicates(["location", "date"])
    doses = days.groupBy("location").agg(F.sum(whole_number("new_vaccinations")).alias("TotalVac"))
    return peaks.join(doses, "location", "left").select(
        "location",
        "latest.continent",
        "latest.date",
        F.col("latest.population").cast("double").alias("population"),
        "HighestInfect",
        "TotalDeathCount",
        "TotalVac",
        percent("TotalDeathCount", "HighestInfect").alias("DeathPercentage"),
        percent("HighestInfect", "latest.population").alias("CasesPercentage"),
        percent("TotalVac", "latest.population").alias("VacPercentage"),
    )


def country_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard of all countries."""
    panel = deaths(spark, data_dir, ["continent", "location", "date", "population", "total_cases", "total_deaths"])
    return scorecard(panel, read_table(spark, data_dir, VACCINATIONS))


def weekly_incidence(panel: DataFrame) -> DataFrame:
    """Per country day: cases and deaths of the seven days ending there, per 100,000 people, and the change in cases.

    The week is one of calendar days: days without a row add nothing and do
    not stretch it.
    """
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    by_day = Window.partitionBy("location").orderBy(day)
    week, week_before = by_day.rangeBetween(-6, 0), by_day.rangeBetween(-13, -7)
    weeks = countries(panel).select(
        "location",
        "date",
        F.col("population").cast("double").alias("population"),
        F.sum("new_cases").over(week).cast("double").alias("CasesWeek"),
        F.sum(whole_number("new_deaths")).over(week).alias("DeathsWeek"),
        F.sum("new_cases").over(week_before).cast("double").alias("_before"),
    )
    change = F.when(F.col("_before") > 0, (F.col("CasesWeek") - F.col("_before")) / F.col("_before") * 100)
    return weeks.withColumns(
        {"Incidence": F.try_divide("CasesWeek", "population") * 100000, "CasesChange": change}
    ).drop("_before")


def seven_day_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day incidence of every country day in the panel."""
    return weekly_incidence(deaths(spark, data_dir, ["continent", "location", "date", "population", "new_cases", "new_deaths"]))


def milestones(coverage: DataFrame, shares: Sequence[int]) -> DataFrame:
    """Per location and share: when the doses first reached that percentage of the population, and the days since the first dose.

    Doses count, not people, so shares above 100 can be reached. Locations that never
    reach a share keep its row, with nulls.
    """
    share_of_population = percent("RollingCountVac", "population")
    reached = F.array(*(
        F.struct(F.lit(share).alias("share"), F.min(F.when(share_of_population >= share, F.col("date"))).alias("reached_on")) for share in shares
    ))
    dates = coverage.groupBy("location").agg(F.min(F.when(F.col("RollingCountVac") > 0, F.col("date"))).alias("first_dose"), reached.alias("reached"))
    return dates.select("location", "first_dose", F.inline("reached")).select(
        "location", "share", "first_dose", "reached_on", F.date_diff("reached_on", "first_dose").alias("days_needed")
    )


def vaccination_milestones(
    spark: SparkSession, data_dir: str, shares: Sequence[int] = (10, 25, 50, 75, 100), view_name: str = "percent_population_vaccinated"
) -> DataFrame:
    """Publish the vaccination view and report from it, by its name, when each country reached the given shares."""
    vaccination_view(spark, data_dir, view_name)
    return milestones(spark.table(view_name), shares)
