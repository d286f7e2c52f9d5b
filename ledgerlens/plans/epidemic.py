"""Epidemic job: rates, peaks, world totals and cumulative vaccination coverage.

Inputs: ``covid_deaths`` (location x day: cases, deaths, population) and
``covid_vaccinations`` (location x day: doses given).  Counters stored as text
are read as 64-bit whole numbers (blank text as 0).  "Country rows" are the
rows with a continent; roll-up rows such as World have none and are left out
of every aggregate so that nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.numbers import percent, whole_number
from ledgerlens.operators.conform import conform
from ledgerlens.operators.rates import with_percentage
from ledgerlens.operators.summaries import peaks
from ledgerlens.sources.publish import publish, stage_table
from ledgerlens.sources.tables import TABLE_SCHEMAS, read_table

DEATHS, VACCINATIONS = "covid_deaths", "covid_vaccinations"
DEATH_COLUMNS = [f.name for f in TABLE_SCHEMAS[DEATHS].fields]
VACCINATION_COLUMNS = [f.name for f in TABLE_SCHEMAS[VACCINATIONS].fields]

# The deaths panel with its text counters typed as 64-bit integers.
CONFORMED_DEATHS_SCHEMA = T.StructType(
    [
        f if f.name not in ("total_deaths", "new_deaths") else T.StructField(f.name, T.LongType())
        for f in TABLE_SCHEMAS[DEATHS].fields
    ]
)

# Declared schema of the vaccination staging table.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("Continent", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Population", T.DecimalType(18, 0)),
        T.StructField("New_Vaccinations", T.DecimalType(18, 0)),
        T.StructField("RollingCountVac", T.DecimalType(18, 0)),
    ]
)


def _by_location_date(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("location").asc_nulls_first(), F.col("date").asc_nulls_first())


def deaths(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    cols = columns or DEATH_COLUMNS
    return read_table(spark, data_dir, DEATHS, cols).select(*cols)


def countries(df: DataFrame) -> DataFrame:
    """Country rows only: roll-up rows (no continent) are left out."""
    return df.where(F.col("continent").isNotNull())


def deaths_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole case-and-death panel as stored, roll-ups included, ordered by location and date."""
    return _by_location_date(deaths(spark, data_dir))


def vaccinations_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole vaccination panel as stored, ordered by location and date."""
    df = read_table(spark, data_dir, VACCINATIONS).select(*VACCINATION_COLUMNS)
    return _by_location_date(df)


def core_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and day: cumulative cases, cumulative deaths (text as stored) and population."""
    return _by_location_date(
        deaths(spark, data_dir, ["location", "date", "total_cases", "total_deaths", "population"])
    )


def death_rate(spark: SparkSession, data_dir: str, place: str = "Bayabaland") -> DataFrame:
    """For one location (exact name): cumulative deaths as a percentage of cumulative cases, per day."""
    df = deaths(spark, data_dir, ["location", "date", "total_cases", "total_deaths"])
    df = df.where(F.col("location") == place)
    df = with_percentage(df, "DeathPercentage", whole_number("total_deaths"), "total_cases")
    return df.orderBy(F.col("date").asc_nulls_first())


def infection_rate(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Cumulative cases as a percentage of population for every location and day, roll-ups included."""
    df = deaths(spark, data_dir, ["location", "date", "population", "total_cases"])
    if place is not None:
        df = df.where(F.col("location") == place)
    return _by_location_date(with_percentage(df, "CasesPercentage", "total_cases", "population"))


def peak_infection(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Countries ranked by their highest share of population infected.

    Grouped by (location, population), so a location whose population was
    revised has one row per value.
    """
    df = countries(deaths(spark, data_dir, ["continent", "location", "population", "total_cases"]))
    if place is not None:
        df = df.where(F.col("location") == place)
    out = peaks(
        df,
        ["location", "population"],
        {"HighestInfect": F.col("total_cases"), "PercentagePopInfect": percent("total_cases", "population")},
    )
    return out.orderBy(
        F.col("PercentagePopInfect").desc_nulls_last(),
        F.col("location").asc_nulls_first(),
        F.col("population").asc_nulls_first(),
    )


def peak_deaths_location(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Countries ranked by their highest cumulative death count (read as a number, so 10 beats 9)."""
    df = countries(deaths(spark, data_dir, ["continent", "location", "total_deaths"]))
    if place is not None:
        df = df.where(F.col("location") == place)
    out = peaks(df, ["location"], {"TotalDeathCount": whole_number("total_deaths")})
    return out.orderBy(F.col("TotalDeathCount").desc_nulls_last(), F.col("location").asc_nulls_first())


def peak_deaths_continent(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Continents ranked by the largest cumulative death count of any one of their countries.

    This is the single worst country of the continent, not a continent total.
    """
    df = countries(deaths(spark, data_dir, ["continent", "location", "total_deaths"]))
    if place is not None:
        df = df.where(F.col("location") == place)
    out = peaks(df, ["continent"], {"TotalDeathCount": whole_number("total_deaths")})
    return out.orderBy(F.col("TotalDeathCount").desc_nulls_last(), F.col("continent").asc_nulls_first())


def conform_deaths(raw: DataFrame) -> DataFrame:
    """The deaths panel with total_deaths and new_deaths as bigint; malformed counter text fails the job."""
    return conform(raw, CONFORMED_DEATHS_SCHEMA, strict=True)


def deaths_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deaths panel with typed counters and return it as stored.

    Malformed counter text fails the job, and then no table is left behind.
    """
    return stage_table(conform_deaths(read_table(spark, data_dir, DEATHS)), "covid_deaths_typed")


def _world_totals(df: DataFrame, by: list[str]) -> DataFrame:
    totals = df.groupBy(*by).agg(
        F.sum("new_cases").alias("total_cases"),
        F.sum(whole_number("new_deaths")).alias("total_death"),
    )
    return with_percentage(totals, "DeathPercentage", "total_death", "total_cases")


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """World new cases, new deaths and death percentage from country rows; always exactly one row."""
    df = countries(deaths(spark, data_dir, ["continent", "new_cases", "new_deaths"]))
    return _world_totals(df, [])


def global_totals_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """World new cases, new deaths and death percentage per day from country rows."""
    df = countries(deaths(spark, data_dir, ["continent", "date", "new_cases", "new_deaths"]))
    return _world_totals(df, ["date"]).orderBy(F.col("date").asc_nulls_first())


VACCINATION_KEYS = ["location", "date"]
VACCINATION_OUTPUT = ["continent", "location", "date", "population", "new_vaccinations", "RollingCountVac"]


def dose_steps(deaths_df: DataFrame, vaccinations_df: DataFrame) -> DataFrame:
    """Per location and day, the doses that day adds to the cumulative count: one row per day present on both sides.

    ``step`` is the day's dose sum on the vaccinations side times the number
    of country rows of that day (normally one), which is what the day's
    joined rows add; null when every dose text of the day is null.
    """
    keys = VACCINATION_KEYS
    d = countries(deaths_df.select("continent", "location", "date", "population"))
    v = vaccinations_df.select("location", "date", "new_vaccinations")
    doses = v.groupBy(*keys).agg(F.sum(whole_number("new_vaccinations")).alias("doses"))
    matches = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("matches"))
    return doses.join(matches, keys, "inner").select(*keys, (F.col("doses") * F.col("matches")).alias("step"))


def vaccination_rows(deaths_df: DataFrame, vaccinations_df: DataFrame) -> DataFrame:
    """Country days inner-joined to vaccination days on exact (location, date).

    Stored panels are compressed to a small part of their size in memory, so by
    file size a panel of millions of rows would still be broadcast, and every
    task would hold all of it. A merge join holds one part per task and can spill.
    """
    d = countries(deaths_df.select("continent", "location", "date", "population"))
    v = vaccinations_df.select("location", "date", "new_vaccinations")
    return d.join(v.hint("merge"), VACCINATION_KEYS, "inner")


def vaccination_totals(deaths_df: DataFrame, vaccinations_df: DataFrame) -> DataFrame:
    """Country days joined to vaccination days, with the cumulative dose count per location.

    Inner join on exact (location, date): a day missing on either side gives
    no row and a repeated vaccination row repeats the output row.
    ``RollingCountVac`` sums the doses of all joined rows of the location
    dated on or before the row's date (rows of one date share a total; null
    until a value is seen).  Both inputs grow with the data, so the join is
    always a shuffle join.

    The panels are joined once and the window runs over the joined rows of a
    location, about one for each day of the epidemic.
    """
    up_to_date = Window.partitionBy("location").orderBy("date")
    rows = vaccination_rows(deaths_df, vaccinations_df)
    total = F.sum(whole_number("new_vaccinations")).over(up_to_date)
    return rows.withColumn("RollingCountVac", total).select(*VACCINATION_OUTPUT)


def _vaccination_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    d = read_table(spark, data_dir, DEATHS, ["continent", "location", "date", "population"])
    v = read_table(spark, data_dir, VACCINATIONS, ["location", "date", "new_vaccinations"])
    return d, v


def progress_from(deaths_df: DataFrame, vaccinations_df: DataFrame) -> DataFrame:
    """Cumulative doses per country and day with their percentage of population (may pass 100)."""
    totals = vaccination_totals(deaths_df, vaccinations_df)
    return with_percentage(totals, "VacPercentage", "RollingCountVac", "population")


def vaccination_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's cumulative vaccination doses per day and their percentage of population."""
    return _by_location_date(progress_from(*_vaccination_inputs(spark, data_dir)))


def vaccination_staged(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Whole epidemic job: cumulative doses loaded into a typed staging table, read back with the coverage.

    The staging table has the declared six-column schema (whole numbers as
    decimal(18,0), rounded half away from zero; blank dose text as 0).  It is
    written to ``path`` (which must not exist) or to a fresh folder under the
    shared folder, then read back and given ``PercentRollingVac``.
    """
    totals = vaccination_totals(*_vaccination_inputs(spark, data_dir))
    staged_rows = conform(
        totals.select("continent", "location", "date", "population", "new_vaccinations", "RollingCountVac"),
        STAGING_SCHEMA,
        by_position=True,
        strict=False,
    )
    staged = stage_table(staged_rows, "percent_population_vaccinated_staging", path)
    return with_percentage(staged, "PercentRollingVac", "RollingCountVac", "Population")


def vaccination_view(
    spark: SparkSession, data_dir: str, view_name: str = "percent_population_vaccinated"
) -> DataFrame:
    """Cumulative doses per country and day, published as a named view for charts (no percentage column)."""
    totals = vaccination_totals(*_vaccination_inputs(spark, data_dir))
    return publish(totals, view_name)
