"""DuckDB SQL for what the per-country epidemic summaries return."""

from ledgerlens.plans.epidemic_sql import CUMULATIVE_DOSES

_WHOLE = "CASE WHEN trim({0}) = '' THEN 0 WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS BIGINT) END"

COUNTRY_SCORECARD = f"""
WITH peaks AS (
  SELECT location, max(date) AS date, arg_max(continent, date) AS continent, max(total_cases)::DOUBLE AS HighestInfect,
    max({_WHOLE.format("total_deaths")}) AS TotalDeathCount
  FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location),
latest AS (SELECT DISTINCT location, date, population::DOUBLE AS population FROM covid_deaths WHERE continent IS NOT NULL),
doses AS (
  SELECT location, sum({_WHOLE.format("new_vaccinations")})::BIGINT AS TotalVac
  FROM (SELECT DISTINCT location, date, new_vaccinations FROM covid_vaccinations) GROUP BY location)
SELECT location, continent, date, population, HighestInfect, TotalDeathCount, TotalVac,
  TotalDeathCount / nullif(HighestInfect, 0) * 100 AS DeathPercentage,
  HighestInfect / nullif(population, 0) * 100 AS CasesPercentage, TotalVac / nullif(population, 0) * 100 AS VacPercentage
FROM peaks JOIN latest USING (location, date) LEFT JOIN doses USING (location)
"""

SEVEN_DAY_INCIDENCE = f"""
WITH weeks AS (
  SELECT location, date, population::DOUBLE AS population, sum(new_cases) OVER week AS CasesWeek,
    sum({_WHOLE.format("new_deaths")}) OVER week AS DeathsWeek, sum(new_cases) OVER before AS earlier
  FROM covid_deaths WHERE continent IS NOT NULL
  WINDOW week AS (PARTITION BY location ORDER BY date::DATE RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
    before AS (PARTITION BY location ORDER BY date::DATE RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING))
SELECT location, date, population, CasesWeek::DOUBLE AS CasesWeek, DeathsWeek::BIGINT AS DeathsWeek,
  CasesWeek / nullif(population, 0) * 100000 AS Incidence,
  CASE WHEN earlier > 0 THEN (CasesWeek - earlier) / earlier * 100 END AS CasesChange
FROM weeks
"""

VACCINATION_MILESTONES = f"""
WITH doses AS ({CUMULATIVE_DOSES}),
firsts AS (SELECT location, min(date) FILTER (WHERE RollingCountVac > 0) AS first_dose FROM doses GROUP BY location),
reached AS (
  SELECT location, share, min(date) FILTER (WHERE RollingCountVac::DOUBLE / nullif(population, 0) * 100 >= share) AS reached_on
  FROM doses, (SELECT unnest([10, 25, 50, 75, 100])::INT AS share) GROUP BY location, share)
SELECT location, share, first_dose, reached_on, date_diff('day', first_dose, reached_on)::INT AS days_needed FROM firsts JOIN reached USING (location)
"""
