"""Reference SQL (DuckDB dialect) stating what the epidemic jobs return, used to test them.

Counter text is read with ``CASE WHEN trim(x) = '' THEN 0 ELSE TRY_CAST(x AS BIGINT) END``;
rates divide in double by ``NULLIF(divisor, 0)``.
"""

PANEL_BY_LOCATION_DATE = "SELECT * FROM covid_deaths ORDER BY location, date"

VACCINATIONS_BY_LOCATION_DATE = "SELECT * FROM covid_vaccinations ORDER BY location, date"

CORE_SERIES = """
SELECT location, date, total_cases, total_deaths, population FROM covid_deaths ORDER BY location, date"""

DEATH_PERCENTAGE_BAYABALAND = """
SELECT location, date, total_cases, total_deaths,
  CAST(CASE WHEN trim(total_deaths) = '' THEN 0 ELSE TRY_CAST(total_deaths AS BIGINT) END AS DOUBLE)
    / NULLIF(total_cases, 0) * 100 AS DeathPercentage
FROM covid_deaths WHERE location = 'Bayabaland' ORDER BY date"""

CASES_PERCENTAGE = """
SELECT location, date, population, total_cases, total_cases / NULLIF(population, 0) * 100 AS CasesPercentage
FROM covid_deaths ORDER BY location, date"""

PEAK_SHARE_INFECTED = """
SELECT location, population, MAX(total_cases) AS HighestInfect,
  MAX(total_cases / NULLIF(population, 0) * 100) AS PercentagePopInfect
FROM covid_deaths WHERE continent IS NOT NULL
GROUP BY location, population ORDER BY PercentagePopInfect DESC NULLS LAST"""

PEAK_DEATHS_PER_LOCATION = """
SELECT location, MAX(CASE WHEN trim(total_deaths) = '' THEN 0 ELSE TRY_CAST(total_deaths AS BIGINT) END)
  AS TotalDeathCount
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location ORDER BY TotalDeathCount DESC NULLS LAST"""

PEAK_DEATHS_PER_CONTINENT = """
SELECT continent, MAX(CASE WHEN trim(total_deaths) = '' THEN 0 ELSE TRY_CAST(total_deaths AS BIGINT) END)
  AS TotalDeathCount
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY continent ORDER BY TotalDeathCount DESC NULLS LAST"""

TYPED_PANEL = """
SELECT iso_code, continent, location, date, population, total_cases, new_cases,
  CASE WHEN trim(total_deaths) = '' THEN 0 ELSE CAST(total_deaths AS BIGINT) END AS total_deaths,
  CASE WHEN trim(new_deaths) = '' THEN 0 ELSE CAST(new_deaths AS BIGINT) END AS new_deaths
FROM covid_deaths ORDER BY location, date"""

WORLD_TOTALS = """
SELECT total_cases, total_death, CAST(total_death AS DOUBLE) / NULLIF(total_cases, 0) * 100 AS DeathPercentage
FROM (
  SELECT SUM(new_cases) AS total_cases,
    CAST(SUM(CASE WHEN trim(new_deaths) = '' THEN 0 ELSE TRY_CAST(new_deaths AS BIGINT) END) AS BIGINT)
      AS total_death
  FROM covid_deaths WHERE continent IS NOT NULL
)"""

WORLD_TOTALS_PER_DAY = """
SELECT date, total_cases, total_death, CAST(total_death AS DOUBLE) / NULLIF(total_cases, 0) * 100 AS DeathPercentage
FROM (
  SELECT date, SUM(new_cases) AS total_cases,
    CAST(SUM(CASE WHEN trim(new_deaths) = '' THEN 0 ELSE TRY_CAST(new_deaths AS BIGINT) END) AS BIGINT)
      AS total_death
  FROM covid_deaths WHERE continent IS NOT NULL GROUP BY date
) ORDER BY date"""

_CUMULATIVE_DOSES = """
WITH joined AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
    CAST(SUM(CASE WHEN trim(v.new_vaccinations) = '' THEN 0 ELSE TRY_CAST(v.new_vaccinations AS BIGINT) END)
         OVER (PARTITION BY d.location ORDER BY d.date) AS BIGINT) AS RollingCountVac
  FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
)
"""

CUMULATIVE_DOSE_COVERAGE = f"""{_CUMULATIVE_DOSES}
SELECT *, CAST(RollingCountVac AS DOUBLE) / NULLIF(population, 0) * 100 AS VacPercentage
FROM joined ORDER BY location, date"""

STAGED_DOSE_COVERAGE = f"""{_CUMULATIVE_DOSES}
SELECT continent AS Continent, location AS Location, date AS Date,
  CAST(population AS DECIMAL(18, 0)) AS Population,
  CAST(CASE WHEN trim(new_vaccinations) = '' THEN 0 ELSE TRY_CAST(new_vaccinations AS BIGINT) END
       AS DECIMAL(18, 0)) AS New_Vaccinations,
  CAST(RollingCountVac AS DECIMAL(18, 0)) AS RollingCountVac,
  CAST(CAST(RollingCountVac AS DECIMAL(18, 0)) AS DOUBLE)
    / NULLIF(CAST(CAST(population AS DECIMAL(18, 0)) AS DOUBLE), 0) * 100 AS PercentRollingVac
FROM joined"""

CUMULATIVE_DOSES = f"""{_CUMULATIVE_DOSES}
SELECT * FROM joined"""
