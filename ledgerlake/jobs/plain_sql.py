"""Plain-SQL statements of what several jobs return, for cross-checking with another engine.

Each constant is standard SQL over the input tables registered as views under their
own names (``observations``, ``allowed_codes``, ``country_snapshots``,
``warehouse_facts``). They are written for clarity, not speed, and describe results
independently of the Spark plans in this package (for example the backfill here joins
a full calendar instead of expanding readings).
"""

# Latest stored row per area and day, filled and typed as silver.
CLEANSED_READINGS = """
SELECT iso_code, date,
       CAST(COALESCE(icu_patients, 0) AS DOUBLE) AS icu_patients,
       CAST(COALESCE(stringency_index, -1) AS FLOAT) AS stringency_index,
       CAST(CASE WHEN reproduction_rate IS NULL OR reproduction_rate < 0 THEN 0 ELSE reproduction_rate END AS FLOAT) AS reproduction_rate,
       CAST(COALESCE(total_cases, 0) AS DOUBLE) AS total_cases,
       CAST(COALESCE(total_deaths, 0) AS DOUBLE) AS total_deaths,
       CAST(COALESCE(total_tests, 0) AS DOUBLE) AS total_tests
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY iso_code, date ORDER BY loaded_at DESC, obs_id DESC) AS rn
  FROM observations WHERE date IS NOT NULL
) ranked
WHERE rn = 1
"""

ALLOWED_READINGS = f"""
SELECT * FROM ({CLEANSED_READINGS}) c
WHERE c.iso_code IN (SELECT iso_code FROM allowed_codes WHERE iso_code IS NOT NULL)
"""


def published_day(day: str) -> str:
    """Warehouse rows of one day, one per area, each column its largest value."""
    return f"""
SELECT dim_iso_code, MAX(m_total_cases) AS m_total_cases, MAX(m_new_cases) AS m_new_cases,
       MAX(m_total_deaths) AS m_total_deaths, MAX(m_new_deaths) AS m_new_deaths,
       MAX(m_total_icu_patients) AS m_total_icu_patients, MAX(m_new_icu_patients) AS m_new_icu_patients,
       MAX(m_total_tests) AS m_total_tests, MAX(m_new_tests) AS m_new_tests,
       MAX(m_reproduction_rate) AS m_reproduction_rate, MAX(m_stringency_index) AS m_stringency_index
FROM warehouse_facts WHERE dim_date = DATE '{day}' AND dim_iso_code IS NOT NULL
GROUP BY dim_iso_code
"""


def backfill(start: str, end: str, seed_day: str | None) -> str:
    """Cumulative fact by a calendar of every area-day joined with the readings."""
    seed = published_day(seed_day) if seed_day else """
SELECT CAST(NULL AS VARCHAR) AS dim_iso_code, CAST(NULL AS DOUBLE) AS m_total_cases, CAST(NULL AS DOUBLE) AS m_total_deaths,
       CAST(NULL AS DOUBLE) AS m_total_icu_patients, CAST(NULL AS DOUBLE) AS m_total_tests,
       CAST(NULL AS FLOAT) AS m_reproduction_rate, CAST(NULL AS FLOAT) AS m_stringency_index WHERE FALSE
"""
    return f"""
WITH rd AS (SELECT * FROM ({ALLOWED_READINGS}) a WHERE date BETWEEN DATE '{start}' AND DATE '{end}'),
seed AS ({seed}),
starts AS (
  SELECT k, MIN(d) AS first_day FROM (
    SELECT dim_iso_code AS k, DATE '{start}' AS d FROM seed
    UNION ALL SELECT iso_code, date FROM rd) s
  GROUP BY k),
cal AS (
  SELECT k, CAST(UNNEST(GENERATE_SERIES(first_day, DATE '{end}', INTERVAL 1 DAY)) AS DATE) AS d FROM starts),
j AS (
  SELECT cal.k, cal.d, rd.iso_code IS NOT NULL AS rep,
         rd.total_cases, rd.total_deaths, rd.icu_patients, rd.total_tests, rd.reproduction_rate, rd.stringency_index,
         s.m_total_cases AS s_cases, s.m_total_deaths AS s_deaths, s.m_total_icu_patients AS s_icu, s.m_total_tests AS s_tests,
         s.m_reproduction_rate AS s_rr, s.m_stringency_index AS s_si, s.dim_iso_code IS NOT NULL AS in_seed
  FROM cal LEFT JOIN rd ON rd.iso_code = cal.k AND rd.date = cal.d
           LEFT JOIN seed s ON s.dim_iso_code = cal.k),
run AS (
  SELECT *,
    CASE WHEN MAX(total_cases) OVER w IS NULL THEN s_cases WHEN s_cases IS NULL THEN MAX(total_cases) OVER w
         ELSE GREATEST(s_cases, MAX(total_cases) OVER w) END AS t_cases,
    CASE WHEN MAX(total_deaths) OVER w IS NULL THEN s_deaths WHEN s_deaths IS NULL THEN MAX(total_deaths) OVER w
         ELSE GREATEST(s_deaths, MAX(total_deaths) OVER w) END AS t_deaths,
    CASE WHEN MAX(icu_patients) OVER w IS NULL THEN s_icu WHEN s_icu IS NULL THEN MAX(icu_patients) OVER w
         ELSE GREATEST(s_icu, MAX(icu_patients) OVER w) END AS t_icu,
    CASE WHEN MAX(total_tests) OVER w IS NULL THEN s_tests WHEN s_tests IS NULL THEN MAX(total_tests) OVER w
         ELSE GREATEST(s_tests, MAX(total_tests) OVER w) END AS t_tests,
    COALESCE(LAST_VALUE(CASE WHEN rep THEN reproduction_rate END IGNORE NULLS) OVER w, s_rr) AS g_rr,
    COALESCE(LAST_VALUE(CASE WHEN rep THEN stringency_index END IGNORE NULLS) OVER w, s_si) AS g_si,
    ROW_NUMBER() OVER (PARTITION BY k ORDER BY d) AS rn
  FROM j
  WINDOW w AS (PARTITION BY k ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT k AS dim_iso_code, d AS dim_date,
  t_cases AS m_total_cases, t_cases - COALESCE(CASE WHEN rn = 1 THEN s_cases ELSE LAG(t_cases) OVER o END, 0) AS m_new_cases,
  t_deaths AS m_total_deaths, t_deaths - COALESCE(CASE WHEN rn = 1 THEN s_deaths ELSE LAG(t_deaths) OVER o END, 0) AS m_new_deaths,
  t_icu AS m_total_icu_patients, t_icu - COALESCE(CASE WHEN rn = 1 THEN s_icu ELSE LAG(t_icu) OVER o END, 0) AS m_new_icu_patients,
  t_tests AS m_total_tests, t_tests - COALESCE(CASE WHEN rn = 1 THEN s_tests ELSE LAG(t_tests) OVER o END, 0) AS m_new_tests,
  CAST(g_rr AS FLOAT) AS m_reproduction_rate, CAST(g_si AS FLOAT) AS m_stringency_index
FROM run
WINDOW o AS (PARTITION BY k ORDER BY d)
"""


SILVER_CLEANSE_HISTORY = CLEANSED_READINGS

SILVER_LOAD = f"SELECT * FROM ({CLEANSED_READINGS}) c WHERE date = DATE '2020-01-15'"

ALLOWLIST_SEMI_JOIN = ALLOWED_READINGS

CUMULATIVE_FACT_BACKFILL = backfill("2020-01-15", "2022-12-31", "2020-01-14")

CUMULATIVE_FACT_FIRST_DAY = f"""
SELECT iso_code AS dim_iso_code, date AS dim_date,
       total_cases AS m_total_cases, total_cases AS m_new_cases, total_deaths AS m_total_deaths, total_deaths AS m_new_deaths,
       icu_patients AS m_total_icu_patients, icu_patients AS m_new_icu_patients, total_tests AS m_total_tests, total_tests AS m_new_tests,
       reproduction_rate AS m_reproduction_rate, stringency_index AS m_stringency_index
FROM ({ALLOWED_READINGS}) a WHERE date = DATE '2020-01-01'
"""

GOLD_BUILD = f"""
WITH t AS (SELECT * FROM ({ALLOWED_READINGS}) a WHERE date = DATE '2020-01-15'),
y AS ({published_day('2020-01-14')})
SELECT COALESCE(t.iso_code, y.dim_iso_code) AS dim_iso_code, DATE '2020-01-15' AS dim_date,
  GREATEST(COALESCE(t.total_cases, y.m_total_cases), COALESCE(y.m_total_cases, t.total_cases)) AS m_total_cases,
  GREATEST(COALESCE(t.total_cases, y.m_total_cases), COALESCE(y.m_total_cases, t.total_cases)) - COALESCE(y.m_total_cases, 0) AS m_new_cases,
  GREATEST(COALESCE(t.total_deaths, y.m_total_deaths), COALESCE(y.m_total_deaths, t.total_deaths)) AS m_total_deaths,
  GREATEST(COALESCE(t.total_deaths, y.m_total_deaths), COALESCE(y.m_total_deaths, t.total_deaths)) - COALESCE(y.m_total_deaths, 0) AS m_new_deaths,
  GREATEST(COALESCE(t.icu_patients, y.m_total_icu_patients), COALESCE(y.m_total_icu_patients, t.icu_patients)) AS m_total_icu_patients,
  GREATEST(COALESCE(t.icu_patients, y.m_total_icu_patients), COALESCE(y.m_total_icu_patients, t.icu_patients)) - COALESCE(y.m_total_icu_patients, 0) AS m_new_icu_patients,
  GREATEST(COALESCE(t.total_tests, y.m_total_tests), COALESCE(y.m_total_tests, t.total_tests)) AS m_total_tests,
  GREATEST(COALESCE(t.total_tests, y.m_total_tests), COALESCE(y.m_total_tests, t.total_tests)) - COALESCE(y.m_total_tests, 0) AS m_new_tests,
  CASE WHEN t.iso_code IS NOT NULL THEN t.reproduction_rate ELSE y.m_reproduction_rate END AS m_reproduction_rate,
  CASE WHEN t.iso_code IS NOT NULL THEN t.stringency_index ELSE y.m_stringency_index END AS m_stringency_index
FROM t FULL OUTER JOIN y ON t.iso_code = y.dim_iso_code
"""

SNAPSHOT_ALIGN = f"""
WITH t AS (SELECT DISTINCT iso_code FROM ({ALLOWED_READINGS}) a WHERE date = DATE '2020-01-15'),
y AS (SELECT DISTINCT dim_iso_code FROM warehouse_facts WHERE dim_date = DATE '2020-01-14' AND dim_iso_code IS NOT NULL)
SELECT COALESCE(t.iso_code, y.dim_iso_code) AS iso_code,
       CASE WHEN t.iso_code IS NOT NULL AND y.dim_iso_code IS NOT NULL THEN 'continuing'
            WHEN t.iso_code IS NOT NULL THEN 'new' ELSE 'absent' END AS status
FROM t FULL OUTER JOIN y ON t.iso_code = y.dim_iso_code
"""

# One snapshot per area and day: the greatest attribute tuple, NULL lowest.
DAILY_SNAPSHOTS = """
SELECT date, iso_code, continent, location, population, population_density, median_age, gdp_per_capita, life_expectancy
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY iso_code, date ORDER BY continent DESC NULLS LAST, location DESC NULLS LAST,
         population DESC NULLS LAST, population_density DESC NULLS LAST, median_age DESC NULLS LAST,
         gdp_per_capita DESC NULLS LAST, life_expectancy DESC NULLS LAST) AS rn
  FROM country_snapshots WHERE iso_code IS NOT NULL AND date IS NOT NULL
) r WHERE rn = 1
"""

CHANGE_FLAGS = f"""
SELECT *, CASE WHEN LAG(date) OVER w IS NULL THEN 0
  WHEN continent IS DISTINCT FROM LAG(continent) OVER w OR location IS DISTINCT FROM LAG(location) OVER w
    OR population IS DISTINCT FROM LAG(population) OVER w OR population_density IS DISTINCT FROM LAG(population_density) OVER w
    OR median_age IS DISTINCT FROM LAG(median_age) OVER w OR gdp_per_capita IS DISTINCT FROM LAG(gdp_per_capita) OVER w
    OR life_expectancy IS DISTINCT FROM LAG(life_expectancy) OVER w THEN 1 ELSE 0 END AS change_flag
FROM ({DAILY_SNAPSHOTS}) d
WINDOW w AS (PARTITION BY iso_code ORDER BY date)
"""

STREAKS = f"""
SELECT *, CAST(SUM(change_flag) OVER (PARTITION BY iso_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS streak_id
FROM ({CHANGE_FLAGS}) f
"""

STREAK_VERSIONS = f"""
SELECT iso_code, ANY_VALUE(continent) AS continent, ANY_VALUE(location) AS location, ANY_VALUE(population) AS population,
       ANY_VALUE(population_density) AS population_density, ANY_VALUE(median_age) AS median_age,
       ANY_VALUE(gdp_per_capita) AS gdp_per_capita, ANY_VALUE(life_expectancy) AS life_expectancy,
       MIN(date) AS start_date, MAX(date) AS end_date, DATE '2023-01-01' AS current_year,
       iso_code || '@' || CAST(MIN(date) AS VARCHAR) AS dim_country_scd_id
FROM ({STREAKS}) s
GROUP BY iso_code, streak_id
"""

SCD_BY_STREAK = STREAK_VERSIONS

SCD_BY_VALUE = """
SELECT iso_code, continent, location, population, population_density, median_age, gdp_per_capita, life_expectancy,
       MIN(date) AS start_date, MAX(date) AS end_date, DATE '2023-01-01' AS current_year
FROM country_snapshots
GROUP BY iso_code, continent, location, population, population_density, median_age, gdp_per_capita, life_expectancy
"""

ATTRIBUTE_LAG = f"""
SELECT iso_code, date, LAG(population) OVER w AS prev_population, LAG(population_density) OVER w AS prev_population_density,
       LAG(median_age) OVER w AS prev_median_age, LAG(gdp_per_capita) OVER w AS prev_gdp_per_capita,
       LAG(life_expectancy) OVER w AS prev_life_expectancy
FROM ({DAILY_SNAPSHOTS}) d WINDOW w AS (PARTITION BY iso_code ORDER BY date)
"""

ATTRIBUTE_CHANGE_FLAGS = f"SELECT iso_code, date, change_flag FROM ({CHANGE_FLAGS}) f"

ATTRIBUTE_STREAK_IDS = f"SELECT iso_code, date, streak_id FROM ({STREAKS}) s"

DIMENSION_CHANGE_LOG = f"""
WITH l AS (
  SELECT *, LAG(date) OVER w AS pd, LAG(continent) OVER w AS p_continent, LAG(location) OVER w AS p_location,
         LAG(population) OVER w AS p_population, LAG(population_density) OVER w AS p_population_density,
         LAG(median_age) OVER w AS p_median_age, LAG(gdp_per_capita) OVER w AS p_gdp_per_capita,
         LAG(life_expectancy) OVER w AS p_life_expectancy
  FROM ({DAILY_SNAPSHOTS}) d WINDOW w AS (PARTITION BY iso_code ORDER BY date))
SELECT iso_code, date, 'continent' AS column_name, p_continent AS old_text, continent AS new_text, CAST(NULL AS DOUBLE) AS old_number, CAST(NULL AS DOUBLE) AS new_number FROM l WHERE pd IS NOT NULL AND continent IS DISTINCT FROM p_continent
UNION ALL SELECT iso_code, date, 'location', p_location, location, NULL, NULL FROM l WHERE pd IS NOT NULL AND location IS DISTINCT FROM p_location
UNION ALL SELECT iso_code, date, 'population', NULL, NULL, p_population, population FROM l WHERE pd IS NOT NULL AND population IS DISTINCT FROM p_population
UNION ALL SELECT iso_code, date, 'population_density', NULL, NULL, p_population_density, population_density FROM l WHERE pd IS NOT NULL AND population_density IS DISTINCT FROM p_population_density
UNION ALL SELECT iso_code, date, 'median_age', NULL, NULL, p_median_age, median_age FROM l WHERE pd IS NOT NULL AND median_age IS DISTINCT FROM p_median_age
UNION ALL SELECT iso_code, date, 'gdp_per_capita', NULL, NULL, p_gdp_per_capita, gdp_per_capita FROM l WHERE pd IS NOT NULL AND gdp_per_capita IS DISTINCT FROM p_gdp_per_capita
UNION ALL SELECT iso_code, date, 'life_expectancy', NULL, NULL, p_life_expectancy, life_expectancy FROM l WHERE pd IS NOT NULL AND life_expectancy IS DISTINCT FROM p_life_expectancy
"""

DIMENSION_AS_OF = f"""
SELECT iso_code, continent, location, population, population_density, median_age, gdp_per_capita, life_expectancy, start_date
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY iso_code ORDER BY start_date DESC) AS rn
      FROM ({STREAK_VERSIONS}) v WHERE start_date <= DATE '2021-06-30') r WHERE rn = 1
"""

DIMENSION_CURRENT = f"""
SELECT iso_code, continent, location, population, population_density, median_age, gdp_per_capita, life_expectancy, start_date, end_date
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY iso_code ORDER BY start_date DESC) AS rn FROM ({STREAK_VERSIONS}) v) r WHERE rn = 1
"""

# Facts with the version in force: the latest start on or before the fact day.
FACTS_WITH_VERSION = f"""
SELECT f.*, (SELECT MAX(v.start_date) FROM ({STREAK_VERSIONS}) v WHERE v.iso_code = f.dim_iso_code AND v.start_date <= f.dim_date) AS version_start_date
FROM ({CUMULATIVE_FACT_BACKFILL}) f
"""

FACT_DIMENSION_LOOKUP = f"""
SELECT fv.*, CASE WHEN version_start_date IS NULL THEN NULL ELSE dim_iso_code || '@' || CAST(version_start_date AS VARCHAR) END AS dim_iso_code_id
FROM ({FACTS_WITH_VERSION}) fv
"""

DIMENSION_OVERLAP_CHECK = f"""
WITH v AS (SELECT * FROM ({SCD_BY_VALUE}) s WHERE iso_code IS NOT NULL AND start_date IS NOT NULL),
n AS (SELECT iso_code, COUNT(*) AS versions FROM v GROUP BY iso_code),
p AS (SELECT a.iso_code, COUNT(*) AS pairs FROM v a JOIN v b ON a.iso_code = b.iso_code
      AND (a.start_date, a.end_date, a.continent, a.location, a.population, a.population_density, a.median_age, a.gdp_per_capita, a.life_expectancy)
        < (b.start_date, b.end_date, b.continent, b.location, b.population, b.population_density, b.median_age, b.gdp_per_capita, b.life_expectancy)
      AND a.start_date <= b.end_date AND b.start_date <= a.end_date GROUP BY a.iso_code)
SELECT n.iso_code, n.versions, COALESCE(p.pairs, 0) AS overlapping_pairs FROM n LEFT JOIN p ON n.iso_code = p.iso_code
"""

FACTS_WITH_ATTRIBUTES = f"""
SELECT fv.*, v.continent, v.population
FROM ({FACTS_WITH_VERSION}) fv
LEFT JOIN ({STREAK_VERSIONS}) v ON v.iso_code = fv.dim_iso_code AND v.start_date = fv.version_start_date
"""

MONTHLY_CONTINENT_SUMMARY = f"""
WITH f AS (SELECT CAST(DATE_TRUNC('month', dim_date) AS DATE) AS month, continent, dim_iso_code, m_new_cases, m_new_deaths
           FROM ({FACTS_WITH_ATTRIBUTES}) x)
SELECT month, 'continent' AS scope, continent, SUM(m_new_cases) AS new_cases, SUM(m_new_deaths) AS new_deaths,
       COUNT(DISTINCT dim_iso_code) AS areas FROM f GROUP BY month, continent
UNION ALL
SELECT month, 'all', NULL, SUM(m_new_cases), SUM(m_new_deaths), COUNT(DISTINCT dim_iso_code) FROM f GROUP BY month
"""

NEW_CASES_PIVOT_BY_CONTINENT = f"""
WITH f AS (SELECT CAST(DATE_TRUNC('month', dim_date) AS DATE) AS month, LOWER(TRIM(continent)) AS c, m_new_cases
           FROM ({FACTS_WITH_ATTRIBUTES}) x)
SELECT month,
  COALESCE(SUM(m_new_cases) FILTER (WHERE c = 'africa'), 0) AS africa,
  COALESCE(SUM(m_new_cases) FILTER (WHERE c = 'asia'), 0) AS asia,
  COALESCE(SUM(m_new_cases) FILTER (WHERE c = 'europe'), 0) AS europe,
  COALESCE(SUM(m_new_cases) FILTER (WHERE c = 'north america'), 0) AS north_america,
  COALESCE(SUM(m_new_cases) FILTER (WHERE c = 'south america'), 0) AS south_america,
  COALESCE(SUM(m_new_cases) FILTER (WHERE c = 'oceania'), 0) AS oceania,
  COALESCE(SUM(m_new_cases) FILTER (WHERE c IS NULL OR c NOT IN ('africa','asia','europe','north america','south america','oceania')), 0) AS other
FROM f GROUP BY month
"""

CASES_PER_MILLION = f"""
SELECT dim_iso_code, dim_date, m_total_cases / population * 1000000 AS cases_per_million,
       m_total_deaths / population * 1000000 AS deaths_per_million
FROM ({FACTS_WITH_ATTRIBUTES}) x WHERE population > 0
"""

TOP10_AREAS_DAILY_NEW_CASES = f"""
SELECT dim_date, CAST(rk AS INTEGER) AS rank, dim_iso_code, m_new_cases FROM (
  SELECT dim_date, dim_iso_code, m_new_cases,
         ROW_NUMBER() OVER (PARTITION BY dim_date ORDER BY m_new_cases DESC, dim_iso_code ASC) AS rk
  FROM ({CUMULATIVE_FACT_BACKFILL}) f WHERE m_new_cases IS NOT NULL) r WHERE rk <= 10
"""

CASE_FATALITY_RATIO = f"""
SELECT dim_iso_code, m_total_cases, m_total_deaths,
       CASE WHEN m_total_cases > 0 AND m_total_deaths IS NOT NULL THEN m_total_deaths / m_total_cases END AS cfr
FROM ({CUMULATIVE_FACT_BACKFILL}) f WHERE dim_date = DATE '2022-12-31'
"""

TEST_POSITIVITY_7DAY = f"""
SELECT dim_iso_code, dim_date,
  CASE WHEN SUM(m_new_tests) OVER w > 0 THEN SUM(m_new_cases) OVER w / SUM(m_new_tests) OVER w END AS positivity
FROM ({CUMULATIVE_FACT_BACKFILL}) f
WINDOW w AS (PARTITION BY dim_iso_code ORDER BY dim_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

ROLLING_7DAY_NEW_CASES = f"""
SELECT dim_iso_code, dim_date, AVG(m_new_cases) OVER w AS new_cases_7d_avg, CAST(COUNT(*) OVER w AS INTEGER) AS days_in_window
FROM ({CUMULATIVE_FACT_BACKFILL}) f
WINDOW w AS (PARTITION BY dim_iso_code ORDER BY dim_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

WEEKLY_NEW_CASES = f"""
SELECT dim_iso_code, CAST(DATE_TRUNC('week', dim_date) AS DATE) AS week_start, SUM(m_new_cases) AS new_cases,
       SUM(m_new_deaths) AS new_deaths, CAST(COUNT(*) AS INTEGER) AS days
FROM ({CUMULATIVE_FACT_BACKFILL}) f GROUP BY 1, 2
"""

PEAK_DAY_PER_AREA = f"""
SELECT dim_iso_code, dim_date AS peak_date, m_new_cases AS peak_new_cases FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dim_iso_code ORDER BY m_new_cases DESC, dim_date ASC) AS rn
  FROM ({CUMULATIVE_FACT_BACKFILL}) f WHERE m_new_cases IS NOT NULL) r WHERE rn = 1
"""

FIRST_CASE_DAY = f"""
SELECT dim_iso_code, dim_date AS first_date, m_total_cases AS first_total FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dim_iso_code ORDER BY dim_date) AS rn
  FROM ({CUMULATIVE_FACT_BACKFILL}) f WHERE m_total_cases > 0) r WHERE rn = 1
"""

DOUBLING_TIME = f"""
WITH f AS ({CUMULATIVE_FACT_BACKFILL})
SELECT a.dim_iso_code, a.dim_date,
  CAST(CASE WHEN a.m_total_cases > 0 THEN a.dim_date - (
     SELECT MAX(b.dim_date) FROM f b WHERE b.dim_iso_code = a.dim_iso_code AND b.dim_date < a.dim_date
       AND b.m_total_cases <= a.m_total_cases / 2) END AS INTEGER) AS doubling_days
FROM f a
"""

DAILY_GLOBAL_TOTALS = f"""
SELECT dim_date, COUNT(*) AS areas, SUM(m_total_cases) AS total_cases, SUM(m_new_cases) AS new_cases,
       SUM(m_total_deaths) AS total_deaths, SUM(m_new_deaths) AS new_deaths
FROM ({CUMULATIVE_FACT_BACKFILL}) f GROUP BY dim_date
"""

LATEST_AREA_SUMMARY = f"""
WITH last AS (SELECT dim_iso_code, m_total_cases, m_total_deaths FROM ({CUMULATIVE_FACT_BACKFILL}) f WHERE dim_date = DATE '2022-12-31'),
cur AS ({DIMENSION_CURRENT}),
rd AS (SELECT iso_code, MAX(date) AS last_reading FROM ({ALLOWED_READINGS}) a
       WHERE date BETWEEN DATE '2020-01-15' AND DATE '2022-12-31' GROUP BY iso_code)
SELECT last.dim_iso_code, cur.continent, cur.location, cur.population, last.m_total_cases, last.m_total_deaths, rd.last_reading,
       CASE WHEN cur.population > 0 THEN last.m_total_cases / cur.population * 1000000 END AS cases_per_million
FROM last LEFT JOIN cur ON cur.iso_code = last.dim_iso_code LEFT JOIN rd ON rd.iso_code = last.dim_iso_code
"""

REPRODUCTION_RATE_MONTHLY_STATS = f"""
SELECT iso_code, CAST(DATE_TRUNC('month', date) AS DATE) AS month, COUNT(*) AS readings,
       AVG(CAST(reproduction_rate AS DOUBLE)) AS avg_rate, MIN(CAST(reproduction_rate AS DOUBLE)) AS min_rate,
       MAX(CAST(reproduction_rate AS DOUBLE)) AS max_rate
FROM ({CLEANSED_READINGS}) c WHERE iso_code IS NOT NULL GROUP BY 1, 2
"""

STRINGENCY_CHANGE_EVENTS = f"""
WITH l AS (SELECT iso_code, date, LAG(date) OVER w IS NOT NULL AND stringency_index IS DISTINCT FROM LAG(stringency_index) OVER w AS ch
           FROM ({CLEANSED_READINGS}) c WHERE iso_code IS NOT NULL WINDOW w AS (PARTITION BY iso_code ORDER BY date))
SELECT iso_code, COUNT(*) AS readings, COUNT(*) FILTER (WHERE ch) AS changes,
       MIN(date) FILTER (WHERE ch) AS first_change, MAX(date) FILTER (WHERE ch) AS last_change
FROM l GROUP BY iso_code
"""

REPORTING_GAPS = f"""
SELECT iso_code, a + 1 AS gap_start, b - 1 AS gap_end, CAST(b - a - 1 AS INTEGER) AS gap_days FROM (
  SELECT iso_code, date AS a, LEAD(date) OVER (PARTITION BY iso_code ORDER BY date) AS b
  FROM ({CLEANSED_READINGS}) c WHERE iso_code IS NOT NULL) p WHERE b - a > 1
"""

STALE_AREAS = f"""
WITH codes AS (SELECT DISTINCT iso_code FROM allowed_codes WHERE iso_code IS NOT NULL),
last AS (SELECT iso_code, MAX(date) AS last_date FROM ({CLEANSED_READINGS}) c WHERE date <= DATE '2022-12-31' GROUP BY iso_code)
SELECT codes.iso_code, last.last_date, CAST(DATE '2022-12-31' - last.last_date AS INTEGER) AS days_since
FROM codes LEFT JOIN last ON last.iso_code = codes.iso_code
WHERE last.last_date IS NULL OR last.last_date < DATE '2022-12-31' - 13
"""

ALLOWLIST_COVERAGE = """
WITH l AS (SELECT iso_code, COUNT(*) AS n FROM allowed_codes WHERE iso_code IS NOT NULL GROUP BY 1),
o AS (SELECT iso_code, COUNT(*) AS n FROM observations WHERE iso_code IS NOT NULL GROUP BY 1)
SELECT COALESCE(l.iso_code, o.iso_code) AS iso_code, COALESCE(l.n, 0) AS listed_times, COALESCE(o.n, 0) AS observed_rows,
       CASE WHEN l.n IS NOT NULL AND o.n IS NOT NULL THEN 'both' WHEN l.n IS NOT NULL THEN 'listed_only' ELSE 'observed_only' END AS category
FROM l FULL OUTER JOIN o ON l.iso_code = o.iso_code
"""

REPORTING_CADENCE = f"""
WITH r AS (SELECT iso_code, date, date - LAG(date) OVER (PARTITION BY iso_code ORDER BY date) AS gap
           FROM ({CLEANSED_READINGS}) c WHERE iso_code IS NOT NULL),
g AS (SELECT iso_code, gap, COUNT(*) AS n FROM r WHERE gap IS NOT NULL GROUP BY 1, 2),
t AS (SELECT iso_code, gap FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY iso_code ORDER BY n DESC, gap ASC) AS rn FROM g) x WHERE rn = 1),
s AS (SELECT iso_code, COUNT(*) AS readings, MIN(date) AS first_date, MAX(date) AS last_date FROM r GROUP BY 1)
SELECT s.iso_code, s.readings, s.first_date, s.last_date, s.readings / (s.last_date - s.first_date + 1) AS coverage,
       CAST(t.gap AS INTEGER) AS typical_gap
FROM s LEFT JOIN t ON s.iso_code = t.iso_code
"""

LATE_ROW_REPORT = """
WITH r AS (SELECT iso_code, date, loaded_at, loaded_at > CAST(date + 3 AS TIMESTAMP) AT TIME ZONE 'UTC' AS late
           FROM observations WHERE iso_code IS NOT NULL AND date IS NOT NULL)
SELECT iso_code, COUNT(*) FILTER (WHERE late) AS late_rows, COUNT(*) AS rows,
       CAST(MAX(CAST(timezone('UTC', loaded_at) AS DATE) - date) FILTER (WHERE late) AS INTEGER) AS max_delay_days
FROM r GROUP BY iso_code HAVING COUNT(*) FILTER (WHERE late) > 0
"""

DUPLICATE_REPORT_SUMMARY = """
WITH d AS (SELECT iso_code, date, COUNT(*) AS n,
  COUNT(DISTINCT (total_cases, total_deaths, total_tests, icu_patients, reproduction_rate, stringency_index)) AS v
  FROM observations WHERE iso_code IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT iso_code, SUM(n) AS rows, COUNT(*) AS days, SUM(n) - COUNT(*) AS surplus_rows, COUNT(*) FILTER (WHERE v > 1) AS revised_days
FROM d GROUP BY iso_code
"""

WAREHOUSE_INTEGRITY_REPORT = """
WITH d AS (SELECT dim_iso_code, dim_date, COUNT(*) AS n, COUNT(DISTINCT (m_total_cases, m_new_cases, m_total_deaths, m_new_deaths,
  m_total_icu_patients, m_new_icu_patients, m_total_tests, m_new_tests, m_reproduction_rate, m_stringency_index)) AS v
  FROM warehouse_facts WHERE dim_iso_code IS NOT NULL AND dim_date IS NOT NULL GROUP BY 1, 2)
SELECT dim_iso_code, MIN(dim_date) AS first_date, MAX(dim_date) AS last_date, COUNT(*) AS days,
       MAX(dim_date) - MIN(dim_date) + 1 - COUNT(*) AS missing_days, SUM(n) - COUNT(*) AS surplus_rows,
       COUNT(*) FILTER (WHERE v > 1) AS conflicting_days
FROM d GROUP BY dim_iso_code
"""

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls, COUNT(DISTINCT {c}) AS distinct_values,
       MIN(CAST({c} AS DOUBLE)) AS min_value, MAX(CAST({c} AS DOUBLE)) AS max_value, AVG(CAST({c} AS DOUBLE)) AS mean_value
FROM observations"""
    for c in ("icu_patients", "stringency_index", "reproduction_rate", "total_cases", "total_deaths", "total_tests", "new_cases", "new_deaths")
)

KEY_VARIANT_REPORT = """
WITH o AS (SELECT iso_code, COUNT(*) AS n FROM observations WHERE iso_code IS NOT NULL GROUP BY 1),
l AS (SELECT iso_code, COUNT(*) AS n FROM allowed_codes WHERE iso_code IS NOT NULL GROUP BY 1),
c AS (SELECT COALESCE(o.iso_code, l.iso_code) AS raw_code, COALESCE(o.n, 0) AS observed_rows, COALESCE(l.n, 0) AS listed_rows
      FROM o FULL OUTER JOIN l ON o.iso_code = l.iso_code),
n AS (SELECT *, UPPER(REGEXP_REPLACE(raw_code, '^\\s+|\\s+$', '', 'g')) AS normalized_code FROM c)
SELECT raw_code, normalized_code, observed_rows, listed_rows FROM n
WHERE normalized_code IN (SELECT normalized_code FROM n GROUP BY 1 HAVING COUNT(*) > 1)
"""

HIGH_WATER_MARK = "SELECT MAX(date) AS mark, COUNT(*) AS rows FROM observations"


def _check_rows_sql(kind: str) -> str:
    parts = []
    if kind == "not_empty":
        for t in ("observations", "allowed_codes", "country_snapshots", "warehouse_facts"):
            parts.append(f"SELECT '{t}' AS table_name, 'not_empty' AS check_name, '' AS column_names, "
                         f"CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END AS violations FROM {t}")
    if kind == "not_null":
        for t, cols in (("observations", ("iso_code", "date", "total_cases", "total_deaths")), ("allowed_codes", ("iso_code",)),
                        ("country_snapshots", ("iso_code", "continent", "location")),
                        ("warehouse_facts", ("dim_iso_code", "dim_date", "m_total_cases", "m_total_deaths"))):
            for c in cols:
                parts.append(f"SELECT '{t}' AS table_name, 'not_null' AS check_name, '{c}' AS column_names, COUNT(*) - COUNT({c}) AS violations FROM {t}")
    if kind == "unique":
        for t, cols in (("observations", "iso_code,date"), ("allowed_codes", "iso_code"), ("country_snapshots", "iso_code,date"),
                        ("warehouse_facts", "dim_date,dim_iso_code")):
            parts.append(f"SELECT '{t}' AS table_name, 'unique' AS check_name, '{cols}' AS column_names, (SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM {t}) d) AS violations")
    if kind == "foreign_key":
        for t, c in (("observations", "iso_code"), ("country_snapshots", "iso_code"), ("warehouse_facts", "dim_iso_code")):
            parts.append(f"SELECT '{t}' AS table_name, 'foreign_key' AS check_name, '{c}->allowed_codes.iso_code' AS column_names, COUNT(*) AS violations FROM "
                         f"(SELECT DISTINCT {c} AS v FROM {t} EXCEPT SELECT iso_code FROM allowed_codes) m")
    if kind == "range":
        for t, c, lo, hi in (("observations", "total_cases", 0, None), ("observations", "total_deaths", 0, None),
                             ("observations", "total_tests", 0, None), ("observations", "reproduction_rate", 0, None),
                             ("observations", "stringency_index", 0, 100), ("country_snapshots", "median_age", 0, 100),
                             ("warehouse_facts", "m_new_cases", 0, None), ("warehouse_facts", "m_new_deaths", 0, None),
                             ("warehouse_facts", "m_total_cases", 0, None), ("warehouse_facts", "m_total_deaths", 0, None)):
            cond = f"CAST({c} AS DOUBLE) < {lo}" + (f" OR CAST({c} AS DOUBLE) > {hi}" if hi is not None else "")
            parts.append(f"SELECT '{t}' AS table_name, 'range' AS check_name, '{c}' AS column_names, COUNT(*) FILTER (WHERE {cond}) AS violations FROM {t}")
    body = " UNION ALL ".join(parts)
    return f"SELECT table_name, check_name, column_names, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM ({body}) r"


CHECK_NOT_EMPTY = _check_rows_sql("not_empty")
CHECK_NOT_NULL = _check_rows_sql("not_null")
CHECK_UNIQUE = _check_rows_sql("unique")
CHECK_FOREIGN_KEY = _check_rows_sql("foreign_key")
CHECK_RANGE = _check_rows_sql("range")
QUALITY_SUITE = " UNION ALL ".join(_check_rows_sql(k) for k in ("not_empty", "not_null", "unique", "foreign_key", "range"))

KEY_DIFFERENCE = "SELECT iso_code FROM observations EXCEPT SELECT iso_code FROM allowed_codes"

BOOTSTRAP_INGEST = "SELECT * FROM observations"

ALLOWLIST_SNAPSHOT_REFRESH = "SELECT * FROM allowed_codes"

SOURCE_DAY_EXTRACT = "SELECT * FROM observations WHERE date = DATE '2020-01-15'"

BRONZE_MERGE_LATEST = """
SELECT obs_id, iso_code, date, icu_patients, stringency_index, reproduction_rate, total_cases, total_deaths, total_tests,
       new_cases, new_deaths, location, loaded_at, source_note
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY iso_code, date ORDER BY loaded_at DESC, obs_id DESC) AS rn
      FROM observations WHERE iso_code IS NOT NULL AND date IS NOT NULL) r WHERE rn = 1
"""

OBSERVATION_QUARANTINE = """
SELECT obs_id, iso_code, date,
  CASE WHEN iso_code IS NULL THEN 'null_iso_code' WHEN date IS NULL THEN 'null_date'
       WHEN iso_code <> REGEXP_REPLACE(iso_code, '^\\s+|\\s+$', '', 'g') THEN 'untrimmed_code'
       WHEN total_cases < 0 OR total_deaths < 0 OR total_tests < 0 THEN 'negative_total'
       WHEN reproduction_rate < 0 THEN 'negative_rate' END AS reason
FROM observations
"""

FACT_CSV_EXPORT = f"SELECT * FROM ({CUMULATIVE_FACT_BACKFILL}) f WHERE dim_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31'"


GOLD_QUALITY_GATE = f"""
WITH v AS ({STREAK_VERSIONS}),
g AS ({GOLD_BUILD}),
f AS (SELECT g.*, (SELECT v.dim_country_scd_id FROM v WHERE v.iso_code = g.dim_iso_code AND v.start_date <= g.dim_date
                   ORDER BY v.start_date DESC LIMIT 1) AS dim_iso_code_id FROM g),
r AS (
  SELECT 'fact' AS table_name, 'not_empty' AS check_name, '' AS column_names, CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END AS violations FROM f
  UNION ALL SELECT 'fact', 'not_null', 'dim_iso_code', COUNT(*) - COUNT(dim_iso_code) FROM f
  UNION ALL SELECT 'fact', 'not_null', 'dim_iso_code_id', COUNT(*) - COUNT(dim_iso_code_id) FROM f
  UNION ALL SELECT 'fact', 'not_null', 'dim_date', COUNT(*) - COUNT(dim_date) FROM f
  UNION ALL SELECT 'fact', 'not_null', 'm_total_cases', COUNT(*) - COUNT(m_total_cases) FROM f
  UNION ALL SELECT 'fact', 'not_null', 'm_total_deaths', COUNT(*) - COUNT(m_total_deaths) FROM f
  UNION ALL SELECT 'fact', 'unique', 'dim_date,dim_iso_code', (SELECT COUNT(*) FROM f) - (SELECT COUNT(*) FROM (SELECT DISTINCT dim_date, dim_iso_code FROM f) d)
  UNION ALL SELECT 'fact', 'foreign_key', 'dim_iso_code_id->dimension.dim_country_scd_id', COUNT(*)
            FROM (SELECT DISTINCT dim_iso_code_id FROM f EXCEPT SELECT dim_country_scd_id FROM v) m
  UNION ALL SELECT 'fact', 'range', 'm_new_cases', COUNT(*) FILTER (WHERE m_new_cases < 0) FROM f
  UNION ALL SELECT 'fact', 'range', 'm_new_deaths', COUNT(*) FILTER (WHERE m_new_deaths < 0) FROM f
  UNION ALL SELECT 'fact', 'range', 'm_total_cases', COUNT(*) FILTER (WHERE m_total_cases < 0) FROM f
  UNION ALL SELECT 'fact', 'range', 'm_total_deaths', COUNT(*) FILTER (WHERE m_total_deaths < 0) FROM f
  UNION ALL SELECT 'dimension', 'not_empty', '', CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END FROM v
  UNION ALL SELECT 'dimension', 'not_null', 'iso_code', COUNT(*) - COUNT(iso_code) FROM v
  UNION ALL SELECT 'dimension', 'not_null', 'continent', COUNT(*) - COUNT(continent) FROM v
  UNION ALL SELECT 'dimension', 'not_null', 'location', COUNT(*) - COUNT(location) FROM v
  UNION ALL SELECT 'dimension', 'unique', 'iso_code,start_date', (SELECT COUNT(*) FROM v) - (SELECT COUNT(*) FROM (SELECT DISTINCT iso_code, start_date FROM v) d)
  UNION ALL SELECT 'dimension', 'range', 'median_age', COUNT(*) FILTER (WHERE median_age < 0 OR median_age > 100) FROM v)
SELECT table_name, check_name, column_names, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r
"""

STREAMING_BRONZE_APPEND = "SELECT * FROM observations"

STREAMING_LATEST_READING_UPSERT = BRONZE_MERGE_LATEST

STREAMING_LATE_ROW_QUARANTINE = """
SELECT obs_id, iso_code, date, loaded_at,
       CASE WHEN date IS NULL THEN 'null_date' ELSE 'too_late' END AS reason
FROM observations
WHERE date IS NULL OR loaded_at >= CAST(date + 31 AS TIMESTAMP) AT TIME ZONE 'UTC'
"""

STREAMING_DAILY_REPORT_COUNTS = """
SELECT date, COUNT(*) AS reports, COUNT(DISTINCT iso_code) AS areas
FROM observations
WHERE date IS NOT NULL AND loaded_at < CAST(date + 31 AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY date
"""

STREAMING_HOURLY_LOAD_VOLUME = """
SELECT timezone('UTC', date_trunc('hour', loaded_at)) AS window_start, COUNT(*) AS rows, COUNT(DISTINCT iso_code) AS areas
FROM observations GROUP BY 1
"""
STREAMING_RUNNING_TOTALS = CUMULATIVE_FACT_BACKFILL

FACT_VS_WAREHOUSE_RECONCILIATION = f"""
WITH r AS ({backfill("2020-01-01", "2020-01-14", None)}),
w AS (SELECT dim_iso_code, dim_date, MAX(m_total_cases) AS m_total_cases, MAX(m_total_deaths) AS m_total_deaths
      FROM warehouse_facts WHERE dim_iso_code IS NOT NULL AND dim_date BETWEEN DATE '2020-01-01' AND DATE '2020-01-14'
      GROUP BY 1, 2)
SELECT COALESCE(r.dim_iso_code, w.dim_iso_code) AS iso_code, COALESCE(r.dim_date, w.dim_date) AS dim_date,
       w.dim_iso_code IS NOT NULL AS in_warehouse, r.dim_iso_code IS NOT NULL AS in_recomputed,
       r.m_total_cases - w.m_total_cases AS diff_total_cases, r.m_total_deaths - w.m_total_deaths AS diff_total_deaths
FROM r FULL OUTER JOIN w ON r.dim_iso_code = w.dim_iso_code AND r.dim_date = w.dim_date
"""

DOWNWARD_REVISION_AUDIT = f"""
WITH f AS ({CUMULATIVE_FACT_BACKFILL}),
prev AS (SELECT dim_iso_code, dim_date + 1 AS d, m_total_cases, m_total_deaths, m_total_icu_patients, m_total_tests FROM f
         UNION ALL SELECT dim_iso_code, DATE '2020-01-15', m_total_cases, m_total_deaths, m_total_icu_patients, m_total_tests
         FROM ({published_day('2020-01-14')}) s),
rd AS (SELECT * FROM ({ALLOWED_READINGS}) a WHERE date BETWEEN DATE '2020-01-15' AND DATE '2022-12-31'),
j AS (SELECT rd.*, p.m_total_cases AS k_cases, p.m_total_deaths AS k_deaths, p.m_total_icu_patients AS k_icu, p.m_total_tests AS k_tests
      FROM rd JOIN prev p ON p.dim_iso_code = rd.iso_code AND p.d = rd.date)
SELECT iso_code, date, 'total_cases' AS column_name, total_cases AS reported, k_cases AS kept FROM j WHERE total_cases < k_cases
UNION ALL SELECT iso_code, date, 'total_deaths', total_deaths, k_deaths FROM j WHERE total_deaths < k_deaths
UNION ALL SELECT iso_code, date, 'icu_patients', icu_patients, k_icu FROM j WHERE icu_patients < k_icu
UNION ALL SELECT iso_code, date, 'total_tests', total_tests, k_tests FROM j WHERE total_tests < k_tests
"""

DAILY_REPORTING_STATUS = f"""
WITH f AS ({CUMULATIVE_FACT_BACKFILL}),
rd AS (SELECT iso_code, date FROM ({ALLOWED_READINGS}) a),
seed AS (SELECT DISTINCT dim_iso_code FROM warehouse_facts WHERE dim_date = DATE '2020-01-14' AND dim_iso_code IS NOT NULL),
firsts AS (SELECT dim_iso_code, MIN(dim_date) AS first_day FROM f GROUP BY 1),
x AS (SELECT f.dim_date, rd.iso_code IS NOT NULL AS rep,
             f.dim_date = firsts.first_day AND f.dim_iso_code NOT IN (SELECT dim_iso_code FROM seed) AS is_new
      FROM f LEFT JOIN rd ON rd.iso_code = f.dim_iso_code AND rd.date = f.dim_date
             JOIN firsts ON firsts.dim_iso_code = f.dim_iso_code)
SELECT dim_date, COUNT(*) FILTER (WHERE rep) AS reporting, COUNT(*) FILTER (WHERE NOT rep) AS carried,
       COUNT(*) FILTER (WHERE is_new) AS new_areas
FROM x GROUP BY dim_date
"""

UNMATCHED_DIMENSION_FACTS = f"""
SELECT dim_iso_code, COUNT(*) AS fact_rows, COUNT(*) FILTER (WHERE version_start_date IS NULL) AS unmatched_rows,
       MIN(dim_date) FILTER (WHERE version_start_date IS NULL) AS first_unmatched,
       MAX(dim_date) FILTER (WHERE version_start_date IS NULL) AS last_unmatched
FROM ({FACTS_WITH_VERSION}) f GROUP BY dim_iso_code HAVING COUNT(*) FILTER (WHERE version_start_date IS NULL) > 0
"""

SOURCE_INCREASE_DISCREPANCY = f"""
WITH s AS (SELECT iso_code, date, new_cases FROM (
             SELECT *, ROW_NUMBER() OVER (PARTITION BY iso_code, date ORDER BY loaded_at DESC, obs_id DESC) AS rn
             FROM observations WHERE date BETWEEN DATE '2020-01-15' AND DATE '2022-12-31') r
           WHERE rn = 1 AND iso_code IN (SELECT iso_code FROM allowed_codes WHERE iso_code IS NOT NULL))
SELECT f.dim_iso_code AS iso_code, f.dim_date AS date, s.new_cases AS source_new_cases, f.m_new_cases AS fact_new_cases,
       s.new_cases - f.m_new_cases AS difference
FROM ({CUMULATIVE_FACT_BACKFILL}) f JOIN s ON s.iso_code = f.dim_iso_code AND s.date = f.dim_date
WHERE s.new_cases IS DISTINCT FROM f.m_new_cases
"""

SNAPSHOT_GLITCHES = f"""
WITH v AS ({STREAK_VERSIONS}),
l AS (SELECT iso_code, start_date, end_date, LAG(start_date) OVER w AS previous_start_date, LEAD(start_date) OVER w AS next_start_date,
        LAG(continent) OVER w IS NOT DISTINCT FROM LEAD(continent) OVER w
        AND LAG(location) OVER w IS NOT DISTINCT FROM LEAD(location) OVER w
        AND LAG(population) OVER w IS NOT DISTINCT FROM LEAD(population) OVER w
        AND LAG(population_density) OVER w IS NOT DISTINCT FROM LEAD(population_density) OVER w
        AND LAG(median_age) OVER w IS NOT DISTINCT FROM LEAD(median_age) OVER w
        AND LAG(gdp_per_capita) OVER w IS NOT DISTINCT FROM LEAD(gdp_per_capita) OVER w
        AND LAG(life_expectancy) OVER w IS NOT DISTINCT FROM LEAD(life_expectancy) OVER w AS same
      FROM v WINDOW w AS (PARTITION BY iso_code ORDER BY start_date))
SELECT iso_code, start_date AS glitch_date, previous_start_date, next_start_date FROM l
WHERE start_date = end_date AND previous_start_date IS NOT NULL AND next_start_date IS NOT NULL AND same
"""

WAREHOUSE_COLUMN_RECONCILIATION = " UNION ALL ".join(
    f"""SELECT r.dim_iso_code AS iso_code, r.dim_date, '{c}' AS column_name, CAST(r.{c} AS DOUBLE) AS recomputed,
       CAST(w.{c} AS DOUBLE) AS published, CAST(r.{c} AS DOUBLE) - CAST(w.{c} AS DOUBLE) AS difference
FROM ({backfill("2020-01-01", "2020-01-14", None)}) r
JOIN (SELECT dim_iso_code, dim_date, MAX({c}) AS {c} FROM warehouse_facts
      WHERE dim_iso_code IS NOT NULL AND dim_date BETWEEN DATE '2020-01-01' AND DATE '2020-01-14' GROUP BY 1, 2) w
  ON r.dim_iso_code = w.dim_iso_code AND r.dim_date = w.dim_date
WHERE CAST(r.{c} AS DOUBLE) IS DISTINCT FROM CAST(w.{c} AS DOUBLE)"""
    for c in ("m_total_cases", "m_new_cases", "m_total_deaths", "m_new_deaths", "m_total_icu_patients", "m_new_icu_patients",
              "m_total_tests", "m_new_tests", "m_reproduction_rate", "m_stringency_index")
)

EPIDEMIC_WAVES = f"""
WITH f AS (
  SELECT dim_iso_code, dim_date, COALESCE(m_new_cases, 0) AS n, ROW_NUMBER() OVER (PARTITION BY dim_iso_code ORDER BY dim_date) AS rn
  FROM ({CUMULATIVE_FACT_BACKFILL}) b),
w AS (
  SELECT dim_iso_code, dim_date, n, SUM(n) OVER (PARTITION BY dim_iso_code ORDER BY dim_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS wc
  FROM f WHERE rn > 1),
h AS (
  SELECT w.dim_iso_code, w.dim_date FROM w JOIN (SELECT dim_iso_code, MAX(wc) AS top FROM w GROUP BY 1) t USING (dim_iso_code)
  WHERE top > 0 AND 10 * wc >= top),
g AS (
  SELECT *, CASE WHEN dim_date - LAG(dim_date) OVER (PARTITION BY dim_iso_code ORDER BY dim_date) <= 14 THEN 0 ELSE 1 END AS fresh FROM h),
s AS (
  SELECT dim_iso_code, wave, MIN(dim_date) AS start_date, MAX(dim_date) AS end_date
  FROM (SELECT *, SUM(fresh) OVER (PARTITION BY dim_iso_code ORDER BY dim_date) AS wave FROM g) x GROUP BY 1, 2)
SELECT s.dim_iso_code, CAST(s.wave AS INT) AS wave, s.start_date, s.end_date, SUM(w.n) AS new_cases,
       ARG_MAX(w.dim_date, (w.wc, -(w.dim_date - DATE '2000-01-01'))) AS peak_date, MAX(w.wc) AS peak_week_cases
FROM s JOIN w ON w.dim_iso_code = s.dim_iso_code AND w.dim_date BETWEEN s.start_date AND s.end_date
GROUP BY ALL
"""

TIGHTENING_EFFECT = f"""
WITH f AS (
  SELECT dim_iso_code, dim_date, m_stringency_index AS si,
         CASE WHEN ROW_NUMBER() OVER (PARTITION BY dim_iso_code ORDER BY dim_date) > 1 THEN m_new_cases END AS n
  FROM ({CUMULATIVE_FACT_BACKFILL}) b),
k AS (
  SELECT dim_iso_code, dim_date, si, LAG(si) OVER (PARTITION BY dim_iso_code ORDER BY dim_date) AS old FROM f WHERE si >= 0),
t AS (SELECT * FROM k WHERE si > old),
m AS (
  SELECT t.dim_iso_code, t.dim_date, t.old, t.si,
         CASE WHEN COUNT(f.n) FILTER (WHERE f.dim_date < t.dim_date) = 7 THEN AVG(f.n) FILTER (WHERE f.dim_date < t.dim_date) END AS b,
         CASE WHEN COUNT(f.n) FILTER (WHERE f.dim_date > t.dim_date) = 7 THEN AVG(f.n) FILTER (WHERE f.dim_date > t.dim_date) END AS a
  FROM t LEFT JOIN f ON f.dim_iso_code = t.dim_iso_code
       AND (f.dim_date BETWEEN t.dim_date - 7 AND t.dim_date - 1 OR f.dim_date BETWEEN t.dim_date + 14 AND t.dim_date + 20)
  GROUP BY ALL)
SELECT dim_iso_code, dim_date, old AS old_index, si AS new_index, b AS before_avg, a AS after_avg, CASE WHEN b > 0 THEN a / b END AS change_ratio FROM m
"""

TOTALS_BY_REPORTING_LAG = """
WITH o AS (
  SELECT iso_code, date, loaded_at, total_cases FROM observations
  WHERE date IS NOT NULL AND total_cases IS NOT NULL AND iso_code IN (SELECT iso_code FROM allowed_codes)),
d AS (SELECT CAST(UNNEST(GENERATE_SERIES(DATE '2020-01-15', DATE '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
l AS (SELECT UNNEST([1, 3, 7, 14, 30]) AS lag_days),
t AS (
  SELECT day, lag_days, iso_code, MAX(total_cases) AS final,
         MAX(total_cases) FILTER (WHERE loaded_at < CAST(day + lag_days + 1 AS TIMESTAMP) AT TIME ZONE 'UTC') AS known
  FROM d CROSS JOIN l JOIN o ON o.date <= day GROUP BY ALL)
SELECT d.day AS date, l.lag_days, COUNT(known) AS known_areas, COUNT(final) AS final_areas, COALESCE(SUM(known), 0) AS known_cases,
       COALESCE(SUM(final), 0) AS final_cases, CASE WHEN SUM(final) > 0 THEN COALESCE(SUM(known), 0) / SUM(final) END AS known_share
FROM d CROSS JOIN l LEFT JOIN t ON t.day = d.day AND t.lag_days = l.lag_days
GROUP BY d.day, l.lag_days
"""

STAR_SCHEMA_SQL_REPORT = f"""
WITH j AS (
  SELECT f.dim_date, f.dim_iso_code, f.m_total_deaths, v.population,
         CASE WHEN v.median_age BETWEEN 0 AND 100 THEN
           CASE WHEN v.median_age < 30 THEN 'under_30' WHEN v.median_age < 40 THEN '30_to_39' ELSE '40_plus' END ELSE 'unknown' END AS age_group
  FROM ({CUMULATIVE_FACT_BACKFILL}) f
  ASOF JOIN ({STREAK_VERSIONS}) v ON v.iso_code = f.dim_iso_code AND v.start_date <= f.dim_date
  WHERE DAY(f.dim_date + 1) = 1 AND f.m_total_deaths IS NOT NULL AND v.population > 0)
SELECT dim_date, age_group, COUNT(*) AS areas, SUM(m_total_deaths) AS total_deaths, SUM(population) AS population,
       SUM(m_total_deaths) / SUM(population) * 1000000 AS deaths_per_million
FROM j GROUP BY 1, 2
"""

# Daily snapshots with the nearest earlier, else the nearest later, continent and location.
FILLED_SNAPSHOTS = "SELECT s.iso_code, s.date, " + ", ".join(
    f"""COALESCE((SELECT ARG_MAX(e.{c}, e.date) FROM ({DAILY_SNAPSHOTS}) e WHERE e.iso_code = s.iso_code AND e.date <= s.date AND e.{c} IS NOT NULL),
                 (SELECT ARG_MIN(e.{c}, e.date) FROM ({DAILY_SNAPSHOTS}) e WHERE e.iso_code = s.iso_code AND e.date > s.date AND e.{c} IS NOT NULL)) AS {c}"""
    for c in ("continent", "location")
) + f", population, population_density, median_age, gdp_per_capita, life_expectancy FROM ({DAILY_SNAPSHOTS}) s"

DIMENSION_ATTRIBUTE_FILL = STREAK_VERSIONS.replace(DAILY_SNAPSHOTS, FILLED_SNAPSHOTS)


# The checks of the gate over the whole fact history, and the area alone as a second key of the dimension.
RULE_FILE_AUDIT = f"""
WITH v AS ({STREAK_VERSIONS}), f AS ({FACT_DIMENSION_LOOKUP}),
""" + GOLD_QUALITY_GATE[GOLD_QUALITY_GATE.index("r AS ("):] + """
UNION ALL
SELECT 'dimension', 'unique', 'iso_code', COUNT(*) - COUNT(DISTINCT iso_code), COUNT(*) = COUNT(DISTINCT iso_code) FROM v
"""


def _repaired_total(c: str) -> str:
    """Largest reading so far; a missing day's reading is the next day's total minus its increase."""
    return f"MAX(CASE WHEN p.dim_iso_code IS NOT NULL THEN p.m_total_{c} ELSE x.m_total_{c} - x.m_new_{c} END) OVER w AS t_{c}, p.m_new_{c} AS n_{c}"


def _repaired_pair(c: str) -> str:
    return f"t_{c} AS m_total_{c}, CASE WHEN rn = 1 THEN n_{c} ELSE t_{c} - COALESCE(LAG(t_{c}) OVER w, 0) END AS m_new_{c}"


_COUNTED = ("cases", "deaths", "icu_patients", "tests")
_GAUGES = ("m_reproduction_rate", "m_stringency_index")

WAREHOUSE_REPAIR = f"""
WITH p AS (
  SELECT dim_iso_code, dim_date, {", ".join(f"MAX(m_{k}_{c}) AS m_{k}_{c}" for c in _COUNTED for k in ("total", "new"))}, {", ".join(f"MAX({g}) AS {g}" for g in _GAUGES)}
  FROM warehouse_facts WHERE dim_iso_code IS NOT NULL AND dim_date IS NOT NULL GROUP BY 1, 2),
cal AS (
  SELECT dim_iso_code, CAST(UNNEST(GENERATE_SERIES(MIN(dim_date), (SELECT MAX(dim_date) FROM p), INTERVAL 1 DAY)) AS DATE) AS dim_date FROM p GROUP BY dim_iso_code),
t AS (
  SELECT cal.dim_iso_code, cal.dim_date, ROW_NUMBER() OVER w AS rn, {", ".join(_repaired_total(c) for c in _COUNTED)}
  FROM cal LEFT JOIN p ON p.dim_iso_code = cal.dim_iso_code AND p.dim_date = cal.dim_date
           LEFT JOIN p x ON x.dim_iso_code = cal.dim_iso_code AND x.dim_date = cal.dim_date + 1
  WINDOW w AS (PARTITION BY cal.dim_iso_code ORDER BY cal.dim_date))
SELECT r.dim_iso_code, r.dim_date, {", ".join(f"r.m_{k}_{c}" for c in _COUNTED for k in ("total", "new"))}, {", ".join(f"p.{g}" for g in _GAUGES)}
FROM (SELECT dim_iso_code, dim_date, {", ".join(_repaired_pair(c) for c in _COUNTED)} FROM t WINDOW w AS (PARTITION BY dim_iso_code ORDER BY dim_date)) r
ASOF JOIN p ON p.dim_iso_code = r.dim_iso_code AND p.dim_date <= r.dim_date
"""


# Neighbourhoods joined by row numbers instead of windows of values.
IMPLAUSIBLE_READINGS = f"""
WITH v AS (
  SELECT iso_code, date, column_name, reported, ROW_NUMBER() OVER w AS i, COUNT(*) OVER (PARTITION BY iso_code, column_name) AS n
  FROM (SELECT iso_code, date, UNNEST([
          {{'column_name': 'total_cases', 'reported': total_cases}}, {{'column_name': 'total_deaths', 'reported': total_deaths}},
          {{'column_name': 'total_tests', 'reported': total_tests}}], recursive := true) FROM ({BRONZE_MERGE_LATEST}) b)
  WHERE reported IS NOT NULL WINDOW w AS (PARTITION BY iso_code, column_name ORDER BY date)),
near AS (
  SELECT a.iso_code, a.date, a.column_name, a.reported, b.reported AS other, MEDIAN(b.reported) OVER (PARTITION BY a.iso_code, a.column_name, a.date) AS expected
  FROM v a JOIN v b ON b.iso_code = a.iso_code AND b.column_name = a.column_name AND ABS(b.i - a.i) <= LEAST(7, a.i - 1, a.n - a.i))
SELECT iso_code, date, column_name, reported, expected, MEDIAN(ABS(other - expected)) AS spread
FROM near GROUP BY ALL HAVING ABS(reported - expected) > 5 * MEDIAN(ABS(other - expected))
"""

STREAMING_FEED_SESSIONS = """
SELECT iso_code, MIN(loaded_at) AS session_start, MAX(loaded_at) AS session_end, COUNT(*) AS reports
FROM (SELECT iso_code, loaded_at, SUM(opens) OVER (PARTITION BY iso_code ORDER BY loaded_at RANGE UNBOUNDED PRECEDING) AS session
      FROM (SELECT iso_code, loaded_at, CASE WHEN loaded_at - LAG(loaded_at) OVER (PARTITION BY iso_code ORDER BY loaded_at) < INTERVAL 336 HOURS THEN 0 ELSE 1 END AS opens
            FROM observations WHERE iso_code IS NOT NULL) o) s
GROUP BY iso_code, session
"""

# Release 4 holds the facts up to 18 January 2020 and versions of the snapshots known by then.
STAR_RELEASE = f"""
WITH v AS ({STREAK_VERSIONS.replace("FROM country_snapshots WHERE", "FROM country_snapshots WHERE date <= DATE '2020-01-18' AND")}),
f AS ({backfill("2020-01-15", "2020-01-18", "2020-01-14")})
SELECT CAST(4 AS INTEGER) AS release, f.dim_iso_code, f.dim_date, f.m_total_cases, f.m_total_deaths,
       v.start_date AS version_start_date, v.end_date AS version_end_date, v.population
FROM f ASOF LEFT JOIN v ON v.iso_code = f.dim_iso_code AND v.start_date <= f.dim_date
"""
