"""Climate normals, anomalies, smoothed time series and long-term trends."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import climatology, series, trends
from isotherm.queries import shared_sql as sql
from isotherm.sources.snapshot import Snapshot


def monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature normals per station and calendar month."""
    return climatology.monthly_normals(Snapshot(spark, data_dir).observations())


MONTHLY_NORMALS_SQL = f"""
WITH {sql.MONTHS_CTE}
SELECT station_id, obs_month, count(*) AS year_count, avg(mean_tmp) AS normal_tmp,
       stddev_samp(mean_tmp) AS stddev_tmp, min(mean_tmp) AS coldest_tmp,
       max(mean_tmp) AS warmest_tmp
FROM months GROUP BY ALL HAVING count(*) >= 3
"""


def clipped_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sigma-clipped mean temperature per station and calendar month."""
    return climatology.clipped_climatology(Snapshot(spark, data_dir).observations())


CLIPPED_CLIMATOLOGY_SQL = f"""
WITH RECURSIVE {sql.build_days_cte("TAVG", keep_flagged=True)},
passes AS (
    SELECT station_id, obs_month, count(*) AS pool_days, list(tmp) AS kept
    FROM days GROUP BY ALL HAVING count(*) >= 20
    UNION ALL
    SELECT station_id, obs_month, pool_days,
           [tmp FOR tmp IN kept IF abs(tmp - mean) <= 3 * spread + 1e-11] AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS spread FROM passes)
    WHERE len(remaining) < len(kept)
)
SELECT station_id, obs_month, len(kept) AS kept_days, pool_days - len(kept) AS discarded_days,
       list_avg(kept) AS mean_tmp, list_stddev_samp(kept) AS stddev_tmp
FROM passes QUALIFY len(kept) = min(len(kept)) OVER (PARTITION BY station_id, obs_month)
"""


def seasonal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual harmonic to each station's daily temperatures."""
    return climatology.seasonal_cycle(Snapshot(spark, data_dir).observations())


SEASONAL_CYCLE_FIT_SQL = f"""
WITH {sql.DAYS_CTE},
waves AS (
    SELECT station_id, tmp, 2 * pi() * (obs_date - DATE '1970-01-01') / 365.25 AS x,
           cos(x) AS c, sin(x) AS s
    FROM days QUALIFY count(DISTINCT obs_month) OVER (PARTITION BY station_id) = 12
),
independent AS (
    SELECT *, c - s * regr_slope(c, s) OVER own AS c_only,
           s - c * regr_slope(s, c) OVER own AS s_only
    FROM waves WINDOW own AS (PARTITION BY station_id)
),
terms AS (
    SELECT *, regr_slope(tmp, c_only) OVER own AS cos_term,
           regr_slope(tmp, s_only) OVER own AS sin_term
    FROM independent WINDOW own AS (PARTITION BY station_id)
)
SELECT station_id, count(*) AS day_count, avg(tmp - cos_term * c - sin_term * s) AS base_tmp,
       cos_term, sin_term, sqrt(cos_term ^ 2 + sin_term ^ 2) AS amplitude,
       stddev_pop(tmp - cos_term * c - sin_term * s) AS rmse
FROM terms GROUP BY station_id, cos_term, sin_term
"""


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature anomalies relative to each station's day-of-year normal."""
    return climatology.daily_anomalies(Snapshot(spark, data_dir).observations())


DAILY_ANOMALIES_SQL = f"""
WITH {sql.DAYS_CTE},
numbered AS (SELECT *, dayofyear(make_date(2000, obs_month, day(obs_date))) AS number FROM days),
normals AS (
    SELECT station_id, (number + step + 365) % 366 + 1 AS number, count(*) AS peer_count,
           avg(tmp) AS normal_tmp
    FROM (SELECT *, unnest(range(-7, 8)) AS step FROM numbered) GROUP BY ALL
)
SELECT station_id, obs_date, tmp, peer_count, normal_tmp, tmp - normal_tmp AS anomaly_tmp
FROM numbered JOIN normals USING (station_id, number) WHERE peer_count >= 30
"""


def rolling_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's rolling mean temperature over the last 7 and 30 calendar days."""
    return series.rolling_means(Snapshot(spark, data_dir).observations())


ROLLING_MEAN_TEMPERATURE_SQL = f"""
WITH {sql.DAYS_CTE}
SELECT station_id, obs_date, tmp, avg(tmp) OVER d7 AS mean_7d, count(*) OVER d7 AS days_7d,
       avg(tmp) OVER d30 AS mean_30d, count(*) OVER d30 AS days_30d
FROM days
WINDOW d7 AS (PARTITION BY station_id ORDER BY obs_date RANGE INTERVAL 6 DAYS PRECEDING),
       d30 AS (PARTITION BY station_id ORDER BY obs_date RANGE INTERVAL 29 DAYS PRECEDING)
"""


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate gaps of up to three days in each station's daily temperatures."""
    return series.fill_gaps(Snapshot(spark, data_dir).observations())


FILL_SHORT_GAPS_SQL = f"""
WITH {sql.DAYS_CTE},
gaps AS (
    SELECT *, lead(obs_date) OVER series - obs_date AS span, lead(tmp) OVER series AS next_tmp
    FROM days WINDOW series AS (PARTITION BY station_id ORDER BY obs_date) QUALIFY span <= 4
)
SELECT station_id, obs_date, tmp, false AS filled FROM days
UNION ALL
SELECT station_id, obs_date + step::INT, tmp + (next_tmp - tmp) * step / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps)
"""


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per station and month, with year-to-date totals."""
    return series.degree_days(Snapshot(spark, data_dir).observations())


DEGREE_DAYS_SQL = f"""
WITH {sql.DAYS_CTE}
SELECT *, sum(heating) OVER so_far AS heating_to_date, sum(cooling) OVER so_far AS cooling_to_date
FROM (SELECT station_id, month_start, count(*) AS day_count,
             sum(greatest(18 - tmp, 0)) AS heating, sum(greatest(tmp - 18, 0)) AS cooling
      FROM days GROUP BY ALL)
WINDOW so_far AS (PARTITION BY station_id, year(month_start) ORDER BY month_start)
"""


def growing_season_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's growing season start, end and length, in either hemisphere."""
    snapshot = Snapshot(spark, data_dir)
    return series.growing_seasons(snapshot.observations(), snapshot.stations())


GROWING_SEASON_LENGTH_SQL = f"""
WITH {sql.DAYS_CTE}, {sql.POSITIONS_CTE},
seasonal AS (
    SELECT station_id, obs_date, tmp,
           if(lat < 0, make_date(obs_year - (obs_month < 7)::INT, 7, 1), make_date(obs_year, 1, 1))
               AS year_start
    FROM days JOIN positions USING (station_id)
),
spells AS (
    SELECT *, count(*) FILTER (tmp > 5) OVER six = 6 AS warm,
           count(*) FILTER (tmp < 5) OVER six = 6 AS cold
    FROM seasonal
    WINDOW six AS (PARTITION BY station_id, year_start ORDER BY obs_date
                   RANGE BETWEEN CURRENT ROW AND INTERVAL 5 DAYS FOLLOWING)
),
years AS (
    SELECT station_id, year_start, count(*) AS day_count, min(obs_date) FILTER (warm) AS opened,
           list(obs_date) FILTER (cold AND obs_date >= year_start + INTERVAL 6 MONTHS) AS chills,
           max(obs_date + 1) FILTER (obs_date + 1 = year_start + INTERVAL 1 YEAR) AS next_year
    FROM spells GROUP BY ALL HAVING count(*) >= 300
)
SELECT station_id, year(year_start)::INT AS season_year, day_count, opened AS first_date,
       if(opened IS NULL, NULL, closed - 1) AS last_date,
       if(opened IS NULL, 0, closed - opened)::INT AS season_days
FROM (SELECT *, coalesce(list_min([chill FOR chill IN chills IF chill > opened]),
                         next_year) AS closed FROM years)
"""


def warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's warming per decade using the outlier-robust seasonal Sen's slope."""
    return trends.warming_trends(Snapshot(spark, data_dir).observations())


WARMING_TRENDS_SQL = f"""
WITH {sql.MONTHS_CTE}
SELECT station_id, count(*) AS slope_count, min(a.obs_year) AS first_year,
       max(b.obs_year) AS last_year,
       10 * median((b.mean_tmp - a.mean_tmp) / (b.obs_year - a.obs_year)) AS trend_per_decade
FROM months a JOIN months b USING (station_id, obs_month) WHERE a.obs_year < b.obs_year
GROUP BY ALL HAVING count(*) >= 24
"""


def station_break_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the most likely change point in the mean of each station's monthly anomalies."""
    return trends.break_points(Snapshot(spark, data_dir).observations())


STATION_BREAK_POINTS_SQL = f"""
WITH {sql.ANOMALIES_CTE},
cuts AS (
    SELECT station_id, count(*) AS month_count, break_month,
           avg(anomaly) FILTER (later) - avg(anomaly) FILTER (NOT later) AS shift_tmp,
           count(*) FILTER (later) AS months_after, count(*) FILTER (NOT later) AS months_before
    FROM (SELECT station_id, cut.month_start AS break_month, other.anomaly,
                 other.month_start >= cut.month_start AS later
          FROM anomalies cut JOIN anomalies other USING (station_id))
    GROUP BY ALL HAVING month_count >= 24 AND least(months_before, months_after) >= 6
)
SELECT station_id, month_count, break_month, shift_tmp FROM cuts
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id
    ORDER BY round(shift_tmp ^ 2 * months_before * months_after, 9) DESC, break_month)
"""


def global_anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area-weighted monthly anomaly series across all stations."""
    snapshot = Snapshot(spark, data_dir)
    return trends.global_anomalies(snapshot.observations(), snapshot.stations())


GLOBAL_ANOMALY_SERIES_SQL = f"""
WITH {sql.ANOMALIES_CTE}, {sql.POSITIONS_CTE},
cells AS (
    SELECT month_start, floor(lat / 5) * 5 AS south, floor(lon / 5) * 5 AS west,
           avg(anomaly) AS anomaly, count(*) AS members
    FROM anomalies JOIN positions USING (station_id) GROUP BY ALL
)
SELECT month_start, weighted_avg(anomaly, abs(cos(radians(south + 2.5)))) AS anomaly_tmp,
       count(*) AS cell_count, sum(members)::BIGINT AS station_count
FROM cells GROUP BY ALL
"""


def national_series_with_station_offsets(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute monthly temperatures per country, adjusted for changes in station coverage."""
    return trends.national_series(Snapshot(spark, data_dir).observations())


NATIONAL_SERIES_WITH_STATION_OFFSETS_SQL = f"""
WITH RECURSIVE {sql.MONTHS_CTE},
levels AS (
    SELECT 1 AS pass, country_code, month_start, avg(mean_tmp) AS level_tmp FROM months GROUP BY ALL
    UNION ALL
    SELECT pass + 1, country_code, month_start, avg(mean_tmp - own_offset)
    FROM (SELECT *, avg(mean_tmp - level_tmp) OVER (PARTITION BY station_id) AS own_offset
          FROM months JOIN levels USING (country_code, month_start) WHERE pass < 10)
    GROUP BY ALL
)
SELECT country_code, month_start, count(*) AS station_count, avg(mean_tmp) AS plain_tmp, level_tmp
FROM months JOIN levels USING (country_code, month_start) WHERE pass = 10 GROUP BY ALL
"""
