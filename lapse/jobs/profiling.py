"""Profiling jobs over the subscriber extract.

Each job takes a session and the folder holding the tables, reads what it
needs and returns the result as a DataFrame (nothing is collected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapse.contract import NUMERIC_INPUTS, TELECOM
from lapse.jobs.sqlparts import CATEGORICALS, CLEAN_CTE, FEATURES_CTE, NUMERICS, long_union
from lapse.operators import profile
from lapse.operators.cleaning import clean_table, engineer_features
from lapse.sources.tables import EXTRACT, read_table


def clean_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_table(read_table(spark, base_dir, EXTRACT), TELECOM)


def feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return engineer_features(clean_extract(spark, base_dir), TELECOM)


def rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which subscriber segments churn most: churn rate per category value."""
    return profile.rate_by_category(clean_extract(spark, base_dir))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.class_balance(clean_extract(spark, base_dir))


def category_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.category_frequencies(clean_extract(spark, base_dir))


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.numeric_summary(clean_extract(spark, base_dir))


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.iqr_outliers(clean_extract(spark, base_dir))


def target_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.target_correlation(clean_extract(spark, base_dir))


def rate_by_quantile_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.rate_by_quantile_bin(clean_extract(spark, base_dir))


def rate_by_fixed_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.rate_by_fixed_bin(feature_rows(spark, base_dir))


def segment_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.segment_rates(clean_extract(spark, base_dir))


def pairwise_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.pairwise_correlation(feature_rows(spark, base_dir), NUMERIC_INPUTS)


def histogram_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.histogram_by_class(clean_extract(spark, base_dir))


# Reference SQL (DuckDB) restating each result over the raw tables. -------

RATE_BY_CATEGORY_SQL = f"""WITH {CLEAN_CTE},
long AS ({long_union('clean', CATEGORICALS, extra='Churn')})
SELECT "column", value, count(Churn) AS rows,
       count(*) FILTER (WHERE Churn = 'Yes') AS positives,
       CASE WHEN count(Churn) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE Churn = 'Yes') / count(Churn) END AS rate_pct
FROM long WHERE value IS NOT NULL GROUP BY 1, 2"""

CLASS_BALANCE_SQL = f"""WITH {CLEAN_CTE},
c AS (SELECT Churn AS churn, count(*) AS rows FROM clean WHERE Churn IS NOT NULL GROUP BY 1)
SELECT churn, rows, 100.0::DOUBLE * rows / sum(rows) OVER () AS pct,
       (SELECT CASE WHEN max(rows) FILTER (WHERE churn = 'Yes') > 0
               THEN coalesce(max(rows) FILTER (WHERE churn = 'No'), 0)::DOUBLE / max(rows) FILTER (WHERE churn = 'Yes') END FROM c) AS neg_pos_ratio
FROM c"""

CATEGORY_FREQUENCIES_SQL = f"""WITH {CLEAN_CTE},
long AS ({long_union('clean', CATEGORICALS)}),
g AS (SELECT "column", value, count(*) AS rows FROM long GROUP BY 1, 2)
SELECT "column", value, rows, 100.0::DOUBLE * rows / sum(rows) OVER (PARTITION BY "column") AS pct,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM g"""

NUMERIC_SUMMARY_SQL = f"""WITH {CLEAN_CTE},
long AS ({long_union('clean', NUMERICS, 'DOUBLE')})
SELECT "column", count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM long GROUP BY 1"""

IQR_OUTLIERS_SQL = f"""WITH {CLEAN_CTE},
long AS ({long_union('clean', NUMERICS, 'DOUBLE')}),
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY 1),
f AS (SELECT "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f."column", q1, q3, lower, upper,
       count(l.value) FILTER (WHERE l.value < lower OR l.value > upper) AS outliers
FROM f LEFT JOIN long l ON l."column" = f."column" GROUP BY 1, 2, 3, 4, 5"""

TARGET_CORRELATION_SQL = f"""WITH {CLEAN_CTE},
long AS ({long_union("clean WHERE Churn IN ('Yes', 'No')", NUMERICS, 'DOUBLE', "CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END AS y")})
SELECT "column", count(value) AS n,
       CASE WHEN count(value) >= 2 AND stddev_pop(value) > 0 AND stddev_pop(y) FILTER (WHERE value IS NOT NULL) > 0
            THEN corr(value, y) END AS r
FROM long GROUP BY 1"""

RATE_BY_FIXED_BIN_SQL = f"""WITH {FEATURES_CTE}
SELECT tenure_bin,
       CAST(list_position(['0-5', '6-11', '12-23', '24-35', '36-47', '48-59', '60-72'], tenure_bin) AS INTEGER) AS band,
       count(Churn) AS rows, count(*) FILTER (WHERE Churn = 'Yes') AS positives,
       CASE WHEN count(Churn) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE Churn = 'Yes') / count(Churn) END AS rate_pct
FROM features WHERE tenure_bin IS NOT NULL GROUP BY 1"""

SEGMENT_RATES_SQL = f"""WITH {CLEAN_CTE},
seg AS (
  SELECT 'tenure <= 3' AS segment, coalesce(tenure <= 3, false) AS hit, coalesce(Churn = 'Yes', false) AS yes FROM clean
  UNION ALL SELECT 'tenure >= 60', coalesce(tenure >= 60, false), coalesce(Churn = 'Yes', false) FROM clean
  UNION ALL SELECT 'Contract = ' || Contract, true, coalesce(Churn = 'Yes', false) FROM clean WHERE Contract IS NOT NULL
  UNION ALL SELECT 'PaymentMethod = ' || PaymentMethod, true, coalesce(Churn = 'Yes', false) FROM clean WHERE PaymentMethod IS NOT NULL
  UNION ALL SELECT 'InternetService = ' || InternetService, true, coalesce(Churn = 'Yes', false) FROM clean WHERE InternetService IS NOT NULL
  UNION ALL SELECT 'SeniorCitizen = ' || SeniorCitizen, true, coalesce(Churn = 'Yes', false) FROM clean WHERE SeniorCitizen IS NOT NULL)
SELECT segment, count(*) FILTER (WHERE hit) AS rows,
       CASE WHEN count(*) FILTER (WHERE hit) > 0
            THEN 100.0::DOUBLE * count(*) FILTER (WHERE hit AND yes) / count(*) FILTER (WHERE hit) END AS rate_pct
FROM seg GROUP BY 1"""

_PAIRS = [(a, b) for i, a in enumerate(NUMERIC_INPUTS) for b in NUMERIC_INPUTS[i + 1 :]]
PAIRWISE_CORRELATION_SQL = (
    f"WITH {FEATURES_CTE}\n"
    + "\nUNION ALL ".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN corr({a}, {b}) END AS r
FROM features WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a, b in _PAIRS
    )
)

HISTOGRAM_BY_CLASS_SQL = f"""WITH {CLEAN_CTE},
long AS ({long_union("clean WHERE Churn IN ('Yes', 'No')", NUMERICS, 'DOUBLE', 'Churn AS churn')}),
v AS (SELECT * FROM long WHERE value IS NOT NULL),
r AS (SELECT "column", churn, min(value) AS lo, (max(value) - min(value)) / 40.0 AS w FROM v GROUP BY 1, 2),
b AS (SELECT v."column", v.churn, r.lo, r.w,
             CAST(CASE WHEN r.w = 0 THEN 1 ELSE least(CAST(floor((v.value - r.lo) / r.w) AS INTEGER) + 1, 40) END AS INTEGER) AS bin
      FROM v JOIN r USING ("column", churn))
SELECT "column", churn, bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper, count(*) AS rows
FROM b GROUP BY "column", churn, bin, lo, w"""

RATE_BY_QUANTILE_BIN_SQL = f"""WITH {CLEAN_CTE},
long AS ({long_union('clean', NUMERICS, 'DOUBLE', 'Churn')}),
v AS (SELECT * FROM long WHERE value IS NOT NULL),
s AS (SELECT "column", count(*) AS n, count(DISTINCT value) AS nd,
             list_sort(list_distinct(quantile_cont(value, [0, 0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875, 1]))) AS edges
      FROM v GROUP BY 1),
small AS (SELECT v."column", CAST(dense_rank() OVER (PARTITION BY v."column" ORDER BY v.value) AS INTEGER) AS bin,
                 v.value AS lower, v.value AS upper, v.Churn
          FROM v JOIN s USING ("column") WHERE s.nd <= 8 OR s.n <= 8),
big AS (SELECT v."column", CAST(greatest(1, len(list_filter(s.edges, lambda e: e < v.value))) AS INTEGER) AS bin, s.edges, v.Churn
        FROM v JOIN s USING ("column") WHERE NOT (s.nd <= 8 OR s.n <= 8)),
allb AS (SELECT "column", bin, lower, upper, Churn FROM small
         UNION ALL SELECT "column", bin, edges[bin], edges[bin + 1], Churn FROM big)
SELECT "column", bin, lower, upper, count(Churn) AS rows, count(*) FILTER (WHERE Churn = 'Yes') AS positives,
       CASE WHEN count(Churn) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE Churn = 'Yes') / count(Churn) END AS rate_pct
FROM allb GROUP BY 1, 2, 3, 4"""
