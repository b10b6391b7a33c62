"""Jobs over the raw subscriber extract: contract rules, the quality gate,
the audit sections, numeric parsing and the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapse.contract import TELECOM
from lapse.jobs.sqlparts import CLEAN_CTE, FEATURES_CTE, TOTAL_MISSING, TOTAL_UNPARSABLE, coherence_sql, number_sql, sql_list
from lapse.operators import audit, quality
from lapse.operators.cleaning import clean_table as _clean_table
from lapse.operators.cleaning import engineer_features as _engineer_features
from lapse.operators.cleaning import parse_numeric as _parse_numeric
from lapse.session import run_dir
from lapse.sources.tables import EXTRACT, read_table, written


def _extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EXTRACT)


def check_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_schema(_extract(spark, base_dir), TELECOM)


def check_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_domains(_extract(spark, base_dir), TELECOM)


def check_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_numeric(_extract(spark, base_dir), TELECOM)


def check_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_ids(_extract(spark, base_dir), TELECOM)


def check_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_duplicate_rows(_extract(spark, base_dir))


def check_coherence(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_coherence(_extract(spark, base_dir), TELECOM)


def check_conditional_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_conditional_null(_extract(spark, base_dir), TELECOM)


def quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result of every rule, written to the working folder, and the verdict."""
    return written(quality.quality_gate(_extract(spark, base_dir), TELECOM), run_dir(spark, "quality_gate"))


def audit_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.audit_overview(_extract(spark, base_dir), TELECOM)


def audit_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.audit_types(_extract(spark, base_dir), TELECOM)


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.null_profile(_extract(spark, base_dir), TELECOM)


def missing_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which columns of the extract are missing together, before a treatment is chosen."""
    return audit.missing_patterns(_extract(spark, base_dir), TELECOM)


def audit_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.audit_domains(_extract(spark, base_dir), TELECOM)


def audit_cross_field(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.audit_cross_field(_extract(spark, base_dir), TELECOM)


def parse_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parse_numeric(_extract(spark, base_dir), "TotalCharges", TELECOM)


def clean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean_table(_extract(spark, base_dir), TELECOM)


def engineer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _engineer_features(_clean_table(_extract(spark, base_dir), TELECOM), TELECOM)


# Reference SQL (DuckDB) restating each result over the raw tables. -------

_REPEATS = (
    "count(*) - count(DISTINCT customerID) - CASE WHEN count(*) FILTER (WHERE customerID IS NULL) > 0 THEN 1 ELSE 0 END"
)
_DUPLICATES = "(SELECT count(*) FROM churn_extract) - (SELECT count(*) FROM (SELECT DISTINCT * FROM churn_extract))"

CHECK_IDS_SQL = f"""WITH t AS (
  SELECT {_REPEATS} AS repeats,
         count(*) FILTER (WHERE customerID IS NULL OR NOT regexp_full_match(customerID, '[0-9]{{4}}-[A-Z]{{5}}')) AS malformed
  FROM churn_extract)
SELECT repeats, malformed, repeats = 0 AND malformed = 0 AS passed FROM t"""

CHECK_DUPLICATE_ROWS_SQL = f"""SELECT (SELECT count(*) FROM churn_extract) AS rows, {_DUPLICATES} AS duplicate_rows,
       {_DUPLICATES} = 0 AS passed"""

CHECK_CONDITIONAL_NULL_SQL = """WITH m AS (
  SELECT TotalCharges IS NULL OR regexp_full_match(TotalCharges, '\\s*') AS missing, tenure FROM churn_extract)
SELECT count(*) FILTER (WHERE missing) AS missing_total,
       count(*) FILTER (WHERE missing AND (tenure IS NULL OR tenure <> 0)) AS disallowed,
       count(*) FILTER (WHERE missing AND (tenure IS NULL OR tenure <> 0)) = 0 AS passed
FROM m"""

_UNKNOWN = {
    "MonthlyCharges": "MonthlyCharges IS NULL OR isnan(MonthlyCharges)",
    "TotalCharges": f"{number_sql('TotalCharges')} IS NULL",
}
_PATTERN = ", ".join(f"CASE WHEN {_UNKNOWN.get(n, n + ' IS NULL')} THEN '{n}' END" for n in TELECOM.names)

MISSING_PATTERNS_SQL = f"""SELECT concat_ws(',', {_PATTERN}) AS missing, count(*) AS rows,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM churn_extract) AS pct,
       count(*) FILTER (WHERE tenure = 0) AS tenure_zero, count(*) FILTER (WHERE Churn = 'Yes') AS positives,
       CASE WHEN count(Churn) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE Churn = 'Yes') / count(Churn) END AS rate_pct,
       min(MonthlyCharges) FILTER (WHERE NOT isnan(MonthlyCharges)) AS min_monthly,
       avg(MonthlyCharges) FILTER (WHERE NOT isnan(MonthlyCharges)) AS mean_monthly,
       max(MonthlyCharges) FILTER (WHERE NOT isnan(MonthlyCharges)) AS max_monthly
FROM churn_extract GROUP BY 1"""

AUDIT_OVERVIEW_SQL = f"""SELECT (SELECT count(*) FROM churn_extract) AS rows, CAST(21 AS INTEGER) AS columns,
       {_DUPLICATES} AS duplicate_rows, (SELECT {_REPEATS} FROM churn_extract) AS repeated_ids"""

_CONTRACT_ROWS = ", ".join(f"({i + 1}, '{n}')" for i, n in enumerate(TELECOM.names))

CHECK_SCHEMA_SQL = f"""WITH expected(position, expected) AS (VALUES {_CONTRACT_ROWS}),
actual AS (SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS actual
           FROM information_schema.columns WHERE table_name = 'churn_extract')
SELECT CAST(coalesce(e.position, a.position) AS INTEGER) AS position, e.expected, a.actual,
       coalesce(e.expected = a.actual, false) AS matches
FROM expected e FULL OUTER JOIN actual a ON e.position = a.position"""

CHECK_DOMAINS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{f.name}' AS "column",
       list_sort(list_distinct(coalesce(list({f.name}) FILTER (WHERE {f.name} NOT IN ({sql_list(f.values)})), []))) AS unexpected,
       count(*) FILTER (WHERE {f.name} NOT IN ({sql_list(f.values)})) AS unexpected_rows,
       count(*) FILTER (WHERE {f.name} IS NULL) AS nulls,
       count(*) FILTER (WHERE {f.name} NOT IN ({sql_list(f.values)})) = 0 AND count(*) FILTER (WHERE {f.name} IS NULL) = 0 AS passed
FROM churn_extract"""
    for f in TELECOM.domain_fields
)


def _numeric_check(name: str, lo, hi, nullable: bool, text: bool, fractional: bool) -> str:
    if text:
        value = number_sql(name)
        unparsable = TOTAL_UNPARSABLE.replace("TotalCharges", name)
        missing = f"({TOTAL_MISSING.replace('TotalCharges', name)} OR {unparsable})"
    else:
        value = f"(CASE WHEN isnan({name}) THEN NULL ELSE {name} END)" if fractional else name
        unparsable = "false"
        missing = f"({name} IS NULL OR isnan({name}))" if fractional else f"({name} IS NULL)"
    below = f"{value} < {lo}" if lo is not None else "false"
    above = f"{value} > {hi}" if hi is not None else "false"
    missing_ok = "true" if nullable else f"count(*) FILTER (WHERE {missing}) = 0"
    return f"""SELECT '{name}' AS "column", count(*) FILTER (WHERE {unparsable}) AS unparsable,
       count(*) FILTER (WHERE {missing}) AS missing, count(*) FILTER (WHERE {below}) AS below_min,
       count(*) FILTER (WHERE {above}) AS above_max,
       count(*) FILTER (WHERE {unparsable}) = 0 AND count(*) FILTER (WHERE {below}) = 0
         AND count(*) FILTER (WHERE {above}) = 0 AND {missing_ok} AS passed
FROM churn_extract"""


CHECK_NUMERIC_SQL = "\nUNION ALL ".join(
    [
        _numeric_check("SeniorCitizen", 0, 1, False, False, False),
        _numeric_check("tenure", 0, 72, False, False, False),
        _numeric_check("MonthlyCharges", 18.25, 118.75, False, False, True),
        _numeric_check("TotalCharges", 0, None, True, True, False),
    ]
)

CHECK_COHERENCE_SQL = "\nUNION ALL ".join(
    f"""SELECT '{r.field}' AS field, '{r.depends_on}' AS depends_on, count(*) FILTER (WHERE {coherence_sql(r)}) AS violations,
       count(*) FILTER (WHERE {coherence_sql(r)}) = 0 AS passed FROM churn_extract"""
    for r in TELECOM.coherence
)

AUDIT_CROSS_FIELD_SQL = (
    "\nUNION ALL ".join(
        f"SELECT '{r.field}/{r.depends_on}' AS \"check\", count(*) FILTER (WHERE {coherence_sql(r)}) AS rows FROM churn_extract"
        for r in TELECOM.coherence
    )
    + f"""
UNION ALL SELECT 'TotalCharges missing, tenure 0', count(*) FILTER (WHERE {TOTAL_MISSING} AND tenure = 0) FROM churn_extract
UNION ALL SELECT 'TotalCharges missing, tenure not 0', count(*) FILTER (WHERE {TOTAL_MISSING} AND (tenure IS NULL OR tenure <> 0)) FROM churn_extract"""
)


def _null_count(name: str) -> str:
    if name == "TotalCharges":
        return f"{number_sql(name)} IS NULL"
    if name == "MonthlyCharges":
        return f"({name} IS NULL OR isnan({name}))"
    return f"{name} IS NULL"


NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"""SELECT '{n}' AS "column", count(*) FILTER (WHERE {_null_count(n)}) AS nulls,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE {_null_count(n)}) / count(*) END AS pct FROM churn_extract"""
    for n in TELECOM.names
)

PARSE_NUMERIC_SQL = f"SELECT customerID, TotalCharges AS raw, {number_sql('TotalCharges')} AS value FROM churn_extract"

CLEAN_TABLE_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM clean"

ENGINEER_FEATURES_SQL = f"WITH {FEATURES_CTE}\nSELECT * FROM features"

QUALITY_GATE_SQL = f"""WITH
r1 AS (SELECT count(*) FILTER (WHERE NOT matches) AS violations, bool_and(matches) AS passed FROM ({CHECK_SCHEMA_SQL})),
r2 AS (SELECT sum(unexpected_rows + nulls) AS violations, bool_and(passed) AS passed FROM ({CHECK_DOMAINS_SQL})),
r3 AS (SELECT sum(unparsable + below_min + above_max + CASE WHEN "column" = 'TotalCharges' THEN 0 ELSE missing END) AS violations,
              bool_and(passed) AS passed FROM ({CHECK_NUMERIC_SQL})),
r4 AS (SELECT repeats + malformed AS violations, passed FROM ({CHECK_IDS_SQL})),
r5 AS (SELECT duplicate_rows AS violations, passed FROM ({CHECK_DUPLICATE_ROWS_SQL})),
r6 AS (SELECT sum(violations) AS violations, bool_and(passed) AS passed FROM ({CHECK_COHERENCE_SQL})),
r7 AS (SELECT disallowed AS violations, passed FROM ({CHECK_CONDITIONAL_NULL_SQL})),
rules AS (
  SELECT 1 AS k, 'R1' AS rule, 'schema' AS name, violations, passed FROM r1
  UNION ALL SELECT 2, 'R2', 'domains', violations, passed FROM r2
  UNION ALL SELECT 3, 'R3', 'numeric', violations, passed FROM r3
  UNION ALL SELECT 4, 'R4', 'ids', violations, passed FROM r4
  UNION ALL SELECT 5, 'R5', 'duplicate_rows', violations, passed FROM r5
  UNION ALL SELECT 6, 'R6', 'coherence', violations, passed FROM r6
  UNION ALL SELECT 7, 'R7', 'conditional_null', violations, passed FROM r7)
SELECT rule, name, CAST(violations AS BIGINT) AS violations, passed FROM rules
UNION ALL
SELECT 'ALL', 'all', CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT), bool_and(passed) FROM rules"""

_KINDS = ", ".join(f"({i + 1}, '{f.name}', '{f.kind}')" for i, f in enumerate(TELECOM.fields))
_STORED = """CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
         WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END"""

# TotalCharges is the one numeric column the extract stores as text.
AUDIT_TYPES_SQL = f"""WITH kinds(position, "column", expected) AS (VALUES {_KINDS}),
stored AS (SELECT column_name AS "column", {_STORED} AS stored
           FROM information_schema.columns WHERE table_name = 'churn_extract'),
text_unparsable AS (
  SELECT 'TotalCharges' AS "column",
         count(*) FILTER (WHERE TotalCharges IS NOT NULL AND {number_sql('TotalCharges')} IS NULL) AS u
  FROM churn_extract)
SELECT k."column", k.expected, s.stored,
       CAST(CASE WHEN k.expected IN ('int', 'float') THEN CASE WHEN s.stored = 'string' THEN t.u ELSE 0 END END AS BIGINT)
         AS unparsable,
       CASE WHEN s.stored IS NULL THEN false
            WHEN k.expected IN ('id', 'target', 'category') THEN s.stored = 'string'
            WHEN k.expected = 'int' THEN s.stored IN ('bigint', 'int') OR (s.stored = 'string' AND t.u = 0)
            ELSE s.stored IN ('bigint', 'int', 'double') OR (s.stored = 'string' AND t.u = 0) END AS conforms
FROM kinds k LEFT JOIN stored s USING ("column") LEFT JOIN text_unparsable t USING ("column")"""


def _numeric_value_sql(name: str) -> str:
    if name == "TotalCharges":
        return number_sql(name)
    if name == "MonthlyCharges":
        return f"(CASE WHEN isnan({name}) THEN NULL ELSE {name} END)"
    return f"CAST({name} AS DOUBLE)"


def _domain_row(f) -> str:
    name, kind = f.name, f.kind
    if f.is_numeric:
        v = _numeric_value_sql(name)
        lo = f"coalesce(min({v}) >= {f.low}, true)" if f.low is not None else "true"
        hi = f"coalesce(max({v}) <= {f.high}, true)" if f.high is not None else "true"
        return f"""SELECT '{name}' AS "column", '{kind}' AS kind,
       count(DISTINCT CASE WHEN {v} = 0 THEN 0.0 ELSE {v} END) AS distinct_values, CAST(NULL AS VARCHAR[]) AS observed,
       min({v}) AS minimum, max({v}) AS maximum, {lo} AND {hi} AS conforms FROM churn_extract"""
    if f.is_categorical:
        return f"""SELECT '{name}' AS "column", '{kind}' AS kind, count(DISTINCT {name}) AS distinct_values,
       coalesce(list_sort(list(DISTINCT {name}) FILTER (WHERE {name} IS NOT NULL)), []) AS observed,
       CAST(NULL AS DOUBLE) AS minimum, CAST(NULL AS DOUBLE) AS maximum,
       count(*) FILTER (WHERE {name} IS NOT NULL AND {name} NOT IN ({sql_list(f.values)})) = 0 AS conforms FROM churn_extract"""
    return f"""SELECT '{name}' AS "column", '{kind}' AS kind, count(DISTINCT {name}) AS distinct_values,
       CAST(NULL AS VARCHAR[]) AS observed, CAST(NULL AS DOUBLE) AS minimum, CAST(NULL AS DOUBLE) AS maximum,
       count(*) FILTER (WHERE {name} IS NOT NULL AND NOT regexp_full_match({name}, '[0-9]{{4}}-[A-Z]{{5}}')) = 0 AS conforms
FROM churn_extract"""


AUDIT_DOMAINS_SQL = "\nUNION ALL ".join(_domain_row(f) for f in TELECOM.fields)
