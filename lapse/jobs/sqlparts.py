"""SQL fragments for the reference queries that restate, in plain SQL over
the raw tables, what a job returns. The tests run them in DuckDB and
compare their rows with the Spark jobs' rows."""

from __future__ import annotations

from lapse.contract import PROFILED_NUMERICS, TELECOM

NUMBER_RE = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def number_sql(col: str) -> str:
    """A text column read as a plain decimal number, else NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '{NUMBER_RE}') THEN TRY_CAST(trim({col}, {WS}) AS DOUBLE) END)"


def blank_sql(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, '\\s*'))"


def clean_cte(source: str = "churn_extract", name: str = "clean", keep: str = "") -> str:
    """``name`` as clean_table over the raw rows of ``source``, led by the
    ``keep`` columns (a comma-terminated list) when given."""
    return f"""{name} AS (
  SELECT {keep}customerID, gender,
         CASE WHEN SeniorCitizen = 1 THEN 'Yes' WHEN SeniorCitizen = 0 THEN 'No' END AS SeniorCitizen,
         Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService,
         OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies,
         Contract, PaperlessBilling, PaymentMethod,
         CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
         COALESCE({number_sql('TotalCharges')}, 0.0) AS TotalCharges,
         Churn
  FROM {source})"""


def features_cte(source: str = "clean", name: str = "features") -> str:
    """``name`` as engineer_features over the clean rows of ``source``."""
    return f"""{name} AS (
  SELECT *,
    CASE WHEN tenure >= 0 AND tenure < 6 THEN '0-5' WHEN tenure >= 6 AND tenure < 12 THEN '6-11'
         WHEN tenure >= 12 AND tenure < 24 THEN '12-23' WHEN tenure >= 24 AND tenure < 36 THEN '24-35'
         WHEN tenure >= 36 AND tenure < 48 THEN '36-47' WHEN tenure >= 48 AND tenure < 60 THEN '48-59'
         WHEN tenure >= 60 AND tenure < 73 THEN '60-72' END AS tenure_bin,
    CASE WHEN tenure <= 3 THEN 'Yes' ELSE 'No' END AS is_new_client,
    CASE WHEN Contract = 'Month-to-month' THEN 'Yes' ELSE 'No' END AS is_month_to_month,
    CASE WHEN PaymentMethod = 'Electronic check' THEN 'Yes' ELSE 'No' END AS is_electronic_check,
    CASE WHEN InternetService = 'Fiber optic' THEN 'Yes' ELSE 'No' END AS is_fiber_optic,
    CAST((COALESCE(OnlineSecurity = 'No', false))::INT + (COALESCE(OnlineBackup = 'No', false))::INT
       + (COALESCE(DeviceProtection = 'No', false))::INT + (COALESCE(TechSupport = 'No', false))::INT AS INTEGER)
       AS addon_missing_count,
    CASE WHEN tenure > 0 THEN TotalCharges / tenure ELSE 0.0 END AS avg_monthly_charge_hist
  FROM {source})"""


CLEAN_CTE = clean_cte()

FEATURES_CTE = CLEAN_CTE + ",\n" + features_cte()


def long_union(source: str, columns, value_type: str = "VARCHAR", extra: str = "") -> str:
    """UNION ALL of ``(column, value[, extra])`` rows, nulls kept."""
    sep = ", " if extra else ""
    return "\n  UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST({c} AS {value_type}) AS value{sep}{extra} FROM {source}" for c in columns
    )


CATEGORICALS = list(TELECOM.profiled_categoricals)
NUMERICS = list(PROFILED_NUMERICS)


def sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def coherence_sql(rule) -> str:
    """A row violates a dependency rule when the two exact tests differ."""
    return (
        f"coalesce({rule.field} = '{rule.not_applicable}', false) <> coalesce({rule.depends_on} = '{rule.off_value}', false)"
    )


TOTAL_MISSING = "(TotalCharges IS NULL OR regexp_full_match(TotalCharges, '\\s*'))"
TOTAL_UNPARSABLE = f"(NOT {TOTAL_MISSING} AND NOT regexp_full_match(TotalCharges, '{NUMBER_RE}'))"


FEATURE_COLUMNS = ", ".join(list(TELECOM.names) + [
    "tenure_bin", "is_new_client", "is_month_to_month", "is_electronic_check", "is_fiber_optic",
    "addon_missing_count", "avg_monthly_charge_hist",
])


def _quota_ctes(prefix: str, source: str, total_expr: str) -> str:
    """CTEs sharing a quota among classes by largest remainder (positives
    first on a tie); ``{prefix}q2`` holds ``(Churn, quota)``."""
    return f"""{prefix}tot AS (SELECT count(*) AS n, {total_expr} AS q FROM {source}),
{prefix}cls AS (SELECT Churn, count(*) AS c FROM {source} GROUP BY 1),
{prefix}q1 AS (SELECT Churn, floor(q * c / n) AS base, q * c / n - floor(q * c / n) AS frac, q FROM {prefix}cls, {prefix}tot),
{prefix}q2 AS (SELECT Churn, base + CASE WHEN row_number() OVER (ORDER BY frac DESC, CASE WHEN Churn = 'Yes' THEN 0 ELSE 1 END)
                                   <= q - sum(base) OVER () THEN 1 ELSE 0 END AS quota FROM {prefix}q1)"""


SPLIT_CTE = (
    FEATURES_CTE
    + f""",
lab AS (SELECT *, md5('42:' || coalesce(customerID, '')) AS d1, md5('43:' || coalesce(customerID, '')) AS d2
        FROM features WHERE Churn IN ('Yes', 'No')),
{_quota_ctes('t', 'lab', 'ceil(0.15::DOUBLE * count(*))')},
t_ranked AS (SELECT lab.*, row_number() OVER (PARTITION BY lab.Churn ORDER BY d1) <= tq2.quota AS is_test
             FROM lab JOIN tq2 USING (Churn)),
rest AS (SELECT * FROM t_ranked WHERE NOT is_test),
{_quota_ctes('v', 'rest', 'ceil(count(*) * (0.15::DOUBLE / 0.85::DOUBLE))')},
v_ranked AS (SELECT rest.*, row_number() OVER (PARTITION BY rest.Churn ORDER BY d2) <= vq2.quota AS is_val
             FROM rest JOIN vq2 USING (Churn)),
splitrows AS (
  SELECT {FEATURE_COLUMNS}, 'test' AS split FROM t_ranked WHERE is_test
  UNION ALL
  SELECT {FEATURE_COLUMNS}, CASE WHEN is_val THEN 'validation' ELSE 'train' END AS split FROM v_ranked)"""
)


def metric_ctes(source: str, prefix: str = "m") -> str:
    """CTEs computing every metric from ``source(s double, y int)``; the last
    one, ``{prefix}_all``, has one row with all metric columns."""
    return f"""{prefix}_g AS (SELECT s, sum(y)::DOUBLE AS pos, (count(*) - sum(y))::DOUBLE AS neg FROM {source} GROUP BY s),
{prefix}_c AS (SELECT pos, neg,
                 sum(pos) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
                 sum(neg) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp FROM {prefix}_g),
{prefix}_r AS (SELECT coalesce(sum(pos), 0) AS p, coalesce(sum(neg), 0) AS n, sum(neg * (tp - pos / 2.0)) AS roc,
                      sum(CASE WHEN tp + fp > 0 THEN pos * tp / (tp + fp) ELSE 0 END) AS ap FROM {prefix}_c),
{prefix}_k AS (SELECT count(*) FILTER (WHERE s >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE s >= 0.5 AND y = 0) AS fp,
                      count(*) FILTER (WHERE s < 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE s < 0.5 AND y = 0) AS tn FROM {source}),
{prefix}_all AS (
  SELECT CAST(p + n AS BIGINT) AS rows, CAST(p AS BIGINT) AS positives,
         CASE WHEN p > 0 AND n > 0 THEN roc / (p * n) END AS auc_roc,
         CASE WHEN p > 0 THEN ap / p END AS auc_pr,
         CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall_pos,
         CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision_pos,
         CASE WHEN tp + fn > 0 AND tp + fp > 0 AND tp > 0
              THEN 2.0 * (tp::DOUBLE / (tp + fp)) * (tp::DOUBLE / (tp + fn)) / ((tp::DOUBLE / (tp + fp)) + (tp::DOUBLE / (tp + fn)))
              ELSE 0.0 END AS f1_pos,
         CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn)::DOUBLE / (tp + fp + fn + tn) ELSE 0.0 END AS accuracy,
         CAST(tp AS BIGINT) AS true_positive, CAST(fp AS BIGINT) AS false_positive,
         CAST(fn AS BIGINT) AS false_negative, CAST(tn AS BIGINT) AS true_negative
  FROM {prefix}_r, {prefix}_k)"""


LABELLED_STORE_CTE = """latest AS (
  SELECT customerID, churned FROM (
    SELECT customerID, churned,
           row_number() OVER (PARTITION BY customerID ORDER BY observed_at DESC, outcome_id DESC) AS rn
    FROM churn_outcomes WHERE churned IN ('Yes', 'No')) WHERE rn = 1),
labelled AS (
  SELECT CAST(p.churn_prob AS DOUBLE) AS s, CASE WHEN l.churned = 'Yes' THEN 1 ELSE 0 END AS y
  FROM prediction_store p JOIN latest l ON p.customer_id = l.customerID)"""

# The fixed test scorer's inputs and logit, as SQL over feature rows.
S0_INPUTS = (
    ("is_month_to_month", "CASE WHEN is_month_to_month = 'Yes' THEN 1.0 ELSE 0.0 END", 1.1),
    ("is_fiber_optic", "CASE WHEN is_fiber_optic = 'Yes' THEN 1.0 ELSE 0.0 END", 0.7),
    ("is_electronic_check", "CASE WHEN is_electronic_check = 'Yes' THEN 1.0 ELSE 0.0 END", 0.5),
    ("tenure", "coalesce(CAST(tenure AS DOUBLE), 0.0)", -0.035),
    ("MonthlyCharges", "coalesce(CAST(MonthlyCharges AS DOUBLE), 0.0)", 0.012),
)
S0_LOGIT = "(-1.5 + " + " + ".join(f"({w}) * ({e})" for _, e, w in S0_INPUTS) + ")"


REQUEST_FIELDS = [f for f in TELECOM.fields if f.name != TELECOM.target]


def _request_ok(f) -> str:
    """SQL truth of one request field's rule over ``s_<name>`` (the field's
    text) and ``x_<name>`` (that text read as a number)."""
    s, x = f"s_{f.name}", f"x_{f.name}"
    if f.kind == "id":
        return f"coalesce({s} IS NOT NULL AND t_{f.name} = 'VARCHAR' AND length({s}) > 0, false)"
    if f.is_categorical:
        return f"coalesce({s} IN ({sql_list(f.values)}), false)"
    rules = [f"{x} IS NOT NULL"]
    if f.kind == "int":
        rules.append(f"{x} = floor({x})")
    if f.low is not None:
        rules.append(f"{x} >= {f.low}")
    if f.high is not None:
        rules.append(f"{x} <= {f.high}")
    core = " AND ".join(rules)
    return f"coalesce({s} IS NULL OR ({core}), false)" if f.optional else f"coalesce({s} IS NOT NULL AND {core}, false)"


_TEXTS = ",\n         ".join(
    [f"json_extract_string(po, '$.{f.name}') AS s_{f.name}" for f in REQUEST_FIELDS]
    + [f"json_type(po, '$.{f.name}') AS t_{f.name}" for f in REQUEST_FIELDS if f.kind == "id"]
)
_NUMBERS = ",\n         ".join(f"{number_sql('s_' + f.name)} AS x_{f.name}" for f in REQUEST_FIELDS if f.is_numeric)
_FAILED = ", ".join(f"CASE WHEN NOT {_request_ok(f)} THEN '{f.name}' END" for f in REQUEST_FIELDS)

# Every delivery with its parsed fields and error_fields; broken JSON is
# kept out of the JSON functions, which reject it.
VALIDATED_CTE = f"""req AS (
  SELECT request_id, received_at, sent_at, channel, payload, CASE WHEN json_valid(payload) THEN payload END AS pv
  FROM scoring_requests),
obj AS (SELECT *, CASE WHEN json_type(pv) = 'OBJECT' THEN pv END AS po FROM req),
texts AS (
  SELECT *, json_keys(po) AS keys,
         {_TEXTS}
  FROM obj),
nums AS (
  SELECT *,
         {_NUMBERS}
  FROM texts),
found AS (
  SELECT *, list_sort(list_distinct(
           list_filter(coalesce(keys, []), lambda k: k NOT IN ({sql_list([f.name for f in REQUEST_FIELDS])}))
           || list_filter([{_FAILED}], lambda e: e IS NOT NULL))) AS found
  FROM nums),
validated AS (
  SELECT *,
         CASE WHEN po IS NULL THEN ['_payload']
              WHEN len(found) = 0 AND x_tenure <> 0 AND s_TotalCharges IS NULL THEN ['TotalCharges']
              ELSE found END AS error_fields
  FROM found),
valid_firsts AS (
  SELECT * FROM validated
  QUALIFY row_number() OVER (PARTITION BY request_id
                             ORDER BY received_at, sent_at NULLS FIRST, channel NULLS FIRST, payload NULLS FIRST) = 1
      AND len(error_fields) = 0)"""


def _request_raw_column(f) -> str:
    if f.kind == "int":
        return f"CAST(x_{f.name} AS BIGINT) AS {f.name}"
    if f.kind == "float" and not f.optional:
        return f"x_{f.name} AS {f.name}"
    # Text fields, and the optional total kept as its text (the cleaning
    # step reads it as a number).
    return f"s_{f.name} AS {f.name}"


# Feature rows of the first valid delivery of each request.
REQUEST_FEATURES_CTE = (
    VALIDATED_CTE
    + f""",
request_raw AS (
  SELECT request_id, received_at, {", ".join(_request_raw_column(f) for f in REQUEST_FIELDS)}, CAST(NULL AS VARCHAR) AS Churn
  FROM valid_firsts),
{clean_cte("request_raw", "request_clean", "request_id, received_at, ")},
{features_cte("request_clean", "request_features")}"""
)


def psi_query(feature: str, reference: str, current: str) -> str:
    """One row ``(feature, reference_rows, current_rows, psi)``; ``reference``
    and ``current`` are queries giving the values as ``v``."""
    deciles = "[" + ", ".join(str(i / 10) for i in range(11)) + "]"
    return f"""WITH ref AS (SELECT CAST(v AS DOUBLE) AS v FROM ({reference}) WHERE v IS NOT NULL AND NOT isnan(CAST(v AS DOUBLE))),
cur AS (SELECT CAST(v AS DOUBLE) AS v FROM ({current}) WHERE v IS NOT NULL AND NOT isnan(CAST(v AS DOUBLE))),
e AS (SELECT list_sort(list_distinct(quantile_cont(v, {deciles}))) AS edges FROM ref),
ks AS (SELECT unnest(range(1, len(edges))) AS k, edges FROM e),
b AS (SELECT CASE WHEN k = 1 THEN '-inf'::DOUBLE ELSE edges[k] END AS lo,
             CASE WHEN k = len(edges) - 1 THEN 'inf'::DOUBLE ELSE edges[k + 1] END AS hi FROM ks),
terms AS (SELECT (SELECT count(*) FROM ref WHERE v >= lo AND v < hi) / (SELECT count(*) FROM ref) + 1e-6 AS r,
                 (SELECT count(*) FROM cur WHERE v >= lo AND v < hi) / (SELECT count(*) FROM cur) + 1e-6 AS c FROM b)
SELECT '{feature}' AS feature, (SELECT count(*) FROM ref) AS reference_rows, (SELECT count(*) FROM cur) AS current_rows,
       CASE WHEN (SELECT len(edges) FROM e) = 1
            THEN CASE WHEN (SELECT edges[1] FROM e) = (SELECT min(v) FROM cur) THEN 0.0 ELSE 0.5 END
            ELSE (SELECT sum((r - c) * ln(r / c)) FROM terms) END AS psi"""


def shift_query(feature: str, reference: str, current: str) -> str:
    """One row ``(feature, values, shift)``; ``reference`` and ``current``
    are queries giving the values as ``v``."""
    return f"""WITH rs AS (SELECT CAST(v AS VARCHAR) AS v, count(*) / sum(count(*)) OVER () AS share FROM ({reference})
            WHERE v IS NOT NULL GROUP BY 1),
cs AS (SELECT CAST(v AS VARCHAR) AS v, count(*) / sum(count(*)) OVER () AS share FROM ({current}) WHERE v IS NOT NULL GROUP BY 1),
u AS (SELECT coalesce(rs.share, 0) AS r, coalesce(cs.share, 0) AS c FROM rs FULL OUTER JOIN cs ON rs.v = cs.v)
SELECT '{feature}' AS feature, CAST(count(*) AS INTEGER) AS "values", coalesce(max(abs(r - c)), 0.0) AS shift FROM u"""


def graded(value: str, warn: float, alert: float) -> str:
    return f"CASE WHEN {value} >= {alert} THEN 'alert' WHEN {value} >= {warn} THEN 'warn' ELSE 'ok' END"
