"""Contract rules R1 to R7 and the quality gate.

Row rules (domains, numeric bounds, coherence, conditional nulls) are
``count_if`` aggregates, fused into one wide aggregation per table scan.
Repeat counts (ids, whole rows) are grouped counts: Spark combines counts
per key inside each map task before the shuffle, so one hot id or one row
repeated a billion times costs one partial counter per task, not a
billion-row group.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapse.contract import TELECOM, Contract
from lapse.functions.columns import (
    count_if,
    dtype_of,
    equals,
    is_missing,
    is_unparsable,
    matches,
    numeric_value,
    row_key,
    unstack,
)


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


# R1 ---------------------------------------------------------------------

SCHEMA_RESULT = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("expected", T.StringType()),
        T.StructField("actual", T.StringType()),
        T.StructField("matches", T.BooleanType()),
    ]
)


def check_schema(df: DataFrame, contract: Contract = TELECOM) -> DataFrame:
    """One row per position: contract name, table name and whether they are
    equal. Reads only the schema, never the data."""
    expected = contract.names
    actual = df.columns
    rows = []
    for i in range(max(len(expected), len(actual))):
        e = expected[i] if i < len(expected) else None
        a = actual[i] if i < len(actual) else None
        rows.append((i + 1, e, a, e is not None and a is not None and e == a))
    return _spark(df).createDataFrame(rows, SCHEMA_RESULT)


# R2 ---------------------------------------------------------------------


def check_domains(df: DataFrame, contract: Contract = TELECOM) -> DataFrame:
    """Per closed-set column: unexpected values (sorted), rows holding
    them, null rows, and whether the column passes."""
    present = [f for f in contract.domain_fields if dtype_of(df, f.name) is not None]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in present:
        c = F.col(f.name).cast("string")
        bad = c.isNotNull() & ~c.isin(*f.values)
        aggs += [
            F.array_sort(F.collect_set(F.when(bad, c))).alias(f"{f.name}__u"),
            count_if(bad).alias(f"{f.name}__r"),
            count_if(c.isNull()).alias(f"{f.name}__n"),
        ]
    rows = []
    for f in contract.domain_fields:
        if f in present:
            u, r, n = (F.col(f"{f.name}__{k}") for k in ("u", "r", "n"))
            passed = (r == 0) & (n == 0)
        else:
            u, r, n = F.lit(None).cast("array<string>"), F.lit(None).cast("bigint"), F.lit(None).cast("bigint")
            passed = F.lit(False)
        rows.append(
            [
                F.lit(f.name).alias("column"),
                u.alias("unexpected"),
                r.cast("bigint").alias("unexpected_rows"),
                n.cast("bigint").alias("nulls"),
                passed.alias("passed"),
            ]
        )
    return unstack(df.agg(*aggs), rows)


# R3 ---------------------------------------------------------------------


def _numeric_terms(df: DataFrame, f) -> dict[str, Column]:
    """Row predicates of R3 for one present numeric column."""
    v = numeric_value(df, f.name)
    unparsable = is_unparsable(df, f.name)
    below = v < f.low if f.low is not None else F.lit(False)
    above = v > f.high if f.high is not None else F.lit(False)
    return {
        "p": unparsable,
        "m": is_missing(df, f.name) | unparsable,
        "lo": F.coalesce(below, F.lit(False)),
        "hi": F.coalesce(above, F.lit(False)),
    }


def check_numeric(df: DataFrame, contract: Contract = TELECOM) -> DataFrame:
    """Per numeric column: unparsable, missing, below-minimum and
    above-maximum counts, and whether the column passes."""
    present = [f for f in contract.numeric_fields if dtype_of(df, f.name) is not None]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in present:
        aggs += [count_if(pred).alias(f"{f.name}__{k}") for k, pred in _numeric_terms(df, f).items()]
    rows = []
    for f in contract.numeric_fields:
        if f in present:
            p, m, lo, hi = (F.col(f"{f.name}__{k}") for k in ("p", "m", "lo", "hi"))
            missing_ok = F.lit(True) if f.optional else (m == 0)
            passed = (p == 0) & (lo == 0) & (hi == 0) & missing_ok
        else:
            p = m = lo = hi = F.lit(None).cast("bigint")
            passed = F.lit(False)
        rows.append(
            [
                F.lit(f.name).alias("column"),
                p.alias("unparsable"),
                m.alias("missing"),
                lo.alias("below_min"),
                hi.alias("above_max"),
                passed.alias("passed"),
            ]
        )
    return unstack(df.agg(*aggs), rows)


# R4 ---------------------------------------------------------------------


def id_repeats(df: DataFrame, contract: Contract = TELECOM) -> DataFrame:
    """One row ``repeats``: rows minus distinct ids, null counted as one id.

    Counts are combined per id inside each task before the shuffle, so a
    single id holding a large share of the rows stays cheap."""
    per_id = df.groupBy(F.col(contract.id_column)).agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeats"))


def check_ids(df: DataFrame, contract: Contract = TELECOM) -> DataFrame:
    """Repeated ids beyond the first and ids that break the pattern."""
    idc = F.col(contract.id_column)
    malformed = df.agg(count_if(~matches(idc, contract.id_pattern)).alias("malformed"))
    return id_repeats(df, contract).crossJoin(malformed).select(
        "repeats", "malformed", ((F.col("repeats") == 0) & (F.col("malformed") == 0)).alias("passed")
    )


# R5 ---------------------------------------------------------------------


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``duplicate_rows`` (rows minus distinct rows;
    null equals null and NaN equals NaN, as in Spark's grouping).

    Only a key of each row is shuffled, not the row."""
    per_row = df.groupBy(row_key(df).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def check_duplicate_rows(df: DataFrame) -> DataFrame:
    return duplicate_rows(df).select("rows", "duplicate_rows", (F.col("duplicate_rows") == 0).alias("passed"))


# R6 ---------------------------------------------------------------------


def coherence_violation(rule) -> "F.Column":
    left = equals(F.col(rule.field), rule.not_applicable)
    right = equals(F.col(rule.depends_on), rule.off_value)
    return left != right


def check_coherence(df: DataFrame, contract: Contract = TELECOM) -> DataFrame:
    """Per dependency rule: rows whose not-applicable value disagrees with
    the service it depends on."""
    rules = [r for r in contract.coherence if dtype_of(df, r.field) is not None and dtype_of(df, r.depends_on) is not None]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [count_if(coherence_violation(r)).alias(f"r{i}") for i, r in enumerate(rules)]
    rows = []
    for r in contract.coherence:
        v = F.col(f"r{rules.index(r)}") if r in rules else F.lit(None).cast("bigint")
        rows.append(
            [
                F.lit(r.field).alias("field"),
                F.lit(r.depends_on).alias("depends_on"),
                v.alias("violations"),
                F.coalesce(v == 0, F.lit(False)).alias("passed"),
            ]
        )
    return unstack(df.agg(*aggs), rows)


# R7 ---------------------------------------------------------------------


def conditional_null_columns(df: DataFrame, contract: Contract = TELECOM):
    """(missing, disallowed) predicates of the conditional-null rule."""
    missing = is_missing(df, contract.optional_column)
    cond = numeric_value(df, contract.condition_column)
    disallowed = missing & ~F.coalesce(cond == F.lit(float(contract.condition_value)), F.lit(False))
    return missing, disallowed


def check_conditional_null(df: DataFrame, contract: Contract = TELECOM) -> DataFrame:
    """Missing optional values and those not allowed by the condition."""
    if dtype_of(df, contract.optional_column) is None or dtype_of(df, contract.condition_column) is None:
        return _spark(df).createDataFrame([(None, None, False)], "missing_total bigint, disallowed bigint, passed boolean")
    missing, disallowed = conditional_null_columns(df, contract)
    return df.agg(count_if(missing).alias("missing_total"), count_if(disallowed).alias("disallowed")).select(
        "missing_total", "disallowed", (F.col("disallowed") == 0).alias("passed")
    )


# Gate -------------------------------------------------------------------

DUPLICATE_ROWS = "duplicate_rows"
ID_REPEATS = "id_repeats"


@dataclass(frozen=True)
class Terms:
    """What a rule counts on one table.

    ``predicates`` are row conditions; each row meeting one adds a
    violation. ``measures`` name repeat counts the gate computes once for
    all rules (``duplicate_rows``, ``id_repeats``). ``constant`` adds fixed
    violations found from the schema alone. A rule is ``complete`` when
    every column it needs is present; an incomplete rule fails, and has no
    count at all when it could count nothing."""

    predicates: tuple = ()
    measures: tuple = ()
    constant: int = 0
    complete: bool = True


@dataclass(frozen=True)
class Rule:
    """A gate rule: id, name and a function giving its ``Terms``. A rule
    passes when it is complete and counts no violation."""

    rule: str
    name: str
    terms: Callable[[DataFrame, Contract], Terms]


def _schema_terms(df, contract):
    expected, actual = contract.names, df.columns
    mismatched = sum(
        1 for i in range(max(len(expected), len(actual))) if i >= len(expected) or i >= len(actual) or expected[i] != actual[i]
    )
    return Terms(constant=mismatched)


def _domain_terms(df, contract):
    present = [f for f in contract.domain_fields if dtype_of(df, f.name) is not None]
    preds = []
    for f in present:
        c = F.col(f.name).cast("string")
        preds += [c.isNotNull() & ~c.isin(*f.values), c.isNull()]
    return Terms(predicates=tuple(preds), complete=len(present) == len(contract.domain_fields))


def _numeric_terms_of_rule(df, contract):
    present = [f for f in contract.numeric_fields if dtype_of(df, f.name) is not None]
    preds = []
    for f in present:
        t = _numeric_terms(df, f)
        preds += [t["p"], t["lo"], t["hi"]] + ([] if f.optional else [t["m"]])
    return Terms(predicates=tuple(preds), complete=len(present) == len(contract.numeric_fields))


def _id_terms(df, contract):
    if dtype_of(df, contract.id_column) is None:
        return Terms(complete=False)
    return Terms(predicates=(~matches(F.col(contract.id_column), contract.id_pattern),), measures=(ID_REPEATS,))


def _duplicate_terms(df, contract):
    return Terms(measures=(DUPLICATE_ROWS,))


def _coherence_terms(df, contract):
    rules = [r for r in contract.coherence if dtype_of(df, r.field) is not None and dtype_of(df, r.depends_on) is not None]
    return Terms(predicates=tuple(coherence_violation(r) for r in rules), complete=len(rules) == len(contract.coherence))


def _conditional_terms(df, contract):
    if dtype_of(df, contract.optional_column) is None or dtype_of(df, contract.condition_column) is None:
        return Terms(complete=False)
    _, disallowed = conditional_null_columns(df, contract)
    return Terms(predicates=(disallowed,))


DEFAULT_RULES = (
    Rule("R1", "schema", _schema_terms),
    Rule("R2", "domains", _domain_terms),
    Rule("R3", "numeric", _numeric_terms_of_rule),
    Rule("R4", "ids", _id_terms),
    Rule("R5", "duplicate_rows", _duplicate_terms),
    Rule("R6", "coherence", _coherence_terms),
    Rule("R7", "conditional_null", _conditional_terms),
)


def quality_gate(df: DataFrame, contract: Contract = TELECOM, rules=DEFAULT_RULES) -> DataFrame:
    """One row per rule ``(rule, name, violations, passed)`` and a final
    ``ALL`` row (violations = failed rules) whose ``passed`` allows
    cleaning. Each rule that needs an absent column fails on its own and
    never hides the others.

    Row predicates are counted where the rows are read. Repeats need a
    shuffle, of ids and 128-bit keys of rows only (partial counts inside each
    task first, so a row repeated a billion times stays one counter per task)."""
    terms = [r.terms(df, contract) for r in rules]
    wide = df.agg(F.count("*").alias("__rows"), *[count_if(p).cast("bigint").alias(f"t{i}_{j}") for i, t in enumerate(terms) for j, p in enumerate(t.predicates)])
    if any(DUPLICATE_ROWS in t.measures for t in terms):
        wide = wide.crossJoin(duplicate_rows(df).select(DUPLICATE_ROWS))
    if any(ID_REPEATS in t.measures for t in terms):
        wide = wide.crossJoin(id_repeats(df, contract).select(F.col("repeats").alias(ID_REPEATS)))
    counts = []
    for i, t in enumerate(terms):
        parts = [F.col(f"t{i}_{j}") for j in range(len(t.predicates))] + [F.col(m) for m in t.measures]
        if not parts and not t.complete:
            counts.append(F.lit(None).cast("bigint"))
            continue
        total = F.lit(t.constant).cast("bigint")
        for c in parts:
            total = total + c
        counts.append(total)
    passed = [F.lit(t.complete) & (c == 0) if t.complete else F.lit(False) for t, c in zip(terms, counts)]
    rows = [
        [F.lit(r.rule).alias("rule"), F.lit(r.name).alias("name"), c.alias("violations"), F.coalesce(p, F.lit(False)).alias("passed")]
        for r, c, p in zip(rules, counts, passed)
    ]
    failed = F.lit(0).cast("bigint")
    for p in passed:
        failed = failed + F.when(F.coalesce(p, F.lit(False)), 0).otherwise(1)
    rows.append([F.lit("ALL").alias("rule"), F.lit("all").alias("name"), failed.alias("violations"), (failed == 0).alias("passed")])
    return unstack(wide, rows)


def gate_passed(gate: DataFrame) -> tuple[bool, list[str]]:
    """(passed, failing rule ids) of a gate result; collects at most one row
    per rule."""
    rows = gate.collect()
    failing = [r["rule"] for r in rows if r["rule"] != "ALL" and not r["passed"]]
    verdict = [r for r in rows if r["rule"] == "ALL"][0]["passed"]
    return bool(verdict), failing
