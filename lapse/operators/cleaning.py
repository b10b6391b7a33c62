"""Numeric parsing, cleaning and feature derivation.

All three are single projections: no shuffle, and they run unchanged on
streaming DataFrames, so training and online scoring share the exact same
code path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.contract import (
    ADDONS_COUNTED,
    NEW_CLIENT_MAX_TENURE,
    TELECOM,
    TENURE_EDGES,
    TENURE_LABELS,
    Contract,
)
from lapse.functions.columns import dtype_of, equals, is_text, numeric_value, yes_no


def parse_numeric(df: DataFrame, column: str = "TotalCharges", contract: Contract = TELECOM) -> DataFrame:
    """Id, the stored text and its value as a double (null when the text is
    not a plain decimal number)."""
    return df.select(
        F.col(contract.id_column),
        F.col(column).cast("string").alias("raw"),
        numeric_value(df, column).alias("value"),
    )


def _integer(df: DataFrame, name: str):
    if is_text(dtype_of(df, name)):
        return numeric_value(df, name).try_cast("bigint")
    return F.col(name).cast("bigint")


def clean_table(df: DataFrame, contract: Contract = TELECOM, keep=()) -> DataFrame:
    """Typed clean table: the optional numeric filled with 0.0, the senior
    flag recoded to No/Yes, NaN charges to null. Rows, column order and
    every other value are kept as they are; ``keep`` columns lead."""
    out = [F.col(k) for k in keep]
    for f in contract.fields:
        name = f.name
        if dtype_of(df, name) is None:
            raise ValueError(f"column {name} is missing from the input")
        if name == "SeniorCitizen":
            v = numeric_value(df, name)
            clean = F.col(name).cast("string")
            col = F.when(v == 1, F.lit("Yes")).when(v == 0, F.lit("No")).when(clean.isin("Yes", "No"), clean)
        elif f.optional and f.is_numeric:
            col = F.coalesce(numeric_value(df, name), F.lit(0.0))
        elif f.kind == "float":
            col = numeric_value(df, name)
        elif f.kind == "int":
            col = _integer(df, name)
        else:
            col = F.col(name).cast("string")
        out.append(col.alias(name))
    return df.select(*out)


def tenure_band(tenure) -> tuple:
    """(label, band number) of the left-closed tenure bands; null outside."""
    label = None
    band = None
    for i, lab in enumerate(TENURE_LABELS):
        cond = (tenure >= TENURE_EDGES[i]) & (tenure < TENURE_EDGES[i + 1])
        label = F.when(cond, F.lit(lab)) if label is None else label.when(cond, F.lit(lab))
        band = F.when(cond, F.lit(i + 1)) if band is None else band.when(cond, F.lit(i + 1))
    return label, band


def feature_columns(contract: Contract = TELECOM) -> dict:
    """The seven derived features as named column expressions, in order."""
    tenure = F.col("tenure")
    label, _ = tenure_band(tenure)
    addons = [equals(F.col(a), "No").cast("int") for a in ADDONS_COUNTED]
    addon_count = addons[0]
    for a in addons[1:]:
        addon_count = addon_count + a
    return {
        "tenure_bin": label,
        "is_new_client": yes_no(tenure <= NEW_CLIENT_MAX_TENURE),
        "is_month_to_month": yes_no(F.col("Contract") == "Month-to-month"),
        "is_electronic_check": yes_no(F.col("PaymentMethod") == "Electronic check"),
        "is_fiber_optic": yes_no(F.col("InternetService") == "Fiber optic"),
        "addon_missing_count": addon_count.cast("int"),
        "avg_monthly_charge_hist": F.when(tenure > 0, F.col("TotalCharges") / tenure).otherwise(F.lit(0.0)),
    }


def engineer_features(clean: DataFrame, contract: Contract = TELECOM, keep=()) -> DataFrame:
    """Append the seven derived features after the contract columns;
    ``keep`` columns lead."""
    feats = feature_columns(contract)
    return clean.select(*[F.col(k) for k in keep], *[F.col(n) for n in contract.names], *[c.alias(n) for n, c in feats.items()])


def check_column_set(df: DataFrame, contract: Contract = TELECOM) -> None:
    """Fail unless the input holds exactly the contract's column names."""
    have = set(df.columns)
    want = set(contract.names)
    if have != want:
        missing = sorted(want - have)
        extra = sorted(have - want)
        raise ValueError(f"input columns differ from the contract: missing {missing}, unexpected {extra}")
