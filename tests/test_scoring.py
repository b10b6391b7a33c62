import math

import pytest
from pyspark.sql import functions as F
from lapse.operators.cleaning import clean_table, engineer_features, parse_numeric


def test_parse_numeric_cases(spark):
    texts = [None, "", "  ", "abc", "N/A", "NaN", "Infinity", "1d", "-15.5", " 12 ", ".5", "1e3", "1."]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "customerID string, TotalCharges string")
    got = [r["value"] for r in parse_numeric(df).orderBy(F.col("customerID").cast("int")).collect()]
    assert got == [None, None, None, None, None, None, None, None, -15.5, 12.0, 0.5, 1000.0, 1.0]
