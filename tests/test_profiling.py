import pytest

from lapse.jobs import profiling
from tests.oracle import assert_same

CASES = [
    ("rate_by_category", profiling.RATE_BY_CATEGORY_SQL),
    ("class_balance", profiling.CLASS_BALANCE_SQL),
    ("category_frequencies", profiling.CATEGORY_FREQUENCIES_SQL),
    ("numeric_summary", profiling.NUMERIC_SUMMARY_SQL),
    ("iqr_outliers", profiling.IQR_OUTLIERS_SQL),
    ("target_correlation", profiling.TARGET_CORRELATION_SQL),
    ("rate_by_fixed_bin", profiling.RATE_BY_FIXED_BIN_SQL),
    ("segment_rates", profiling.SEGMENT_RATES_SQL),
    ("pairwise_correlation", profiling.PAIRWISE_CORRELATION_SQL),
    ("histogram_by_class", profiling.HISTOGRAM_BY_CLASS_SQL),
    ("rate_by_quantile_bin", profiling.RATE_BY_QUANTILE_BIN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_profile_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(profiling, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_profile_matches_sql_on_odd_rows(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_same(getattr(profiling, name)(spark, odd), odd, sql)
