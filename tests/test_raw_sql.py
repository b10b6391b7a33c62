import pytest

from lapse.jobs import raw
from tests.oracle import assert_same

CASES = [
    ("check_ids", raw.CHECK_IDS_SQL),
    ("check_duplicate_rows", raw.CHECK_DUPLICATE_ROWS_SQL),
    ("check_conditional_null", raw.CHECK_CONDITIONAL_NULL_SQL),
    ("audit_overview", raw.AUDIT_OVERVIEW_SQL),
    ("check_schema", raw.CHECK_SCHEMA_SQL),
    ("check_domains", raw.CHECK_DOMAINS_SQL),
    ("check_numeric", raw.CHECK_NUMERIC_SQL),
    ("check_coherence", raw.CHECK_COHERENCE_SQL),
    ("audit_cross_field", raw.AUDIT_CROSS_FIELD_SQL),
    ("null_profile", raw.NULL_PROFILE_SQL),
    ("missing_patterns", raw.MISSING_PATTERNS_SQL),
    ("parse_numeric", raw.PARSE_NUMERIC_SQL),
    ("clean_table", raw.CLEAN_TABLE_SQL),
    ("engineer_features", raw.ENGINEER_FEATURES_SQL),
    ("quality_gate", raw.QUALITY_GATE_SQL),
    ("audit_types", raw.AUDIT_TYPES_SQL),
    ("audit_domains", raw.AUDIT_DOMAINS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_jobs_match_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_same(getattr(raw, name)(spark, base), base, sql)
