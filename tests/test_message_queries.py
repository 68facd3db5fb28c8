"""Message queries against DuckDB reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from profilekit.plans import messages as M
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    ("average_age", M.average_age, M.AVERAGE_AGE_SQL),
    ("nationality_counts", M.nationality_counts, M.NATIONALITY_COUNTS_SQL),
    ("domain_counts", M.domain_counts, M.DOMAIN_COUNTS_SQL),
    ("domain_case_variants", M.domain_case_variants, M.DOMAIN_CASE_VARIANTS_SQL),
    ("average_age_by_day", M.average_age_by_day, M.AVERAGE_AGE_BY_DAY_SQL),
    ("nationality_counts_by_day", M.nationality_counts_by_day, M.NATIONALITY_COUNTS_BY_DAY_SQL),
    ("domain_counts_by_day", M.domain_counts_by_day, M.DOMAIN_COUNTS_BY_DAY_SQL),
    ("nationality_average_age", M.nationality_average_age, M.NATIONALITY_AVERAGE_AGE_SQL),
    ("nationality_domain_counts", M.nationality_domain_counts, M.NATIONALITY_DOMAIN_COUNTS_SQL),
    ("payload_decode", M.payload_decode, M.PAYLOAD_DECODE_SQL),
    ("profile_filter", M.profile_filter, M.PROFILE_FILTER_SQL),
    ("profile_flatten", M.profile_flatten, M.PROFILE_FLATTEN_SQL),
    ("profile_flatten_text_postcode", M.profile_flatten_text_postcode, M.PROFILE_FLATTEN_TEXT_POSTCODE_SQL),
    ("full_name", M.full_name, M.FULL_NAME_SQL),
    ("street_line", M.street_line, M.STREET_LINE_SQL),
    ("timezone_label", M.timezone_label, M.TIMEZONE_LABEL_SQL),
    ("email_domain", M.email_domain, M.EMAIL_DOMAIN_SQL),
    ("full_address", M.full_address, M.FULL_ADDRESS_SQL),
    ("age_validate", M.age_validate, M.AGE_VALIDATE_SQL),
    ("age_mismatch_by_nationality", M.age_mismatch_by_nationality, M.AGE_MISMATCH_BY_NATIONALITY_SQL),
    ("postcode_text_audit", M.postcode_text_audit, M.POSTCODE_TEXT_AUDIT_SQL),
    ("rejected_messages", M.rejected_messages, M.REJECTED_MESSAGES_SQL),
    ("required_field_completeness", M.required_field_completeness, M.REQUIRED_FIELD_COMPLETENESS_SQL),
    ("message_duplicates", M.message_duplicates, M.MESSAGE_DUPLICATES_SQL),
    ("reject_rate_by_day", M.reject_rate_by_day, M.REJECT_RATE_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_duplicates_tell_near_misses_apart(spark):
    """Equal bytes split otherwise between key and payload, null and empty keys, and null payloads are no repeats."""
    from profilekit import schema as S
    from profilekit.operators.duplicates import retried_messages

    pairs = [(b"ab", b"c"), (b"a", b"bc"), (None, b"abc"), (b"", b"abc"), (b"k", None), (b"k", None), (None, b"abc"), (b"ab", b"c")]
    rows = [{"key": k, "value": v, "topic": "t", "msg_partition": 0, "msg_offset": i} for i, (k, v) in enumerate(pairs)]
    found = retried_messages(spark.createDataFrame([*rows, rows[-1]], S.MESSAGE_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(0, 6, 2, 2), (0, 7, 0, 2)]
