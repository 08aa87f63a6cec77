"""Per-record enrichment and dictionary jobs against their reference SQL."""

import pytest

from adpulse.plans import records
from conftest import assert_same, duck

CASES = [
    (records.app_dictionary_tab_job, records.APP_DICTIONARY_TAB_SQL),
    (records.app_dictionary_colon_job, records.APP_DICTIONARY_COLON_SQL),
    (records.stopword_set_job, records.STOPWORD_SET_SQL),
    (records.resolve_app_name_unknown_job, records.RESOLVE_APP_NAME_UNKNOWN_SQL),
    (records.resolve_app_name_null_job, records.RESOLVE_APP_NAME_NULL_SQL),
    (records.resolve_app_name_logged_job, records.RESOLVE_APP_NAME_LOGGED_SQL),
    (records.resolve_app_name_canonical_job, records.RESOLVE_APP_NAME_CANONICAL_SQL),
    (records.app_funnel_job, records.APP_FUNNEL_SQL),
    (records.app_funnel_lookup_job, records.APP_FUNNEL_LOOKUP_SQL),
    (records.device_codes_per_record_job, records.DEVICE_CODES_PER_RECORD_SQL),
    (records.user_key_per_record_job, records.USER_KEY_PER_RECORD_SQL),
    (records.user_aliases_per_record_job, records.USER_ALIASES_PER_RECORD_SQL),
    (records.records_without_user_job, records.RECORDS_WITHOUT_USER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_record_job_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d).sql(sql).fetchall())
