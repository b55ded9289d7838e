import pytest
from helpers import assert_same_rows, data_dir, duck_for

from spendmart.plans import gold_jobs as g

CASES = [
    (g.fact_build, g.FACT_BUILD_SQL),
    (g.dim_date_members, g.DATE_MEMBERS_SQL),
    (g.dim_customer_profile_members, g.PROFILE_MEMBERS_SQL),
    (g.dim_location_members, g.LOCATION_MEMBERS_SQL),
    (g.dim_payment_members, g.PAYMENT_MEMBERS_SQL),
    (g.dim_segment_members, g.SEGMENT_MEMBERS_SQL),
    (g.dimension_insert_new, g.DIMENSION_INSERT_NEW_SQL),
    (g.gold_initial_load, g.INITIAL_LOAD_SQL),
    (g.gold_initial_load_extended, g.INITIAL_LOAD_EXTENDED_SQL),
    (g.gold_incremental_load, g.INCREMENTAL_LOAD_SQL),
    (g.gold_load_rerun, g.LOAD_RERUN_SQL),
    (g.gold_load_resume, g.INCREMENTAL_LOAD_SQL),
    (g.reloaded_ids, g.RELOADED_IDS_SQL),
    (g.conflicting_ids_report, g.CONFLICTING_IDS_SQL),
    (g.end_to_end_refresh, g.END_TO_END_REFRESH_SQL),
]

STAR_CASES = [
    (g.constraint_checks, g.CONSTRAINT_CHECKS_SQL),
    (g.orphan_fact_keys, g.ORPHAN_FACT_KEYS_SQL),
    (g.unused_dim_members, g.UNUSED_DIM_MEMBERS_SQL),
    (g.star_wide_view, g.STAR_WIDE_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_gold_job_matches_expected_sql(spark, job, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", STAR_CASES, ids=[c[0].__name__ for c in STAR_CASES])
def test_star_check_matches_expected_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)
