import pytest
from helpers import assert_same_rows, data_dir, duck_for

from spendmart.plans import star_queries as q

CASES = [
    (q.segment_avg_spend, q.AVG_SPEND_BY_SEGMENT_SQL),
    (q.top_states, q.TOP_STATES_BY_SPEND_SQL),
    (q.payment_avg_ticket, q.AVG_TICKET_BY_PAYMENT_SQL),
    (q.monthly_spend, q.SPEND_BY_MONTH_SQL),
    (q.referral_spend, q.SPEND_BY_REFERRAL_SQL),
    (q.state_month_spend, q.SPEND_BY_STATE_MONTH_SQL),
    (q.segment_payment_spend, q.SPEND_BY_SEGMENT_PAYMENT_SQL),
    (q.age_group_referral_spend, q.SPEND_BY_AGE_GROUP_REFERRAL_SQL),
    (q.quarterly_spend, q.SPEND_BY_QUARTER_SQL),
    (q.yearly_spend_growth, q.YEARLY_GROWTH_SQL),
    (q.profile_attribute_spend, q.PROFILE_ATTRIBUTE_MEASURES_SQL),
    (q.referral_uplift, q.REFERRAL_DIFFERENCE_SQL),
    (q.segment_month_share, q.SEGMENT_SHARE_BY_MONTH_SQL),
    (q.state_rank_by_year, q.TOP_STATES_PER_YEAR_SQL),
    (q.monthly_yoy_growth, q.SAME_MONTH_GROWTH_SQL),
    (q.weekday_hour_spend, q.SPEND_BY_WEEKDAY_HOUR_SQL),
    (q.new_profiles_by_month, q.PROFILES_FIRST_SEEN_SQL),
    (q.payment_mix_by_state, q.PAYMENT_SHARE_BY_STATE_SQL),
    (q.spend_cube, q.SPEND_BY_EVERY_LEVEL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_query_matches_expected_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)
