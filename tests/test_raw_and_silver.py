import pytest
from helpers import assert_same_rows, data_dir, duck_for

from spendmart.plans import raw_profiling as r
from spendmart.plans import silver as s

CASES = [
    (r.csv_scan, r.TYPED_SCAN_SQL),
    (r.parse_timestamp_job, r.PARSED_DATE_TEXTS_SQL),
    (r.missing_to_unknown, r.MISSING_TO_UNKNOWN_SQL),
    (r.age_median_fill, r.AGE_MEDIAN_FILL_SQL),
    (r.money_cast, r.MONEY_CAST_SQL),
    (r.normalize_text_job, r.NORMALIZED_TEXT_SQL),
    (r.drop_invalid_dates, r.INVALID_DATES_BY_FILE_SQL),
    (r.bronze_land, r.BRONZE_ROWS_SQL),
]

SILVER_CASES = [
    (s.silver_build, s.SILVER_DEFAULT_SQL),
    (s.silver_build_extended, s.SILVER_EXTENDED_SQL),
    (r.age_bands, r.AGE_BANDS_SQL),
    (r.table_shape, r.TABLE_SHAPE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_raw_job_matches_expected_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


@pytest.mark.parametrize("job,sql", SILVER_CASES, ids=[c[0].__name__ for c in SILVER_CASES])
def test_silver_job_matches_expected_sql(spark, job, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


def test_silver_fails_on_kept_row_without_id(spark):
    # The odd tables hold rows with an amount but no transaction id.
    with pytest.raises(Exception, match="no transaction_id"):
        s.silver_build(spark, data_dir("odd")).count()
