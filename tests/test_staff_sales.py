from __future__ import annotations

import datetime as dt

import pytest

from tarmac.plans import sales, staff
from tests.oracle import assert_matches

CASES = [
    (staff.salary_above_company_average_job, staff.SALARY_ABOVE_COMPANY_AVERAGE_SQL),
    (staff.top_salary_employees_job, staff.TOP_SALARY_EMPLOYEES_SQL),
    (staff.recent_hires_above_department_average_job, staff.RECENT_HIRES_ABOVE_DEPARTMENT_AVERAGE_SQL),
    (staff.department_count_below_average_job, staff.DEPARTMENT_COUNT_BELOW_AVERAGE_SQL),
    (staff.department_top_earners_job, staff.DEPARTMENT_TOP_EARNERS_SQL),
    (staff.department_lowest_paid_job, staff.DEPARTMENT_LOWEST_PAID_SQL),
    (staff.department_salary_mean_median_job, staff.DEPARTMENT_SALARY_MEAN_MEDIAN_SQL),
    (staff.employee_name_patterns_job, staff.EMPLOYEE_NAME_PATTERNS_SQL),
    (staff.employee_tenure_flags_job, staff.EMPLOYEE_TENURE_FLAGS_SQL),
    (staff.salary_digit_pattern_job, staff.SALARY_DIGIT_PATTERN_SQL),
    (staff.employee_rows_append_job, staff.EMPLOYEE_ROWS_APPEND_SQL),
    (sales.light_customer_orders_job, sales.LIGHT_CUSTOMER_ORDERS_SQL),
    (sales.customer_order_totals_job, sales.CUSTOMER_ORDER_TOTALS_SQL),
    (sales.order_status_summary_job, sales.ORDER_STATUS_SUMMARY_SQL),
    (sales.order_global_stats_job, sales.ORDER_GLOBAL_STATS_SQL),
    (sales.lineitem_extremes_job, sales.LINEITEM_EXTREMES_SQL),
    (sales.customer_balance_math_job, sales.CUSTOMER_BALANCE_MATH_SQL),
]
IDS = [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, mid_dir, job, sql):
    assert_matches(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), sql, odd_dir)


EMP = (
    "employee_id bigint, first_name string, last_name string, department string, city string, "
    "salary int, start_work_date date, manager_id bigint"
)


def _emp(spark, rows):
    full = [
        (i, f, l, d, "X", s, sd or dt.date(2010, 1, 1), None)
        for (i, f, l, d, s, sd) in rows
    ]
    return spark.createDataFrame(full, EMP)


def test_group_average_ignores_null_department(spark):
    df = _emp(
        spark,
        [
            (1, "a", "b", "x", 10, dt.date(2017, 6, 1)),
            (2, "a", "b", "x", 20, dt.date(2017, 6, 1)),
            (3, "a", "b", None, 1, dt.date(2017, 6, 1)),
            (4, "a", "b", None, 100, dt.date(2017, 6, 1)),
        ],
    )
    out = staff.recent_hires_above_department_average(df).collect()
    assert [(r.employee_id, r.salary) for r in out] == [(2, 20)]


def test_top_earners_keep_ties(spark):
    df = _emp(spark, [(1, "a", "b", "x", 5, None), (2, "a", "b", "x", 9, None), (3, "a", "b", "x", 9, None)])
    ids = sorted(r.employee_id for r in staff.department_top_earners(df).collect())
    assert ids == [2, 3]


def test_month_arithmetic_clamps(spark):
    df = _emp(spark, [(1, "a", "b", "x", 5, dt.date(2021, 2, 28))])
    row = staff.employee_tenure_flags(df, as_of="2024-02-29").collect()[0]
    assert row.exactly_3_years is True
    assert row.month_end_start is True


def test_two_word_names(spark):
    # Invented names for the test.
    rows = [
        (1, "Jérôme", "Дуров", "x", 1, None),
        (2, " Ann", "Lee", "x", 1, None),
        (3, "Ann", "van Lee", "x", 1, None),
        (4, "Ann", "Kaur", "x", 1, None),
        (5, "Ann", "kaur", "x", 1, None),
    ]
    out = {r.employee_id: r for r in staff.employee_name_patterns(_emp(spark, rows)).collect()}
    assert out[1].two_word_full and not out[2].two_word_full and not out[3].two_word_full
    assert out[4].starts_with_ka and not out[5].starts_with_ka
    assert not out[3].single_word_last


def test_append_twice_appends_again(spark, small_dir, tmp_path):
    emp = spark.read.parquet(f"{small_dir}/employees.parquet")
    n = emp.count()
    first = staff.employee_rows_append(spark, emp, "append_twice", str(tmp_path / "t")).count()
    second = staff.employee_rows_append(spark, emp, "append_twice", str(tmp_path / "t")).count()
    assert (first, second) == (n + 2, n + 4)


def test_random_scaled_is_reproducible(spark, mid_dir):
    a = sales.random_scaled_columns_job(spark, mid_dir)
    b = sales.random_scaled_columns(spark.read.parquet(f"{mid_dir}/part.parquet").repartition(5))
    assert a.exceptAll(b).count() == 0
    stats = a.agg({"random_p_size": "min"}).collect()[0][0], a.agg({"random_p_size": "max"}).collect()[0][0]
    assert 0.0 <= stats[0] < 0.05 and 0.95 < stats[1] < 1.0
