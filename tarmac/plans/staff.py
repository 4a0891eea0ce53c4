"""Staff register reports: salary comparisons, department statistics, name
patterns, tenure arithmetic and literal row appends.

The register holds whole-row repeats, so every report first removes them
(``distinct``); an ``employee_id`` then names one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import dates
from tarmac.operators import groups
from tarmac.session import job_dir
from tarmac.sources.tables import Sources

AS_OF = "2018-01-01"

# Literal rows appended by default: (employee_id, first_name, last_name).
DEFAULT_APPENDED = [
    (9000000000001, "Tavi", "Morelund"),
    (9000000000002, "Ulla", "Brenvik"),
]

# Exactly two runs of word characters (Unicode letters, marks, digits,
# underscore) separated by one space, anchored at the very end of the text.
TWO_WORDS_PATTERN = r"^[\p{L}\p{M}\p{Nd}_]+ [\p{L}\p{M}\p{Nd}_]+\z"


def register(employees: DataFrame) -> DataFrame:
    """Employees with whole-row repeats removed."""
    return employees.distinct()


def salary_above_company_average(employees: DataFrame) -> DataFrame:
    staff = register(employees)
    return groups.above_average(staff, "salary").select(
        "employee_id", "first_name", "last_name", "salary"
    )


def top_salary_employees(employees: DataFrame) -> DataFrame:
    staff = register(employees)
    return groups.at_max(staff, "salary").select(
        "employee_id", "first_name", "last_name", "department", "salary"
    )


def recent_hires_above_department_average(
    employees: DataFrame, as_of: str | dt.date = AS_OF, months: int = 24
) -> DataFrame:
    staff = register(employees)
    recent = F.col("start_work_date") > dates.months_before(as_of, months)
    return groups.above_group_average(
        staff, ["department"], "salary", where=recent, name="dept_avg_salary"
    ).select("employee_id", "department", "start_work_date", "salary", "dept_avg_salary")


def department_count_below_average(employees: DataFrame) -> DataFrame:
    return groups.count_below_group_average(
        register(employees), ["department"], "salary", "employees_below"
    )


def department_top_earners(employees: DataFrame) -> DataFrame:
    return groups.at_group_extreme(register(employees), ["department"], "salary").select(
        "department", "employee_id", "salary"
    )


def department_lowest_paid(employees: DataFrame) -> DataFrame:
    return groups.at_group_extreme(
        register(employees),
        ["department"],
        "salary",
        largest=False,
        dept_avg_salary=F.avg("salary"),
    ).select("department", "employee_id", "salary", "dept_avg_salary")


def department_salary_mean_median(employees: DataFrame, more_than: int = 3) -> DataFrame:
    stats = groups.group_mean_median(register(employees), ["department"], "salary", more_than)
    return stats.select(
        "department",
        F.col("n").cast("bigint").alias("employees"),
        F.col("mean").alias("mean_salary"),
        F.col("median").cast("double").alias("median_salary"),
    )


def employee_name_patterns(employees: DataFrame) -> DataFrame:
    staff = register(employees)
    full_name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    return staff.select(
        "employee_id",
        full_name.alias("full_name"),
        F.col("last_name").like("Ka%").alias("starts_with_ka"),
        (~F.col("last_name").like("% %")).alias("single_word_last"),
        full_name.rlike(TWO_WORDS_PATTERN).alias("two_word_full"),
    )


def employee_tenure_flags(employees: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    staff = register(employees)
    start = F.col("start_work_date")
    ref = dates.as_of_date(as_of)
    return staff.select(
        "employee_id",
        "start_work_date",
        F.datediff(ref, start).cast("int").alias("days_employed"),
        (F.year(start) == F.year(ref)).alias("started_this_year"),
        (start <= dates.months_before(as_of, 60)).alias("at_least_5_years"),
        (start > dates.months_before(as_of, 24)).alias("under_2_years"),
        (start == dates.months_before(as_of, 36)).alias("exactly_3_years"),
        dates.is_month_end(start).alias("month_end_start"),
    )


def salary_digit_pattern(employees: DataFrame) -> DataFrame:
    staff = register(employees)
    text = F.col("salary").cast("string")
    return staff.select("employee_id", "salary", text.alias("salary_text")).filter(
        F.col("salary_text").like("5%00")
    )


def append_rows(
    spark: SparkSession,
    table: str,
    rows: list[tuple],
    columns: list[str],
) -> None:
    """``INSERT INTO table (columns) VALUES ...``: columns not named take NULL.
    Appends to the stored table; nothing is rewritten or deduplicated."""
    schema = spark.table(table).schema
    typed = spark.createDataFrame(rows, ",".join(f"{c} {schema[c].dataType.simpleString()}" for c in columns))
    full = typed.select(
        *[
            (F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    full.write.insertInto(table, overwrite=False)


def employee_rows_append(
    spark: SparkSession,
    employees: DataFrame,
    table: str,
    path: str,
    rows: list[tuple] | None = None,
) -> DataFrame:
    """Store the register as ``table`` at ``path`` (if absent), append the literal
    rows and return the stored table."""
    if not spark.catalog.tableExists(table):
        employees.write.format("parquet").option("path", path).saveAsTable(table)
    append_rows(spark, table, rows or DEFAULT_APPENDED, ["employee_id", "first_name", "last_name"])
    return spark.table(table)


# --- jobs ----------------------------------------------------------------------


def _employees(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).employees


def salary_above_company_average_job(spark, source_dir):
    return salary_above_company_average(_employees(spark, source_dir))


def top_salary_employees_job(spark, source_dir):
    return top_salary_employees(_employees(spark, source_dir))


def recent_hires_above_department_average_job(spark, source_dir):
    return recent_hires_above_department_average(_employees(spark, source_dir))


def department_count_below_average_job(spark, source_dir):
    return department_count_below_average(_employees(spark, source_dir))


def department_top_earners_job(spark, source_dir):
    return department_top_earners(_employees(spark, source_dir))


def department_lowest_paid_job(spark, source_dir):
    return department_lowest_paid(_employees(spark, source_dir))


def department_salary_mean_median_job(spark, source_dir):
    return department_salary_mean_median(_employees(spark, source_dir))


def employee_name_patterns_job(spark, source_dir):
    return employee_name_patterns(_employees(spark, source_dir))


def employee_tenure_flags_job(spark, source_dir):
    return employee_tenure_flags(_employees(spark, source_dir))


def salary_digit_pattern_job(spark, source_dir):
    return salary_digit_pattern(_employees(spark, source_dir))


def employee_rows_append_job(spark, source_dir):
    folder = job_dir(spark, "employee_rows_append", fresh=True)
    table = "staff_register_" + folder.rsplit("-", 1)[-1]
    return employee_rows_append(spark, _employees(spark, source_dir), table, folder)


# --- SQL twins (DuckDB) ----------------------------------------------------------

_STAFF = "WITH staff AS (SELECT DISTINCT * FROM employees) "

SALARY_ABOVE_COMPANY_AVERAGE_SQL = _STAFF + """
SELECT employee_id, first_name, last_name, salary FROM staff
WHERE salary > (SELECT avg(salary) FROM staff)
"""

TOP_SALARY_EMPLOYEES_SQL = _STAFF + """
SELECT employee_id, first_name, last_name, department, salary FROM staff
WHERE salary = (SELECT max(salary) FROM staff)
"""

RECENT_HIRES_ABOVE_DEPARTMENT_AVERAGE_SQL = _STAFF + """
, d AS (SELECT department, avg(salary) AS dept_avg_salary FROM staff
        WHERE department IS NOT NULL GROUP BY department)
SELECT s.employee_id, s.department, s.start_work_date, s.salary, d.dept_avg_salary
FROM staff s JOIN d ON s.department = d.department
WHERE s.start_work_date > DATE '2018-01-01' - INTERVAL 24 MONTH AND s.salary > d.dept_avg_salary
"""

DEPARTMENT_COUNT_BELOW_AVERAGE_SQL = _STAFF + """
, d AS (SELECT department, avg(salary) AS a FROM staff WHERE department IS NOT NULL GROUP BY department)
SELECT s.department, count(*) AS employees_below
FROM staff s JOIN d ON s.department = d.department WHERE s.salary < d.a GROUP BY s.department
"""

DEPARTMENT_TOP_EARNERS_SQL = _STAFF + """
, v AS (SELECT * FROM staff WHERE department IS NOT NULL AND salary IS NOT NULL)
SELECT department, employee_id, salary FROM v
WHERE salary = (SELECT max(salary) FROM v v2 WHERE v2.department = v.department)
"""

DEPARTMENT_LOWEST_PAID_SQL = _STAFF + """
, v AS (SELECT * FROM staff WHERE department IS NOT NULL AND salary IS NOT NULL),
d AS (SELECT department, min(salary) AS lo, avg(salary) AS dept_avg_salary FROM v GROUP BY department)
SELECT v.department, v.employee_id, v.salary, d.dept_avg_salary
FROM v JOIN d ON v.department = d.department AND v.salary = d.lo
"""

DEPARTMENT_SALARY_MEAN_MEDIAN_SQL = _STAFF + """
SELECT department, count(*) AS employees, avg(salary) AS mean_salary,
       CAST(quantile_cont(salary, 0.5) AS DOUBLE) AS median_salary
FROM staff WHERE department IS NOT NULL AND salary IS NOT NULL
GROUP BY department HAVING count(*) > 3
"""

EMPLOYEE_NAME_PATTERNS_SQL = _STAFF + r"""
SELECT employee_id, first_name || ' ' || last_name AS full_name,
       last_name LIKE 'Ka%' AS starts_with_ka,
       NOT (last_name LIKE '% %') AS single_word_last,
       regexp_full_match(first_name || ' ' || last_name, '[\p{L}\p{M}\p{Nd}_]+ [\p{L}\p{M}\p{Nd}_]+') AS two_word_full
FROM staff
"""

EMPLOYEE_TENURE_FLAGS_SQL = _STAFF + """
SELECT employee_id, start_work_date,
       CAST(DATE '2018-01-01' - start_work_date AS INTEGER) AS days_employed,
       year(start_work_date) = 2018 AS started_this_year,
       start_work_date <= DATE '2018-01-01' - INTERVAL 60 MONTH AS at_least_5_years,
       start_work_date > DATE '2018-01-01' - INTERVAL 24 MONTH AS under_2_years,
       start_work_date = DATE '2018-01-01' - INTERVAL 36 MONTH AS exactly_3_years,
       start_work_date = last_day(start_work_date) AS month_end_start
FROM staff
"""

SALARY_DIGIT_PATTERN_SQL = _STAFF + """
SELECT employee_id, salary, CAST(salary AS VARCHAR) AS salary_text FROM staff
WHERE CAST(salary AS VARCHAR) LIKE '5%00'
"""

EMPLOYEE_ROWS_APPEND_SQL = """
SELECT * FROM employees
UNION ALL
SELECT * FROM (VALUES
  (9000000000001::BIGINT, 'Tavi', 'Morelund', NULL::VARCHAR, NULL::VARCHAR, NULL::INTEGER, NULL::DATE, NULL::BIGINT),
  (9000000000002::BIGINT, 'Ulla', 'Brenvik', NULL::VARCHAR, NULL::VARCHAR, NULL::INTEGER, NULL::DATE, NULL::BIGINT))
  AS t(employee_id, first_name, last_name, department, city, salary, start_work_date, manager_id)
"""
