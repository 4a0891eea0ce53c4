"""Order, customer, part and line-item reports: group totals, light
customers, whole-table statistics and numeric column functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import dates
from tarmac.functions.numeric import seeded_uniform
from tarmac.operators import groups
from tarmac.operators.numbering import number_rows
from tarmac.sources.tables import Sources

AS_OF = "2001-08-01"


def light_customer_orders(orders: DataFrame, fewer_than: int = 3) -> DataFrame:
    """Orders of customers with fewer than ``fewer_than`` orders (semi join)."""
    return groups.in_small_groups(orders, ["o_custkey"], fewer_than).select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"
    )


def customer_order_totals(orders: DataFrame) -> DataFrame:
    """Orders and spend per customer (NULL keys form one group), numbered from
    the smallest total, NULL totals and the NULL key last."""
    totals = orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("o_totalprice").alias("total_price"),
    )
    ranked = number_rows(
        totals,
        [F.col("total_price").asc_nulls_last(), F.col("o_custkey").asc_nulls_last()],
        name="rank_by_total",
        start=1,
    )
    return ranked.select(
        "o_custkey",
        F.col("order_count").cast("bigint"),
        "total_price",
        "rank_by_total",
        (F.col("order_count") < 3).alias("fewer_than_3"),
    )


def order_status_summary(orders: DataFrame) -> DataFrame:
    return orders.groupBy("o_orderstatus").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("o_totalprice").alias("priced_orders"),
        F.count_distinct("o_custkey").alias("customers"),
        F.sum("o_totalprice").alias("sum_price"),
        F.avg("o_totalprice").alias("avg_price"),
        F.min("o_totalprice").alias("min_price"),
        F.max("o_totalprice").alias("max_price"),
    )


def order_global_stats(orders: DataFrame, as_of: str | dt.date = AS_OF, months: int = 3) -> DataFrame:
    """One row of whole-table statistics in a single pass."""
    ref = dates.as_of_date(as_of)
    start = dates.months_before(as_of, months)
    ts = F.col("o_orderdate")
    recent = (ts >= start.cast("timestamp_ntz")) & (ts < ref.cast("timestamp_ntz"))
    return orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("o_custkey").alias("with_customer"),
        F.min("o_totalprice").alias("min_price"),
        F.max("o_totalprice").alias("max_price"),
        F.avg("o_totalprice").alias("avg_price"),
        F.sum("o_totalprice").alias("sum_price"),
        F.avg(F.when(recent, F.col("o_totalprice"))).alias("recent_avg_price"),
        F.count_if(F.year(ts) == F.year(ref)).alias("orders_this_year"),
    )


def extremes_across(df: DataFrame, cols: list[str]) -> DataFrame:
    """Greatest of the column maxima and least of the minima, one aggregation;
    ``greatest``/``least`` skip the NULL extremes of all-NULL columns."""
    stats = df.agg(
        *[F.max(c).alias(f"_max_{i}") for i, c in enumerate(cols)],
        *[F.min(c).alias(f"_min_{i}") for i, c in enumerate(cols)],
    )
    return stats.select(
        F.greatest(*[F.col(f"_max_{i}") for i in range(len(cols))]).alias("overall_max"),
        F.least(*[F.col(f"_min_{i}") for i in range(len(cols))]).alias("overall_min"),
    )


def lineitem_extremes(lineitem: DataFrame) -> DataFrame:
    return extremes_across(lineitem, ["l_quantity", "l_extendedprice", "l_discount", "l_tax"])


def customer_balance_math(customer: DataFrame) -> DataFrame:
    b = F.col("c_acctbal")
    floor_b = F.floor(b).cast("bigint")
    return customer.select(
        "c_custkey",
        F.abs(b).alias("abs_balance"),
        F.signum(b).cast("int").alias("sign"),
        F.ceil(b).cast("bigint").alias("ceil_balance"),
        floor_b.alias("floor_balance"),
        F.bround(b, 1).alias("round_1"),
        (floor_b % F.lit(7)).cast("bigint").alias("mod_7"),
        F.sqrt(F.abs(b)).alias("sqrt_abs"),
        F.pow(b, F.lit(2.0)).alias("square"),
    )


def random_scaled_columns(part: DataFrame, cols: list[str] | None = None, seed: int = 42) -> DataFrame:
    """Per part and column, a seeded uniform value in [0, 1) times the column.

    The uniform is a hash of ``(seed + i, p_partkey)``, so it does not depend
    on partitioning or row order.
    """
    cols = cols or ["p_size", "p_retailprice"]
    out = [F.col("p_partkey")]
    for i, c in enumerate(cols):
        u = seeded_uniform(seed + i, "p_partkey")
        out.append(u.alias(f"random_{c}"))
        out.append((u * F.col(c)).alias(f"scaled_{c}"))
    return part.select(*out)


# --- jobs ----------------------------------------------------------------------


def light_customer_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return light_customer_orders(Sources(spark, source_dir).orders)


def customer_order_totals_job(spark, source_dir):
    return customer_order_totals(Sources(spark, source_dir).orders)


def order_status_summary_job(spark, source_dir):
    return order_status_summary(Sources(spark, source_dir).orders)


def order_global_stats_job(spark, source_dir):
    return order_global_stats(Sources(spark, source_dir).orders)


def lineitem_extremes_job(spark, source_dir):
    return lineitem_extremes(Sources(spark, source_dir).lineitem)


def customer_balance_math_job(spark, source_dir):
    return customer_balance_math(Sources(spark, source_dir).customer)


def random_scaled_columns_job(spark, source_dir):
    return random_scaled_columns(Sources(spark, source_dir).part)


# --- SQL twins (DuckDB) ----------------------------------------------------------

LIGHT_CUSTOMER_ORDERS_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice FROM orders
WHERE o_custkey IN (SELECT o_custkey FROM orders WHERE o_custkey IS NOT NULL
                    GROUP BY o_custkey HAVING count(*) < 3)
"""

CUSTOMER_ORDER_TOTALS_SQL = """
WITH t AS (SELECT o_custkey, count(*) AS order_count, sum(o_totalprice) AS total_price
           FROM orders GROUP BY o_custkey)
SELECT o_custkey, order_count, total_price,
       row_number() OVER (ORDER BY total_price ASC NULLS LAST, o_custkey ASC NULLS LAST) AS rank_by_total,
       order_count < 3 AS fewer_than_3
FROM t
"""

ORDER_STATUS_SUMMARY_SQL = """
SELECT o_orderstatus, count(*) AS orders, count(o_totalprice) AS priced_orders,
       count(DISTINCT o_custkey) AS customers, sum(o_totalprice) AS sum_price,
       avg(o_totalprice) AS avg_price, min(o_totalprice) AS min_price, max(o_totalprice) AS max_price
FROM orders GROUP BY o_orderstatus
"""

ORDER_GLOBAL_STATS_SQL = """
SELECT count(*) AS orders, count(o_custkey) AS with_customer, min(o_totalprice) AS min_price,
       max(o_totalprice) AS max_price, avg(o_totalprice) AS avg_price, sum(o_totalprice) AS sum_price,
       avg(o_totalprice) FILTER (WHERE o_orderdate >= DATE '2001-08-01' - INTERVAL 3 MONTH
                                 AND o_orderdate < DATE '2001-08-01') AS recent_avg_price,
       count(*) FILTER (WHERE year(o_orderdate) = 2001) AS orders_this_year
FROM orders
"""

LINEITEM_EXTREMES_SQL = """
SELECT greatest(max(l_quantity), max(l_extendedprice), max(l_discount), max(l_tax)) AS overall_max,
       least(min(l_quantity), min(l_extendedprice), min(l_discount), min(l_tax)) AS overall_min
FROM lineitem
"""

CUSTOMER_BALANCE_MATH_SQL = """
SELECT c_custkey, abs(c_acctbal) AS abs_balance, CAST(sign(c_acctbal) AS INTEGER) AS sign,
       CAST(ceil(c_acctbal) AS BIGINT) AS ceil_balance, CAST(floor(c_acctbal) AS BIGINT) AS floor_balance,
       round_even(c_acctbal, 1) AS round_1,
       CAST(CAST(floor(c_acctbal) AS BIGINT) % 7 AS BIGINT) AS mod_7,
       sqrt(abs(c_acctbal)) AS sqrt_abs, pow(c_acctbal, 2) AS square
FROM customer
"""
