"""Sales by organisation: teams below each employee, and regions through the territories their
employees serve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sqltext
from ..operators.cleaning import standardize_codes
from ..session import new_output_dir
from ..sources.files import write_table
from .trends import order_sales


def everyone_below(links: DataFrame) -> DataFrame:
    """All distinct pairs (head, member) joined by a chain of ``links`` (head, member), however long.

    Each round joins the chains found so far end to end, which doubles their length, so a chain of
    1,000 links takes about ten rounds. A loop ends once it gives no new pair; those in it are
    then below themselves.
    """
    def stored(pairs: DataFrame) -> DataFrame:
        return write_table(pairs.distinct(), new_output_dir(links.sparkSession, "chains"))
    found, known = stored(links.select("head", "member")), -1
    while (now := found.count()) > known:
        known = now
        onward = found.select(F.col("head").alias("middle"), F.col("member").alias("end"))
        longer = found.join(onward, F.col("member") == F.col("middle")).select("head", F.col("end").alias("member"))
        found = stored(found.unionAll(longer))
    return found


def _sales_by_employee(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return order_sales(orders, lines, "employee_id").groupBy(F.col("employee_id").alias("seller")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sales").alias("sales"))


def team_sales(staff: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each employee's own sales and those of the team: the employee and everyone below, at any depth.

    Orders are summed per employee first, so the teams add up one row per member.
    """
    people = staff.select("employee_id", "reports_to").distinct()
    ids = people.select(F.col("employee_id").alias("head")).distinct()
    links = people.select(F.col("reports_to").alias("head"), F.col("employee_id").alias("member")).join(ids, "head", "left_semi")
    teams = everyone_below(links).unionAll(ids.select("head", F.col("head").alias("member"))).distinct()
    own = F.max(F.when(F.col("head") == F.col("member"), F.col("sales")))
    return (teams.join(_sales_by_employee(orders, lines), F.col("member") == F.col("seller"), "left")
            .groupBy(F.col("head").alias("employee_id")).agg(
                F.count(F.lit(1)).alias("team_size"), F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"),
                own.alias("own_sales"), F.sum("sales").alias("team_sales")))


def sales_region_coverage(regions: DataFrame, territories: DataFrame, served: DataFrame, staff: DataFrame,
                          orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Territories, employees, orders and sales behind each region.

    Employees and regions are linked many to many by the territories. An employee's orders
    count once in every region the employee serves, however many of its territories that is.
    """
    codes = standardize_codes(territories, "territory_id").select("region_id", "territory_id").distinct()
    held = standardize_codes(served, "territory_id").select("territory_id", "employee_id").join(
        staff.select("employee_id"), "employee_id", "left_semi")
    serving = codes.join(held, "territory_id").select("region_id", "employee_id").distinct()
    sold = serving.join(_sales_by_employee(orders, lines), F.col("employee_id") == F.col("seller"), "left").groupBy("region_id").agg(
        F.count(F.lit(1)).alias("employee_count"), F.sum("orders").alias("order_count"), F.sum("sales").alias("sales"))
    counts = codes.groupBy("region_id").agg(F.count("territory_id").alias("territory_count"))
    return (regions.select("region_id", "region_description").distinct().join(counts, "region_id", "left").join(sold, "region_id", "left")
            .select("region_id", "region_description",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("territory_count", "employee_count", "order_count")], "sales"))


_SOLD = f"""(SELECT employee_id, count(*) AS orders, sum(sales) AS sales FROM (SELECT DISTINCT * FROM customer_orders) o
    LEFT JOIN (SELECT order_id, sum({sqltext.LINE_VALUE}) AS sales FROM order_lines GROUP BY order_id) l ON l.order_id = o.order_id
    GROUP BY employee_id)"""

TEAM_SALES_SQL = f"""
WITH RECURSIVE team AS (
    SELECT employee_id AS head, employee_id AS member FROM staff
    UNION SELECT t.head, s.employee_id FROM team t JOIN staff s ON s.reports_to = t.member)
SELECT head AS employee_id, count(*) AS team_size, CAST(coalesce(sum(orders), 0) AS BIGINT) AS order_count,
       max(sales) FILTER (WHERE head = member) AS own_sales, sum(sales) AS team_sales
FROM team LEFT JOIN {_SOLD} s ON s.employee_id = member GROUP BY head
"""


def _code(c: str) -> str:
    x = f"regexp_replace({sqltext.strip(c)}, '\\.0$', '')"
    return f"CASE WHEN length({x}) < 5 THEN lpad({x}, 5, '0') ELSE {x} END"


SALES_REGION_COVERAGE_SQL = f"""
WITH codes AS (SELECT DISTINCT region_id, {_code('territory_id')} AS code FROM sales_territories),
serving AS (SELECT DISTINCT c.region_id, h.employee_id FROM codes c
            JOIN (SELECT employee_id, {_code('territory_id')} AS code FROM staff_territories) h ON h.code = c.code
            WHERE h.employee_id IN (SELECT employee_id FROM staff))
SELECT r.region_id, r.region_description, (SELECT count(code) FROM codes c WHERE c.region_id = r.region_id) AS territory_count,
       count(v.employee_id) AS employee_count, CAST(coalesce(sum(s.orders), 0) AS BIGINT) AS order_count, sum(s.sales) AS sales
FROM (SELECT DISTINCT region_id, region_description FROM territory_regions) r LEFT JOIN serving v ON v.region_id = r.region_id
LEFT JOIN {_SOLD} s ON s.employee_id = v.employee_id GROUP BY ALL
"""
