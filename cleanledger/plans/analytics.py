"""Sales and performance analytics: the published views and index probes.

Each function takes DataFrames and returns a lazy DataFrame. Orders whose rows
repeat (identical copies of one order_id) are reduced to one row per order
where a query counts orders, so no measure is inflated by repeated exports.

The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their own names; the test suite runs them in DuckDB.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import line_value, parse_date, round_half_away
from ..functions.partitions import spread
from ..functions.stats import attach, one_way_anova

# Destination countries the freight reports treat as "the Americas".
AMERICAS = ("Argentina", "Brazil", "Canada", "Mexico", "USA", "Venezuela")

# Hire dates are typed by hand; these are the layouts the productivity views accept.
HIRE_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd '00:00:00'", "yyyy/MM/dd", "MM/dd/yyyy",
                     "dd.MM.yyyy", "d MMM yyyy")

ORDER_COLUMNS = ("order_id", "customer_code", "order_date", "freight", "ship_city",
                 "ship_country", "ship_region")


def unique_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id. Rows sharing an order_id are identical copies,
    so any one of them stands for the order."""
    return orders.dropDuplicates(["order_id"])


def unique_by(df: DataFrame, key: str) -> DataFrame:
    return df.dropDuplicates([key])


def sales_detail(lines: DataFrame, orders: DataFrame, products: DataFrame,
                 categories: DataFrame) -> DataFrame:
    """One row per matching (line, order, product, category) with net sales."""
    l, o, p, c = lines.alias("l"), orders.alias("o"), products.alias("p"), categories.alias("c")
    return (l.join(o, F.col("l.order_id") == F.col("o.order_id"))
            .join(p, F.col("l.product_id") == F.col("p.product_id"))
            .join(c, F.col("p.category_id") == F.col("c.category_id"))
            .select(F.col("l.order_id"), F.col("o.order_date"), F.col("o.ship_country"),
                    F.col("c.category_name"), F.col("p.product_name"), F.col("l.unit_price"),
                    F.col("l.quantity"), F.col("l.discount"),
                    round_half_away(line_value("l.unit_price", "l.quantity", "l.discount"), 2)
                    .alias("net_sales")))


SALES_DETAIL_SQL = """
SELECT l.order_id, o.order_date, o.ship_country, c.category_name, p.product_name,
       l.unit_price, l.quantity, l.discount,
       round(l.unit_price * l.quantity * (1 - l.discount), 2) AS net_sales
FROM order_lines l
JOIN customer_orders o ON l.order_id = o.order_id
JOIN catalog_products p ON l.product_id = p.product_id
JOIN product_categories c ON p.category_id = c.category_id
"""


def ship_countries(orders: DataFrame) -> DataFrame:
    return orders.select("ship_country").distinct().orderBy(F.col("ship_country").asc_nulls_first())


SHIP_COUNTRIES_SQL = "SELECT DISTINCT ship_country FROM customer_orders ORDER BY ship_country NULLS FIRST"


def _americas(orders: DataFrame, countries: Sequence[str]) -> DataFrame:
    return orders.where(F.col("ship_country").isin(*countries))


def top_freight_orders(orders: DataFrame, countries: Sequence[str] = AMERICAS, n: int = 3) -> DataFrame:
    """The n orders to ``countries`` with the highest freight (Spark plans a top-k, no full sort)."""
    rows = _americas(orders, countries).where(F.col("freight").isNotNull())
    return (rows.select(*ORDER_COLUMNS)
            .orderBy(F.col("freight").desc(), *[F.col(c).asc_nulls_last() for c in ORDER_COLUMNS if c != "freight"])
            .limit(n))


TOP_FREIGHT_ORDERS_SQL = """
SELECT order_id, customer_code, order_date, freight, ship_city, ship_country, ship_region
FROM customer_orders
WHERE ship_country IN ('Argentina', 'Brazil', 'Canada', 'Mexico', 'USA', 'Venezuela')
  AND freight IS NOT NULL
ORDER BY freight DESC, order_id, customer_code, order_date, ship_city, ship_country, ship_region
LIMIT 3
"""


def _city_freight_totals(orders: DataFrame, countries: Sequence[str]) -> DataFrame:
    return (_americas(orders, countries).groupBy("ship_city", "ship_country")
            .agg(F.sum("freight").alias("raw_total"))
            .where(F.col("raw_total").isNotNull()))


def top_freight_cities(orders: DataFrame, countries: Sequence[str] = AMERICAS, n: int = 3) -> DataFrame:
    """Top n (city, country) destinations by total freight rounded to cents."""
    totals = _city_freight_totals(orders, countries).select(
        "ship_city", "ship_country", round_half_away("raw_total", 2).alias("total_freight"))
    return totals.orderBy(F.col("total_freight").desc(), F.col("ship_city").asc_nulls_last(),
                          F.col("ship_country").asc_nulls_last()).limit(n)


TOP_FREIGHT_CITIES_SQL = """
SELECT ship_city, ship_country, round(sum(freight), 2) AS total_freight
FROM customer_orders
WHERE ship_country IN ('Argentina', 'Brazil', 'Canada', 'Mexico', 'USA', 'Venezuela')
GROUP BY ship_city, ship_country
HAVING sum(freight) IS NOT NULL
ORDER BY total_freight DESC, ship_city NULLS LAST, ship_country NULLS LAST
LIMIT 3
"""


def top_freight_city_orders(orders: DataFrame, countries: Sequence[str] = AMERICAS, n: int = 3) -> DataFrame:
    """Every order to the n destinations with the highest unrounded freight.

    The top-n pairs (at most n rows, so broadcasting them is safe) filter the
    orders through a null-safe semi join.
    """
    rows = _americas(orders, countries)
    top = (_city_freight_totals(orders, countries)
           .orderBy(F.col("raw_total").desc(), F.col("ship_city").asc_nulls_last(),
                    F.col("ship_country").asc_nulls_last())
           .limit(n).select(F.col("ship_city").alias("t_city"), F.col("ship_country").alias("t_country")))
    kept = rows.join(F.broadcast(top), F.col("ship_city").eqNullSafe(F.col("t_city"))
                     & F.col("ship_country").eqNullSafe(F.col("t_country")), "left_semi")
    return kept.select(*ORDER_COLUMNS).orderBy(F.col("ship_city").asc_nulls_first(), F.col("freight").desc_nulls_last())


TOP_FREIGHT_CITY_ORDERS_SQL = """
WITH am AS (
  SELECT * FROM customer_orders
  WHERE ship_country IN ('Argentina', 'Brazil', 'Canada', 'Mexico', 'USA', 'Venezuela')),
top AS (
  SELECT ship_city, ship_country FROM am GROUP BY ship_city, ship_country
  HAVING sum(freight) IS NOT NULL
  ORDER BY sum(freight) DESC, ship_city NULLS LAST, ship_country NULLS LAST LIMIT 3)
SELECT order_id, customer_code, order_date, freight, ship_city, ship_country, ship_region
FROM am WHERE EXISTS (SELECT 1 FROM top t WHERE t.ship_city IS NOT DISTINCT FROM am.ship_city
                      AND t.ship_country IS NOT DISTINCT FROM am.ship_country)
ORDER BY ship_city, freight DESC
"""


def employee_order_totals(staff: DataFrame, orders: DataFrame) -> DataFrame:
    """Employees with orders: id, "first last" name and distinct order count."""
    emp = unique_by(staff.select("employee_id", "first_name", "last_name"), "employee_id")
    counts = (orders.where(F.col("employee_id").isNotNull()).groupBy("employee_id")
              .agg(F.countDistinct("order_id").alias("order_count")))
    return emp.join(counts, "employee_id").select(
        "employee_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("employee_name"),
        "order_count")


def top_employees(staff: DataFrame, orders: DataFrame, n: int = 3) -> DataFrame:
    return employee_order_totals(staff, orders).orderBy(F.col("order_count").desc(), "employee_id").limit(n)


TOP_EMPLOYEES_SQL = """
SELECT s.employee_id, s.first_name || ' ' || s.last_name AS employee_name,
       count(DISTINCT o.order_id) AS order_count
FROM (SELECT DISTINCT employee_id, first_name, last_name FROM staff) s
JOIN customer_orders o ON o.employee_id = s.employee_id
GROUP BY s.employee_id, s.first_name, s.last_name
ORDER BY order_count DESC, s.employee_id
LIMIT 3
"""


def employee_productivity(staff: DataFrame, orders: DataFrame,
                          hire_formats: Sequence[str] = HIRE_DATE_FORMATS) -> DataFrame:
    """Orders per completed year of service, up to the latest order date."""
    emp = unique_by(staff.select("employee_id", "first_name", "last_name", "hire_date"), "employee_id")
    counts = (orders.where(F.col("employee_id").isNotNull()).groupBy("employee_id")
              .agg(F.countDistinct("order_id").alias("order_count")))
    last = orders.agg(F.max("order_date").alias("last_date"))
    joined = attach(emp.join(counts, "employee_id"), last)
    years = F.timestamp_diff("YEAR", parse_date("hire_date", hire_formats).cast("timestamp_ntz"),
                             F.col("last_date").cast("timestamp_ntz")).cast("int")
    out = joined.select(
        "employee_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("employee_name"),
        "order_count", years.alias("years_worked"))
    return (out.withColumn("orders_per_year", round_half_away(
        F.try_divide(F.col("order_count").cast("double"), F.col("years_worked").cast("double")), 2))
        .orderBy(F.col("orders_per_year").desc_nulls_last(), "employee_id"))


_HIRE_DATE_SQL = """coalesce(
    try_strptime(trim(hire_date), '%Y-%m-%d'),
    try_strptime(trim(hire_date), '%Y-%m-%d 00:00:00'),
    try_strptime(trim(hire_date), '%Y/%m/%d'),
    try_strptime(trim(hire_date), '%m/%d/%Y'),
    try_strptime(trim(hire_date), '%d.%m.%Y'),
    try_strptime(trim(hire_date), '%d %b %Y'))::DATE"""

EMPLOYEE_PRODUCTIVITY_SQL = f"""
WITH emp AS (SELECT DISTINCT employee_id, first_name, last_name, hire_date FROM staff),
cnt AS (SELECT employee_id, count(DISTINCT order_id) AS order_count FROM customer_orders
        WHERE employee_id IS NOT NULL GROUP BY employee_id),
yrs AS (SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name, c.order_count,
               CAST(date_sub('year', {_HIRE_DATE_SQL}, (SELECT max(order_date) FROM customer_orders)) AS INTEGER)
               AS years_worked
        FROM emp e JOIN cnt c USING (employee_id))
SELECT employee_id, employee_name, order_count, years_worked,
       round(order_count / NULLIF(years_worked, 0), 2) AS orders_per_year
FROM yrs ORDER BY orders_per_year DESC NULLS LAST, employee_id
"""


def top_employee_productivity(staff: DataFrame, orders: DataFrame, n: int = 3,
                              hire_formats: Sequence[str] = HIRE_DATE_FORMATS) -> DataFrame:
    """Productivity of the n employees with the most orders (ranked by orders, not productivity)."""
    return (employee_productivity(staff, orders, hire_formats)
            .orderBy(F.col("order_count").desc(), "employee_id").limit(n))


TOP_EMPLOYEE_PRODUCTIVITY_SQL = f"""
SELECT * FROM ({EMPLOYEE_PRODUCTIVITY_SQL}) ORDER BY order_count DESC, employee_id LIMIT 3
"""


def category_price_analysis(products: DataFrame, categories: DataFrame) -> DataFrame:
    cats = unique_by(categories.select("category_id", "category_name"), "category_id")
    overall = products.agg(F.avg("unit_price").alias("overall_mean"))
    per = (products.join(cats, "category_id").groupBy("category_id", "category_name")
           .agg(F.avg("unit_price").alias("cat_mean")))
    per = attach(per, overall)
    return per.select(
        "category_id", "category_name",
        round_half_away("cat_mean", 2).alias("category_avg_price"),
        round_half_away("overall_mean", 2).alias("overall_avg_price"),
        round_half_away(F.col("cat_mean") - F.col("overall_mean"), 2).alias("difference"),
        F.when(F.col("cat_mean") > F.col("overall_mean"), "Higher than Average")
        .otherwise("Lower/Equal to Average").alias("price_status"),
    ).orderBy(F.col("category_avg_price").desc_nulls_last(), "category_id")


CATEGORY_PRICE_ANALYSIS_SQL = """
WITH cats AS (SELECT DISTINCT category_id, category_name FROM product_categories),
overall AS (SELECT avg(unit_price) AS m FROM catalog_products),
per AS (SELECT c.category_id, c.category_name, avg(p.unit_price) AS cm
        FROM catalog_products p JOIN cats c ON p.category_id = c.category_id
        GROUP BY c.category_id, c.category_name)
SELECT category_id, category_name, round(cm, 2) AS category_avg_price, round(m, 2) AS overall_avg_price,
       round(cm - m, 2) AS difference,
       CASE WHEN cm > m THEN 'Higher than Average' ELSE 'Lower/Equal to Average' END AS price_status
FROM per, overall ORDER BY category_avg_price DESC NULLS LAST, category_id
"""


def pearson_correlation(df: DataFrame, x: str = "quantity", y: str = "discount") -> DataFrame:
    """Complete-pair count and sample Pearson r (4 places); NULL when undefined."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    return rows.agg(F.count(F.lit(1)).alias("total_records"),
                    round_half_away(F.when(F.count(F.lit(1)) >= 2, r), 4).alias("correlation"))


PEARSON_CORRELATION_SQL = """
SELECT count(*) AS total_records,
       round(CASE WHEN count(*) >= 2 THEN covar_samp(quantity, discount)
             / NULLIF(stddev_samp(quantity) * stddev_samp(discount), 0) END, 4) AS correlation
FROM order_lines WHERE quantity IS NOT NULL AND discount IS NOT NULL
"""


def _lines_with_orders(lines: DataFrame, orders: DataFrame, cols: Sequence[str]) -> DataFrame:
    lines, orders = spread(["order_id"], lines.select("order_id", "discount"), orders.select("order_id", *cols))
    return lines.join(unique_orders(orders), "order_id")


def eta_by_employee(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return one_way_anova(_lines_with_orders(lines, orders, ["employee_id"]), "discount", "employee_id",
                         "Employee vs Discount")


def eta_by_country(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return one_way_anova(_lines_with_orders(lines, orders, ["ship_country"]), "discount", "ship_country",
                         "Country vs Discount")


def eta_by_shipper(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return one_way_anova(_lines_with_orders(lines, orders, ["ship_via"]), "discount", "ship_via",
                         "Shipper vs Discount")


def _eta_sql(group: str, label: str) -> str:
    return f"""
WITH o AS (SELECT DISTINCT order_id, {group} AS g FROM customer_orders),
r AS (SELECT l.discount AS x, o.g FROM order_lines l JOIN o ON l.order_id = o.order_id
      WHERE l.discount IS NOT NULL AND o.g IS NOT NULL),
gm AS (SELECT avg(x) AS m, count(*) AS n, count(DISTINCT g) AS k FROM r),
grp AS (SELECT g, count(*) AS ng, avg(x) AS mg FROM r GROUP BY g),
ss AS (SELECT (SELECT sum(ng * (mg - m) * (mg - m)) FROM grp, gm) AS ssb,
              (SELECT sum((x - m) * (x - m)) FROM r, gm) AS sst)
SELECT '{label}' AS relationship, round(ssb, 4) AS ss_between, round(sst - ssb, 4) AS ss_within,
       round(sst, 4) AS ss_total, round(sqrt(ssb / NULLIF(sst, 0)), 4) AS eta,
       round((ssb / NULLIF(k - 1, 0)) / NULLIF((sst - ssb) / NULLIF(n - k, 0), 0), 4) AS f_statistic
FROM ss, gm
"""


ETA_BY_EMPLOYEE_SQL = _eta_sql("employee_id", "Employee vs Discount")
ETA_BY_COUNTRY_SQL = _eta_sql("ship_country", "Country vs Discount")
ETA_BY_SHIPPER_SQL = _eta_sql("ship_via", "Shipper vs Discount")


def employee_daily_orders(orders: DataFrame, employee: int = 5,
                          since: dt.date | None = dt.date(1997, 1, 1)) -> DataFrame:
    rows = orders.where(F.col("employee_id") == F.lit(employee))
    if since is not None:
        rows = rows.where(F.col("order_date") >= F.lit(since))
    return rows.groupBy("employee_id", "order_date").agg(F.count(F.lit(1)).alias("order_count"))


EMPLOYEE_DAILY_ORDERS_SQL = """
SELECT employee_id, order_date, count(*) AS order_count FROM customer_orders
WHERE employee_id = 5 AND order_date >= DATE '1997-01-01' GROUP BY employee_id, order_date
"""


def city_freight(orders: DataFrame, country: str = "Germany") -> DataFrame:
    return (orders.where(F.col("ship_country") == F.lit(country))
            .groupBy("ship_country", "ship_city").agg(F.sum("freight").alias("total_freight")))


CITY_FREIGHT_SQL = """
SELECT ship_country, ship_city, sum(freight) AS total_freight FROM customer_orders
WHERE ship_country = 'Germany' GROUP BY ship_country, ship_city
"""


def lookup_orders(orders: DataFrame, customer: str | None = None,
                  since: dt.date | None = dt.date(1997, 1, 1)) -> DataFrame:
    """Customer and date of matching orders; both filters reach the Parquet scan."""
    rows = orders
    if customer is not None:
        rows = rows.where(F.col("customer_code") == F.lit(customer))
    if since is not None:
        rows = rows.where(F.col("order_date") >= F.lit(since))
    return rows.select("customer_code", "order_date")


LOOKUP_ORDERS_SQL = """
SELECT customer_code, order_date FROM customer_orders WHERE order_date >= DATE '1997-01-01'
"""


def busiest_customer(orders: DataFrame) -> str | None:
    """The customer code with the most distinct orders (ties: smallest code)."""
    row = (orders.where(F.col("customer_code").isNotNull()).groupBy("customer_code")
           .agg(F.countDistinct("order_id").alias("n"))
           .orderBy(F.col("n").desc(), "customer_code").select("customer_code").first())
    return None if row is None else row[0]


def lookup_orders_at_scale(table: DataFrame, customer: str, since: dt.date | None = None) -> DataFrame:
    """Full rows of one customer (from a date on) out of a large orders table.

    On a table clustered by customer_code the equality filter is pushed into
    the Parquet reader, whose row-group statistics skip everything else.
    """
    rows = table.where(F.col("customer_code") == F.lit(customer))
    if since is not None:
        rows = rows.where(F.col("order_date") >= F.lit(since))
    return rows


LOOKUP_ORDERS_AT_SCALE_SQL = """
WITH busy AS (
  SELECT customer_code FROM customer_orders WHERE customer_code IS NOT NULL
  GROUP BY customer_code ORDER BY count(DISTINCT order_id) DESC, customer_code LIMIT 1)
SELECT * EXCLUDE (copy_no) FROM (
  SELECT *, unnest(range(700)) AS copy_no FROM customer_orders
  WHERE customer_code = (SELECT customer_code FROM busy))
"""
