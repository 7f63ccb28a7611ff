"""Fragments for the reference SQL that states each query's result.

The same rules as the column expressions, written once as SQL text so the
reference queries beside each operator read the way a reviewer writes SQL.
"""

from __future__ import annotations

from .columns import MISSING_TOKENS

WS = r"[\s\x{0B}\x{85}\p{Z}]"

LINE_VALUE = "unit_price * quantity * (1 - discount)"


def quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def strip(col: str) -> str:
    """Trim every kind of Unicode white space."""
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def blank(col: str) -> str:
    return f"regexp_matches({col}, '^{WS}*$')"


def missing(col: str, tokens=MISSING_TOKENS) -> str:
    return f"({col} IS NULL OR {col} IN ({quoted(tokens)}) OR {blank(col)})"


def nullify(col: str, tokens=MISSING_TOKENS) -> str:
    return f"CASE WHEN {missing(col, tokens)} THEN NULL ELSE {col} END"


def line_value(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return f"{p}unit_price * {p}quantity * (1 - {p}discount)"


def preferred_accounts() -> str:
    """One account row per customer_code: smallest by company, address, city, phone, NULLs last."""
    return """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_code
        ORDER BY company_name NULLS LAST, address NULLS LAST, city NULLS LAST, phone NULLS LAST) AS rn
        FROM customer_accounts WHERE customer_code IS NOT NULL) WHERE rn = 1)"""


def customer_features() -> str:
    """The customer_features table as a derived table."""
    return f"""(SELECT j.customer_code, count(DISTINCT j.order_id) AS total_orders,
        round(coalesce(sum(j.v), 0), 2) AS total_spend, round(avg(j.v), 2) AS avg_line_value,
        CAST(date_diff('day', max(lst.d), (SELECT max(order_date) FROM customer_orders)) AS INTEGER) AS recency_days
      FROM (SELECT o.customer_code, o.order_id, {line_value('l')} AS v FROM customer_orders o
            JOIN order_lines l ON l.order_id = o.order_id WHERE o.customer_code IS NOT NULL) j
      JOIN (SELECT customer_code, max(order_date) AS d FROM customer_orders WHERE customer_code IS NOT NULL
            GROUP BY customer_code) lst ON lst.customer_code = j.customer_code
      GROUP BY j.customer_code)"""
