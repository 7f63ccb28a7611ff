"""What the finished tables' logs say about each run, and laws the reference SQL can't state."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from cleanledger.functions.columns import is_missing_text
from cleanledger.operators.cleaning import drop_repeated_rows
from cleanledger.plans import finished
from cleanledger.sources import versions
from cleanledger.sources.tables import read_table

ROOTS = ("odd", "sf0.001")


def tables(spark, where, *names):
    return [read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], where), n) for n in names]


@pytest.mark.parametrize("where", ROOTS)
def test_line_counts_add_up(spark, tmp_path, where):
    lines, orders = tables(spark, where, "order_lines", "customer_orders")
    target = str(tmp_path / "lines")
    out = finished.finished_order_lines(lines, orders, target)
    log = versions.current_version(spark, target)
    single = lines.distinct()
    bad = single.where("unit_price <= 0 OR quantity <= 0").count()
    good = single.where("NOT coalesce(unit_price <= 0, false) AND NOT coalesce(quantity <= 0, false)")
    assert log.counts["removed_duplicate"] == lines.count() - single.count()
    assert log.counts["removed_nonpositive"] == bad
    assert {c: log.counts[f"filled_{c}"] for c in ("discount", "unit_price", "quantity")} == {
        c: good.where(F.col(c).isNull()).count() for c in ("discount", "unit_price", "quantity")}
    removed = sum(n for name, n in log.counts.items() if name.startswith("removed"))
    assert log.row_count == out.count() == lines.count() - removed


@pytest.mark.parametrize("where", ROOTS)
def test_repeated_input_changes_nothing(spark, tmp_path, where):
    lines, orders, accounts = tables(spark, where, "order_lines", "customer_orders", "customer_accounts")
    for i, (once, twice) in enumerate([
            (finished.finished_order_lines(lines, orders, str(tmp_path / "a")),
             finished.finished_order_lines(lines.union(lines), orders, str(tmp_path / "b"))),
            (finished.finished_customers(accounts, str(tmp_path / "c")),
             finished.finished_customers(accounts.union(accounts), str(tmp_path / "d")))]):
        assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0, i


@pytest.mark.parametrize("where", ROOTS)
def test_lines_with_a_bad_discount_keep_their_value(spark, tmp_path, where):
    lines, orders = tables(spark, where, "order_lines", "customer_orders")
    out = finished.finished_order_lines(lines, orders, str(tmp_path / "lines"))
    assert out.where("discount IS NULL").count() > 0
    assert out.where("order_value IS NULL").count() == 0


@pytest.mark.parametrize("where", ROOTS)
def test_links_and_paths_stay_as_given(spark, tmp_path, where):
    suppliers, staff = tables(spark, where, "supplier_firms", "staff")
    pages = {r.home_page for r in suppliers.collect()}
    out = finished.finished_suppliers(suppliers, str(tmp_path / "s"))
    assert {r.home_page for r in out.collect()} <= pages | {"No Website"}
    paths = {(r.photo_path or "").strip() for r in staff.collect()}
    target = str(tmp_path / "t")
    assert {r.photo_path for r in finished.finished_staff(staff, target).collect()} <= paths | {"No path available"}
    assert versions.current_version(spark, target).counts["removed_duplicate"] == staff.count() - staff.select("employee_id").distinct().count()


@pytest.mark.parametrize("where", ROOTS)
def test_order_log_counts_emptied_dates_and_filled_regions(spark, tmp_path, where):
    orders, = tables(spark, where, "customer_orders")
    target = str(tmp_path / "orders")
    finished.finished_orders(orders, target)
    counts, single = versions.current_version(spark, target).counts, orders.dropDuplicates(["order_id"])
    assert counts["emptied_shipped_date"] == single.where("shipped_date < order_date").count() > 0
    assert counts["emptied_required_date"] == single.where("required_date < order_date").count()
    assert counts["filled_ship_region"] == single.where(is_missing_text("ship_region")).count()


def test_repeated_rows_are_found_by_a_digest_of_their_text(spark):
    """Rows move without a second copy of their text, and no two different rows are taken for one."""
    rows = [("a", "b c", 1.0, 1), (" A", "B  c", 1.0, 1), ("a", None, 1.0, 1), (None, "a", 1.0, 1), ("a", "N/A", float("nan"), 1),
            ("a", None, None, 1), ("a", "b c", 0.0, 1), ("a", "b c", -0.0, 1), ("a", "b c", 1.0, 2), ('a","y":"b', None, 1.0, 1)]
    single = drop_repeated_rows(spark.createDataFrame(rows, "x string, y string, v double, n int"))
    assert single.count() == 7
    plan = single._jdf.queryExecution().optimizedPlan().toString()
    assert set(re.findall(r"same_[a-z0-9]+", plan)) == {"same_text", "same_v"}
