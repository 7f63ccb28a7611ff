"""Unit tests on small frames built here: worked examples, laws and
brute-force comparisons. Text values below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanledger.functions import stats
from cleanledger.functions.columns import normalize_spaces, parse_date, round_half_away, title_case
from cleanledger.operators import cleaning, features, outliers, validation
from cleanledger.plans import reports
from cleanledger.sources import files, versions


def _col(spark, values, name="x", typ="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {typ}")


def test_sample_moments_worked_example(spark):
    df = _col(spark, [1.0, 2.0, 4.0, 9.0, 30.0])
    r = df.agg(stats.sample_skewness("x").alias("s"), stats.sample_excess_kurtosis("x").alias("k")).first()
    assert round(r["s"], 6) == 1.899156
    assert round(r["k"], 6) == 3.648456


def test_sample_moments_small_and_constant(spark):
    r = _col(spark, [1.0, 2.0]).agg(stats.sample_skewness("x").alias("s")).first()
    assert r["s"] is None
    r = _col(spark, [3.0, 3.0, 3.0, 3.0]).agg(stats.sample_skewness("x").alias("s"),
                                              stats.sample_excess_kurtosis("x").alias("k")).first()
    assert r["s"] == 0.0 and r["k"] == 0.0


def _skewed_values(seed=7, n=3000):
    rnd = random.Random(seed)
    hot = [5.0] * (n // 3)
    rest = [round(rnd.lognormvariate(2, 1), 2) for _ in range(n - len(hot))]
    vals = hot + rest
    rnd.shuffle(vals)
    return vals


def test_order_statistics_match_sorting(spark):
    vals = _skewed_values()
    df = _col(spark, vals + [None]).repartition(7)
    ordered = sorted(vals)
    ranks = [0, 1, 17, len(vals) // 3, len(vals) // 2, len(vals) - 2, len(vals) - 1]
    got = stats.order_statistics(df, "x", ranks)
    assert got == [ordered[r] for r in ranks]


def test_order_statistics_of_odd_values(spark):
    vals = [float("inf"), float("-inf"), 1.7e308, -1.7e308, 5e-324, 1e-323, 1.5e-323, 2e-323, 0.0, 1e-300, 3.0, 3.0]
    got = stats.order_statistics(_col(spark, vals + [None, float("nan")]), "x", list(range(len(vals))))
    assert got == sorted(vals)
    assert stats.order_statistics(_col(spark, [None, float("nan")]), "x", [0, 3]) == [None, None]


def test_quantiles_read_nan_as_missing(spark):
    row = stats.quantile_row(_col(spark, [1.0, 2.0, 3.0, float("nan"), None]), {"x": [0.5]}).first()
    assert row["x__q0"] == 2.0


def test_quantiles_send_the_driver_one_row_per_rank(spark, monkeypatch):
    frame = type(spark.range(1))
    collect, sizes = frame.collect, []

    def counted(self):
        rows = collect(self)
        sizes.append(len(rows))
        return rows

    monkeypatch.setattr(frame, "collect", counted)
    for n in (1_000_000, 4_000_000):
        df = spark.range(n).select((F.col("id") * 7919 % n).cast("double").alias("x"))
        row = stats.quantile_row(df, {"x": [0.25, 0.75]})
        assert sizes and max(sizes) <= 4
        sizes.clear()
        assert list(row.first()) == [0.25 * (n - 1), 0.75 * (n - 1)]
        sizes.clear()


def test_select_quantiles_match_numpy(spark):
    vals = _skewed_values(11)
    df = _col(spark, vals)
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    got = list(stats.quantile_row(df, {"x": probs}).first())
    want = np.percentile(np.array(vals), [p * 100 for p in probs])
    assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(got, want))


def test_exact_quantiles_match_numpy(spark):
    vals = _skewed_values(3)
    df = _col(spark, vals)
    row = stats.quantile_row(df, {"x": [0.25, 0.75]}).first()
    want = np.percentile(np.array(vals), [25, 75])
    assert math.isclose(row["x__q0"], want[0]) and math.isclose(row["x__q1"], want[1])


def test_approx_fences_rank_error(spark):
    vals = _skewed_values(5, 5000)
    df = _col(spark, vals)
    ds = {"t": df}
    row = outliers.iqr_outliers(ds, [("t", "x")], method="approx").first()
    ordered = sorted(vals)
    n = len(vals)
    for q, p in ((row["q1"], 0.25), (row["q3"], 0.75)):
        positions = [i for i, v in enumerate(ordered) if v == q]
        assert positions, "a reported quartile must be a value of the column"
        assert min(abs(i - p * (n - 1)) for i in positions) <= 0.01 * n
    assert row["lower"] == row["q1"] - 1.5 * row["iqr"]
    assert row["outlier_count"] == sum(1 for v in vals if v < row["lower"] or v > row["upper"])


def test_iqr_worked_example(spark):
    row = outliers.iqr_outliers({"t": _col(spark, [1.0, 2.0, 4.0, 9.0, 30.0])}, [("t", "x")]).first()
    assert (row["lower"], row["upper"], row["outlier_count"]) == (-8.5, 19.5, 1)


def test_zscore_worked_example(spark):
    row = outliers.zscore_outliers({"t": _col(spark, [1.0, 2.0, 4.0, 9.0, 30.0])}, [("t", "x")]).first()
    assert row["outlier_count"] == 0


def test_winsorize_worked_example(spark):
    df = _col(spark, [1.0, 2.0, 4.0, 9.0, 30.0, None], "freight")
    got = sorted((r["freight_capped"] for r in outliers.winsorize(df).collect()), key=lambda v: (v is None, v))
    assert got[-1] is None
    assert got[:-1] == pytest.approx([1.2, 2.0, 4.0, 9.0, 25.8])


def test_impute_worked_examples(spark):
    df = spark.createDataFrame([(float(v) if v is not None else None, 1) for v in [1, 2, 4, 9, 30, None]],
                               "unit_price double, quantity int")
    out = cleaning.impute_by_skew(df, ["unit_price"], [])
    assert sorted(r["unit_price"] for r in out.collect())[0:6] == [1.0, 2.0, 4.0, 4.0, 9.0, 30.0]
    ints = spark.createDataFrame([(1.0, v) for v in [1, 2, 4, 4, None]], "unit_price double, quantity int")
    got = sorted(r["quantity"] for r in cleaning.impute_by_skew(ints, ["quantity"]).collect())
    assert got == [1, 2, 2, 4, 4]


def test_price_tertiles_worked_example(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 2, 2, 5, 6, 7, 8])],
                               "product_id bigint, unit_price double")
    labels = Counter(r["price_category"] for r in features.price_tertiles(df).collect())
    assert labels == {"Low": 4, "Medium": 1, "High": 3}


def test_title_case_restarts_after_non_letters(spark):
    df = spark.createDataFrame([("o'neil's 3rd x-ray",), ("ÉCOLE  du\tnord",)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got[0] == "O'Neil'S 3Rd X-Ray"
    assert got[1] == "École  Du\tNord"


def test_white_space_of_every_kind_becomes_single_spaces(spark):
    inner = ["a", "a b", "a  b", "a\tb", "a\u00a0b", "a \n\x0b\x85 b", "a\u3000b c"]
    texts = [x + t + y for t in ["", *inner] for x in ("", " ", "\t", "\u00a0") for y in ("", " ", "\r\n", "  ")]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "s string")
    assert all(r[1] == (None if r[0] is None else " ".join(r[0].split())) for r in df.select("s", normalize_spaces("s")).collect())


def test_tidy_text_is_worked_out_once(spark):
    df = spark.createDataFrame([(" NONE ",), ("o'neil  ltd",), (" ",), (None,)], "s string").select(cleaning.tidy_text("s").alias("t"))
    assert [r[0] for r in df.collect()] == [None, "O'Neil Ltd", None, None]
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_normalize_text_idempotent_and_case_blind(spark):
    # Made-up customer rows for the test.
    rows = [("AAAAA", "  big   CHEESE ltd ", "nan", None, "a street", "x", None, "1", "USA", "1", None),
            ("BBBBB", "Big Cheese Ltd", "NONE", "", "A Street", "X", None, "1", "usa", "1", "<NA>")]
    schema = ", ".join(f"{c} string" for c in ("customer_code", "company_name", "contact_name", "contact_title",
                                                "address", "city", "region", "postal_code", "country", "phone",
                                                "fax"))
    df = spark.createDataFrame(rows, schema)
    once = cleaning.normalize_text(df)
    twice = cleaning.normalize_text(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    a, b = sorted(once.collect())
    assert a["company_name"] == b["company_name"] == "Big Cheese Ltd"
    assert a["contact_name"] is None and b["contact_name"] is None and b["fax"] is None


def test_dedupe_keeps_one_per_group(spark):
    df = spark.createDataFrame([("A", " x "), ("A", "X"), ("A", "y"), ("B", "x")], "customer_code string, company_name string")
    out = cleaning.dedupe_normalized(df)
    assert out.count() == 3
    assert df.count() - out.count() == 1


def test_nullify_tokens_exact_and_blank(spark):
    df = spark.createDataFrame([(v,) for v in ["NA", " nan", "NAN", "\t ", "", "a?b", "?", "<NA>"]], "s string")
    got = [r[0] for r in cleaning.nullify_tokens(df).collect()]
    assert got == [None, " nan", "NAN", None, None, "a?b", None, None]
    again = [r[0] for r in cleaning.nullify_tokens(cleaning.nullify_tokens(df)).collect()]
    assert again == got


def test_drop_nonpositive_keeps_nulls(spark):
    df = spark.createDataFrame([(None, 2), (0.0, 2), (None, -1), (3.0, 1)], "unit_price double, quantity int")
    kept = {(r[0], r[1]) for r in cleaning.drop_nonpositive(df).collect()}
    assert kept == {(None, 2), (3.0, 1)}


def test_standardize_codes(spark):
    df = spark.createDataFrame([("42.0",), ("1234567",), (None,), (" 3477 ",)], "territory_id string")
    got = [r[0] for r in cleaning.standardize_codes(df, "territory_id").collect()]
    assert got == ["00042", "1234567", None, "03477"]


def test_staff_dates(spark):
    df = spark.createDataFrame([(v,) for v in ["2019-03-04", "3/4/1990", "31/02/2019", "04.03.2019",
                                               "4 mar 2019", "1978-01-28 00:00:00", "not known", None]], "d string")
    got = [r[0] for r in df.select(parse_date("d", cleaning.STAFF_DATE_FORMATS)).collect()]
    assert got == [dt.date(2019, 3, 4), dt.date(1990, 3, 4), None, dt.date(2019, 3, 4), dt.date(2019, 3, 4),
                   dt.date(1978, 1, 28), None, None]


def test_round_half_away(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (-0.125,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got == [1.0, 0.13, -0.13, 2.68]
    large = _col(spark, [2e15, -2e15, 1e300, float("inf"), None])
    assert [r[0] for r in large.select(round_half_away("x", 4)).collect()] == [2e15, -2e15, 1e300, float("inf"), None]


def test_histogram_bins(spark):
    df = _col(spark, [0.0, 1.0, 2.0, 10.0, None])
    rows = outliers.histogram(df, "x", 5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 1, 0, 0, 1]
    assert rows[-1]["upper"] == 10.0
    const = outliers.histogram(_col(spark, [3.0, 3.0]), "x", 25).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in const] == [(1, 3.0, 3.0, 2)]


def test_anova_matches_brute_force(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice("abc"), rnd.random() * (1 + "abc".index(g))) for g in "abc" * 200 for _ in [0]]
    df = spark.createDataFrame(rows, "g string, x double")
    got = stats.one_way_anova(df, "x", "g", "t").first()
    xs = np.array([r[1] for r in rows])
    m = xs.mean()
    ssb = sum(len(v) * (np.mean(v) - m) ** 2 for v in
              [[x for g, x in rows if g == k] for k in "abc"])
    sst = ((xs - m) ** 2).sum()
    assert got["ss_between"] == pytest.approx(round(ssb, 4), abs=1e-4)
    assert got["ss_total"] == pytest.approx(round(sst, 4), abs=1e-4)
    assert 0 <= got["eta"] <= 1


def test_anova_of_nearly_equal_means(spark):
    rows = [(g, 1e8 + d + e) for g, d in (("a", 0.0), ("b", 0.25)) for e in (-1.0, 1.0) for _ in range(500)]
    got = stats.one_way_anova(spark.createDataFrame(rows, "g string, x double"), "x", "g", "t").first()
    assert (got["ss_between"], got["ss_within"], got["ss_total"]) == (31.25, 2000.0, 2031.25)


def test_top_percent_keeps_ties(spark):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([9, 9, 9, 5, 4, 3, 2, 1, 1, 0])],
                               "customer_code string, spend double")
    got = reports.top_percent(df, "spend", 10).collect()
    assert sorted(r["spend"] for r in got) == [9.0, 9.0, 9.0]


def test_append_checked_reasons(spark):
    batch = spark.createDataFrame([(1, 1), (1, 1), (None, 2), (2, 9), (3, 1), (4, 1)],
                                  "order_id bigint, product_id bigint")
    target = spark.createDataFrame([(4, 1)], "order_id bigint, product_id bigint")
    orders = spark.createDataFrame([(1,), (2,), (4,)], "order_id bigint")
    products = spark.createDataFrame([(1,), (2,)], "product_id bigint")
    out = validation.append_checked(target, batch, ["order_id", "product_id"],
                                    [("unknown order", orders, "order_id", "order_id"),
                                     ("unknown product", products, "product_id", "product_id")])
    got = Counter((r["order_id"], r["product_id"], r["reason"]) for r in out.collect())
    assert got == Counter({(1, 1, "duplicate key"): 2, (None, 2, "missing key"): 1, (2, 9, "unknown product"): 1,
                           (3, 1, "unknown order"): 1, (4, 1, "duplicate key"): 1})


def test_replicate_law(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k bigint, v string")
    out = files.replicate_rows(df)
    assert out.count() == 3 * 700
    assert Counter(tuple(r) for r in out.collect()) == {(1, "a"): 1400, (2, None): 700}


def test_csv_round_trip_is_exact(spark, tmp_path):
    # Made-up text with padding, quotes, line breaks, accents, empty and NULL values.
    rows = [(1, '  padded  ', 'say "hi"', 1.5, dt.date(2020, 1, 2)),
            (2, 'line\nbreak', '', None, None),
            (3, None, 'Ünïcödé, comma', -0.0001, dt.date(1999, 12, 31))]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, x double, d date")
    path = str(tmp_path / "out")
    files.write_csv(df, path)
    back = files.read_back_csv(spark, path, df.schema)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())


def test_write_csv_refuses_input_folder(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.createDataFrame([(1,)], "a int").write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(ValueError):
        files.write_csv(df, src)


def test_write_clustered_law(spark, tmp_path):
    rnd = random.Random(2)
    rows = [(rnd.choice(["AAAAA", "BBBBB", "CCCCC", None] + ["HOT"] * 6), dt.date(2020, 1, 1 + rnd.randrange(28)), i)
            for i in range(600)]
    df = spark.createDataFrame(rows, "customer_code string, order_date date, order_id bigint")
    back = files.write_clustered(df, str(tmp_path / "c"), ["customer_code", "order_date"], partitions=4)
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)
    per_file = back.withColumn("f", F.input_file_name()).collect()
    by_file: dict = {}
    for r in per_file:
        by_file.setdefault(r["f"], []).append((r["customer_code"] is not None, r["customer_code"] or "", r["order_date"]))
    for keys in by_file.values():
        assert keys == sorted(keys)
    assert len(by_file) > 1


def test_lookup_filter_reaches_scan(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from cleanledger.plans import analytics
    from cleanledger.sources.tables import read_table
    orders = read_table(spark, root, "customer_orders")
    clustered = files.write_clustered(orders, str(tmp_path / "by_customer"), ["customer_code"])
    q = analytics.lookup_orders_at_scale(clustered, "AAAAA", dt.date(2020, 1, 1))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "customer_code" in plan.split("PushedFilters")[1][:300]


def test_schema_types_declared(spark):
    df = spark.createDataFrame([("6.0",), ("x",), (" 7 ",)], "n string")
    from cleanledger.sources.tables import conform_schema
    out = conform_schema(df, T.StructType([T.StructField("n", T.IntegerType())]))
    assert [r[0] for r in out.collect()] == [6, None, 7]


def test_quantiles_of_many_tables_in_shared_passes(spark):
    many = spark.range(500).select((F.col("id") * 7 % 499).cast("double").alias("a"),
                                   (F.col("id") % 3).cast("double").alias("b"))
    few = spark.range(40).select((F.col("id") % 2).cast("double").alias("c"))
    first, second = (q.first() for q in stats.quantile_rows([(many, {"a": [0.25, 0.75], "b": [0.5]}), (few, {"c": [1.0]})]))
    want_a = np.percentile(np.array([i * 7 % 499 for i in range(500)], dtype=float), [25, 75])
    assert math.isclose(first["a__q0"], want_a[0]) and math.isclose(first["a__q1"], want_a[1])
    assert first["b__q0"] == 1.0 and second["c__q0"] == 1.0


def test_deduplicating_twice_removes_nothing_more(spark):
    from cleanledger.sources.tables import SALES_TABLES, read_table
    for name in SALES_TABLES:
        df = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), name)
        once = cleaning.drop_repeated_rows(df).cache()
        assert cleaning.drop_repeated_rows(once).count() == once.count() <= df.count()
        assert once.exceptAll(df).count() == 0, "stored values changed"


def test_invoice_totals_with_one_hot_order(spark):
    # Made-up lines: order 1 holds a third of all lines; some lines have NULL
    # prices or no known order.
    rnd = random.Random(7)
    lines = []
    for i in range(300):
        oid = 1 if i % 3 == 0 else rnd.choice([2, 3, 4, 5, None])
        price = None if i % 17 == 0 else round(rnd.uniform(1, 50), 2)
        lines.append((oid, i, price, rnd.randint(1, 9), rnd.choice([0.0, 0.05, 0.25])))
    ldf = spark.createDataFrame(lines, "order_id bigint, product_id bigint, unit_price double, "
                                       "quantity int, discount double")
    orders = [(o, dt.date(2021, 1, o), "C" + str(o % 2), None if o == 5 else 3.5 * o) for o in (1, 2, 3, 5)]
    odf = spark.createDataFrame(orders, "order_id bigint, order_date date, customer_code string, freight double")
    cdf = spark.createDataFrame([("C0", "Zeta", "x", "y", "111"), ("C1", "Alpha", "x", "y", "222")],
                                "customer_code string, company_name string, address string, city string, phone string")
    got = reports.invoice_lines(ldf, odf, cdf)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    freight = {o: f for o, _, _, f in orders}
    totals: dict = {}
    for oid, _, p, q, d in lines:
        if oid in freight and p is not None:
            totals[oid] = totals.get(oid, 0.0) + p * q * (1 - d)
    expected = Counter()
    for oid, pid, p, q, d in lines:
        if oid in freight:
            expected[(oid, pid, round(totals.get(oid, 0.0) + (freight[oid] or 0.0), 6))] += 1
    rows = got.select("order_id", "product_id", "order_total").collect()
    assert Counter((r[0], r[1], round(r[2], 6)) for r in rows) == expected


def test_replacing_a_table_leaves_other_files_alone(spark, tmp_path):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    found = tmp_path / "found"
    found.mkdir()
    (found / "keep.txt").write_text("not written by the library")
    for target in (str(tmp_path / "t"), str(found)):
        assert sorted(r.x for r in versions.replace_table(a, target).collect()) == [1, 2]
        assert [r.x for r in versions.replace_table(b, target).collect()] == [3]
        assert sorted(r.x for r in versions.create_and_append(a, target).collect()) == [1, 2]
    assert (found / "keep.txt").read_text() == "not written by the library"
    with pytest.raises(Exception):
        files.write_table(a, str(found))


def test_scale_conf_sizes_partitions():
    from cleanledger.session import scale_conf
    mib = 1024 * 1024
    assert scale_conf(10 * mib)["spark.sql.shuffle.partitions"] == "8"
    assert scale_conf(1024 * 256 * mib)["spark.sql.shuffle.partitions"] == "1024"
    assert scale_conf(100 * 1024 ** 4)["spark.sql.shuffle.partitions"] == "409600"
    conf = scale_conf(10 * 1024 ** 3, partition_bytes=128 * mib)
    assert conf["spark.sql.shuffle.partitions"] == "80"
    assert conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(128 * mib)
    assert conf["spark.sql.files.maxPartitionBytes"] == str(128 * mib)
