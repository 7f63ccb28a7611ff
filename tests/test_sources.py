"""Loading delivered CSV files, and tables that later runs replace. All rows are made up here."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cleanledger.sources import files, versions
from cleanledger.sources.tables import ALL_TABLES, SCHEMAS, load_csv_dataset, read_csv, read_table, text_schema

ORDERS = SCHEMAS["customer_orders"]
HEADER = ",".join(ORDERS.names)


def order(*cells: str) -> str:
    return ",".join(cells + ("",) * (len(ORDERS) - len(cells)))


def loaded(spark, path) -> list[tuple]:
    return [tuple(r) for r in read_csv(spark, str(path), ORDERS).collect()]


@pytest.mark.parametrize("name", ALL_TABLES)
def test_every_table_survives_delivery_as_csv(spark, tmp_path, name):
    given = files.drop_binary(read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), name))
    files.write_csv(given.select(*[F.col(c).cast("string") for c in given.columns]), str(tmp_path / f"{name}.csv"))
    got = load_csv_dataset(spark, str(tmp_path), [name])[name]
    from cleanledger.operators.cleaning import nullify_tokens
    want = nullify_tokens(given).replace(float("nan"), None)
    assert got.schema == text_schema(name)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_quotes_breaks_marks_and_unreadable_cells(spark, tmp_path):
    path = tmp_path / "orders.csv"
    lines = [HEADER, order("1", '" a ""b"", c"', "7.0", "2020-02-29", "2020", "31/01/2020", "x", "1e3", '"first\nsecond"', "Zoë\t"),
             order("6.5", "N/A", "", "2020-02-30", "", "", "", "NaN", " ", '"-"')]
    path.write_bytes(b"\xef\xbb\xbf" + "\r\n".join(lines).encode())
    none = (None,) * 5
    assert loaded(spark, path) == [
        (1, ' a "b", c', 7, dt.date(2020, 2, 29), None, None, None, 1000.0, "first\nsecond", "Zoë\t", *none), (None,) * 15]
    plain = tmp_path / "plain.csv"
    plain.write_bytes(b"\xef\xbb\xbf" + "\n".join([HEADER, order("5", "AB")]).encode())
    assert loaded(spark, plain)[0][:2] == (5, "AB")


def test_header_alone_gives_no_rows(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(HEADER + "\n")
    df = read_csv(spark, str(tmp_path / "orders.csv"), ORDERS)
    assert df.schema == ORDERS and df.count() == 0


def test_only_files_with_line_breaks_stay_whole(spark, tmp_path):
    """A large file is split over tasks even where another file of the folder can't be."""
    folder = tmp_path / "new orders.csv"
    folder.mkdir()
    rows = "\n".join(order(str(i), "ABCDE", "3", "2020-01-01", *[""] * 4, "a name that fills the line") for i in range(30_000))
    (folder / "large.csv").write_text(f"{HEADER}\n{rows}\n")
    (folder / "small.csv").write_text(HEADER + "\n" + order("-1", '"two\nlines"') + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        df = read_csv(spark, str(folder), ORDERS)
        assert df.rdd.getNumPartitions() > 5
        assert df.count() == 30_001 and df.where("order_id = -1").first()["customer_code"] == "two\nlines"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_replaced_table_reads_its_older_version(spark, tmp_path):
    target = str(tmp_path / "t")
    versions.replace_table(spark.range(3), target, {"removed": 4})
    old = versions.read_current(spark, target)
    versions.replace_table(old.where("id > 0"), target)
    assert sorted(r.id for r in versions.read_current(spark, target).collect()) == [1, 2]
    assert old.count() == 3
    versions.create_and_append(spark.range(5), target)
    log = sorted((r.version, r.row_count, r.counts) for r in versions.table_log(spark, target).collect())
    assert log == [(1, 3, {"removed": 4}), (2, 2, {}), (3, 0, {}), (4, 5, {})]
    assert versions.replace_table(spark.range(9).where("id > 10"), target).count() == 0
    assert versions.current_version(spark, target).row_count == 0


def test_other_process_replaces_the_table(spark, tmp_path):
    target = str(tmp_path / "t")
    run = ("import sys; from cleanledger.session import build_session; from cleanledger.sources.versions import replace_table; "
           "s = build_session('local[1]', conf={'spark.ui.enabled': 'false'}); replace_table(s.range(int(sys.argv[2])), sys.argv[1])")
    for rows in (4, 2):
        subprocess.run([sys.executable, "-c", run, target, str(rows)], check=True, timeout=300,
                       cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert versions.read_current(spark, target).count() == 2
    assert versions.current_version(spark, target).row_count == 2


def test_missing_table_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        versions.read_current(spark, str(tmp_path / "none"))


def test_clustered_copies_grow_in_files_not_in_file_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 100)
    df = spark.range(1000).withColumn("k", F.col("id") % 7)
    back = files.write_clustered(df, str(tmp_path / "c"), ["k", "id"])
    sizes = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 1000 and len(sizes) >= 8 and max(sizes) < 250


def test_rows_are_dealt_evenly_before_they_are_repeated(spark, tmp_path):
    path, size = str(tmp_path / "one-row-group"), "spark.sql.files.maxPartitionBytes"
    spark.range(20_000).coalesce(1).write.parquet(path)
    before = spark.conf.get(size)
    spark.conf.set(size, "2000")
    try:
        made = files.replicate_rows(spark.read.parquet(path), (2, 3)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(size, before)
    assert sum(r["count"] for r in made) == 120_000
    assert max(r["count"] for r in made) < 2 * 120_000 / spark.sparkContext.defaultParallelism


def test_repeated_rows_are_clustered_before_they_are_repeated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 100)
    df = spark.range(90).select(F.when(F.col("id") % 7 > 0, F.col("id") % 7).alias("k"), "id")
    back = files.write_clustered(df, str(tmp_path / "c"), ["k"], factors=(2, 5))
    assert sorted(r["id"] for r in back.collect()) == sorted(list(range(90)) * 10)
    by_file = {}
    for r in back.withColumn("f", F.input_file_name()).collect():
        by_file.setdefault(r["f"], []).append(-1 if r["k"] is None else r["k"])
    assert len(by_file) > 4 and all(keys == sorted(keys) for keys in by_file.values())
