"""CSV round trips, typed import and the keyed layout."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelens.plans import io_jobs
from tablelens.sources.csv import read_csv, write_csv
from tablelens.sources.storage import import_tables, keyed_layout
from tablelens.sources.tables import MissingColumnsError, read_table, schema_of
from tests.conftest import normalise

PASSENGER_DDL = (
    "PassengerId bigint, Survived int, Pclass int, Name string, Sex string, Age double, "
    "SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string"
)

# Made-up passengers for the test: names with commas, doubled quotes, accents and a line
# of only spaces; nulls and an empty string.
ODD_PASSENGERS = [
    (1, 0, 3, 'Braund, Mr. Owen "Harris"', "male", 22.0, 1, 0, "A/5 21171", 7.25, None, "S"),
    (2, 1, 1, "Cumings, Mrs. John (Florence Briggs Thayer)", "female", None, 1, 0, "PC 17599", 71.2833, "C85", "C"),
    (3, 1, 3, "Žáček, Miss. Ünïcødé ñ 漢字", "female", 0.42, 0, 2, "", 0.0, "", None),
    (4, 0, 2, "   ", "male", 80.0, 0, 0, 'T "1"', 512.3292, "B57 B59 B63", "Q"),
]


def test_csv_round_trip_keeps_every_value(spark, tmp_dir):
    df = spark.createDataFrame(ODD_PASSENGERS, PASSENGER_DDL)
    write_csv(df, f"{tmp_dir}/p")
    back = read_csv(spark, f"{tmp_dir}/p", schema=schema_of("passengers"), null_tokens=())
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_csv_reader_binds_by_header_and_reads_na_as_null(spark, tmp_dir):
    path = f"{tmp_dir}/hand.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('Name,PassengerId,Fare,Embarked\n"Smith, Mr. ""Joe""",10,NA,S\nNA,11,3.5,\n')
    got = read_csv(spark, path)
    assert got.columns == ["Name", "PassengerId", "Fare", "Embarked"]
    assert dict(got.dtypes) == {"Name": "string", "PassengerId": "int", "Fare": "double", "Embarked": "string"}
    rows = sorted(got.collect(), key=lambda r: r["PassengerId"])
    assert tuple(rows[0]) == ('Smith, Mr. "Joe"', 10, None, "S")
    assert tuple(rows[1]) == (None, 11, 3.5, None)
    with pytest.raises(MissingColumnsError) as err:
        read_csv(spark, path, schema=schema_of("passengers"), table="passengers")
    assert "Survived" in str(err.value) and "Cabin" in str(err.value)


def test_whole_numbers_with_a_point_and_unreadable_values(spark, tmp_dir):
    # Made-up file: whole numbers as written next to gaps, and values that are no numbers.
    with open(f"{tmp_dir}/n.csv", "w", encoding="utf-8") as f:
        f.write("a,b,c\n70.0,1e3,x\n,9007199254740993.0,1.5\n-7,5,2\n")
    assert sorted(read_csv(spark, f"{tmp_dir}/n.csv", schema=StructType.fromDDL("b bigint, a int")).collect()) == [(5, -7), (1000, 70), (9007199254740993, None)]
    with pytest.raises(Exception, match="uploads: column c should be int, but holds x|column c should be int, but holds 1.5"):
        read_csv(spark, f"{tmp_dir}/n.csv", schema=StructType.fromDDL("c int"), table="uploads").collect()
    counted = Observation()
    rows = read_csv(spark, f"{tmp_dir}/n.csv", schema=StructType.fromDDL("a int, c int"), unreadable=counted).collect()
    assert sorted(r.c or 0 for r in rows) == [0, 0, 2] and counted.get == {"a": 0, "c": 2}


def test_inferred_types_take_the_expected_one_where_open(spark, tmp_dir):
    with open(f"{tmp_dir}/t.csv", "w", encoding="utf-8", newline="") as f:
        f.write('id,age,ticket,cabin,fare,code,name\n1,30,0071,,NaN,5D,"two\r\nlines"\n2,31,12,NA,1.5,3F,"a, ""b"""\n')
    expected = StructType.fromDDL("id bigint, age double, ticket string, cabin string, fare double, code double, name string")
    got = read_csv(spark, f"{tmp_dir}/t.csv", expected=expected, multiline=True)
    assert dict(got.dtypes) == {"id": "bigint", "age": "double", "ticket": "string", "cabin": "string", "fare": "double", "code": "string", "name": "string"}
    rows = sorted(got.drop("fare").collect())
    assert list(map(tuple, rows)) == [(1, 30.0, "0071", None, "5D", "two\r\nlines"), (2, 31.0, "12", None, "3F", 'a, "b"')]


def test_csv_export_job_round_trips(spark, sf001, duck, tmp_dir):
    back = io_jobs.run_csv_export(spark, sf001, out_dir=f"{tmp_dir}/export")
    assert normalise(back.collect()) == duck.rows(io_jobs.CSV_EXPORT_SQL)
    lines = spark.read.text(f"{tmp_dir}/export").collect()
    header = [r["value"] for r in lines if r["value"].startswith("PassengerId")]
    assert header and header[0] == ",".join(schema_of("passengers").fieldNames())


def test_import_counts_written_rows_and_registers_views(spark, sf001, duck, tmp_dir):
    counts = io_jobs.run_commerce_import(spark, sf001, out_dir=f"{tmp_dir}/imported")
    assert normalise(counts.collect()) == duck.rows(io_jobs.COMMERCE_IMPORT_SQL)
    assert spark.table("order_lines").schema["price"].dataType.simpleString() == "decimal(12,2)"


def test_import_fails_naming_missing_columns(spark, sf0001, tmp_dir):
    broken = spark.read.parquet(f"{sf0001}/payments.parquet").drop("payment_value", "payment_type")
    with pytest.raises(MissingColumnsError) as err:
        import_tables(spark, {"payments": broken}, f"{tmp_dir}/bad")
    assert err.value.table == "payments" and set(err.value.missing) == {"payment_value", "payment_type"}


def test_keyed_layout_joins_without_shuffle(spark, sf0001, tmp_dir):
    frames = {n: read_table(spark, sf0001, n) for n in ("shop_orders", "order_lines", "payments")}
    counts = keyed_layout(spark, frames, f"{tmp_dir}/keyed", num_buckets=4, database="keyed_test")
    assert {r["table_name"]: r["n_rows"] for r in counts.collect()} == {n: df.count() for n, df in frames.items()}
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("keyed_test.order_lines").join(spark.table("keyed_test.payments"), "order_id")
        per_order = joined.groupBy("order_id").agg(F.count(F.lit(1)))
        plan = per_order._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert per_order.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
