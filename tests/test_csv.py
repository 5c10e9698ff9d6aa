"""CSV loading edge cases; every file is made up for the test."""

import datetime as dt

import pytest

from lodestar.jobs import loading
from lodestar.sources import csv as csvsrc
from lodestar.sources.raw import RAW_SCHEMAS
from lodestar.sources.tables import TableStore


def _write(tmp_path, name, text):
    p = tmp_path / name
    p.write_text(text, encoding="utf-8")
    return str(p)


def test_headers_tokens_and_types(spark, tmp_path):
    path = _write(tmp_path, "t.csv", (
        ' Zip Code ,Ints,Gappy,Empty,Flags,GappyFlags,Dates,Text\n'
        '01037,1,2,,True,True,2018-01-01,"a ""b"", c"\n'
        '02000,2,,,False,,2018-01-02,NA\n'
        '03000,3,1.5,,True,False,2018-01-03, NA\n'))
    text = csvsrc.null_tokens(csvsrc.read_csv_text(spark, path))
    assert text.columns[:-1] == ["zip_code", "ints", "gappy", "empty", "flags", "gappyflags", "dates", "text"]
    plan = csvsrc.infer_types(text, text_columns=("zip_code",))
    assert plan.types == {"zip_code": "string", "ints": "bigint", "gappy": "double", "empty": "double",
                          "flags": "boolean", "gappyflags": "string", "dates": "string", "text": "string"}
    loaded = csvsrc.load_csv(spark, path, "t", text_columns=("zip_code",))
    got = sorted(loaded.df.collect(), key=lambda r: r["zip_code"])
    assert got[0]["zip_code"] == "01037" and got[0]["text"] == 'a "b", c'
    assert got[1]["text"] is None and got[2]["text"] == " NA"
    assert [r["flags"] for r in got] == [True, False, True]


def test_no_rows_gives_strings(spark, tmp_path):
    path = _write(tmp_path, "e.csv", "a,b\n")
    plan = csvsrc.infer_types(csvsrc.read_csv_text(spark, path))
    assert plan.types == {"a": "string", "b": "string"}


def test_quoted_newline_is_one_row(spark, tmp_path):
    path = _write(tmp_path, "n.csv", 'a,b\n"line1\nline2",2\n')
    df = csvsrc.read_csv_text(spark, path)
    assert [(r["a"], r["b"]) for r in df.collect()] == [("line1\nline2", "2")]


def test_unparsable_timestamp_fails_the_load(spark, tmp_path):
    path = _write(tmp_path, "o.csv", "order_id,order_purchase_timestamp\no1,2018-01-01 10:00:00\no2,xx\no3,\n")
    with pytest.raises(csvsrc.LoadError):
        csvsrc.load_csv(spark, path, "orders", timestamp_columns=("order_purchase_timestamp",))
    loaded = csvsrc.load_csv(spark, path, "orders", timestamp_columns=("order_purchase_timestamp",),
                             fail_on_unparsable=False)
    assert loaded.unparsable == {"order_purchase_timestamp": 1}
    assert sorted(r[1] for r in loaded.df.collect() if r[1]) == [dt.datetime(2018, 1, 1, 10)]


def test_missing_file_keeps_previous_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "raw"))
    d = tmp_path / "csv"
    d.mkdir()
    (d / "orders.csv").write_text("order_id,customer_id\no1,c1\n")
    loading.ingest_raw_files(spark, str(d), store, {"orders": "orders.csv"}).collect()
    (d / "orders.csv").unlink()
    audit = loading.ingest_raw_files(spark, str(d), store, {"orders": "orders.csv"}).collect()
    assert audit == []
    assert [tuple(r) for r in store.read("orders").collect()] == [("o1", "c1")]


def test_bulk_export(spark, tmp_path):
    df = spark.createDataFrame([("a,b", 'x"y', " lead ", None, "São")], "a string, b string, c string, d string, e string")
    lines = [r["line"] for r in loading.bulk_export_lines(spark, df, str(tmp_path / "out")).collect()]
    assert lines == ['"a,b","x""y", lead ,\\N,São']


def test_multiline_detection(spark, tmp_path):
    plain = _write(tmp_path, "p.csv", 'a,b\n"x ""q"" y",2\nz,3\n')
    spanning = _write(tmp_path, "s.csv", 'a,b\n"line1\nline2",2\n')
    assert not csvsrc.has_multiline_fields(spark, plain)
    assert csvsrc.has_multiline_fields(spark, spanning)
    assert [tuple(r)[:2] for r in csvsrc.read_csv_text(spark, plain).collect()] == [('x "q" y', "2"), ("z", "3")]
    assert [tuple(r)[:2] for r in csvsrc.read_csv_text(spark, spanning).collect()] == [("line1\nline2", "2")]


def test_malformed_rows_and_guarded_inference(spark, tmp_path):
    path = _write(tmp_path, "m.csv", "a,b\n1,2\n3,4,5\n")
    with pytest.raises(csvsrc.LoadError, match="malformed"):
        csvsrc.load_csv(spark, path, "m")
    kept = csvsrc.load_csv(spark, path, "m", fail_on_malformed=False)
    assert kept.malformed_rows == 1
    odd = _write(tmp_path, "g.csv", "a,b\n1d,y\n2,n\n")
    plan = csvsrc.infer_types(csvsrc.read_csv_text(spark, odd))
    assert plan.types == {"a": "string", "b": "string"}


@pytest.mark.parametrize("table", loading.RAW_FILES)
@pytest.mark.parametrize("extra", [1, -1])
def test_wrong_number_of_fields_is_refused(spark, tmp_path, table, extra):
    columns = [c.split()[0] for c in RAW_SCHEMAS[f"raw_{table}"].split(", ")]
    rows = [",".join(columns), "," * (len(columns) - 1), ",".join(["1"] * (len(columns) + extra))]
    path = _write(tmp_path, f"{table}.csv", "\n".join(rows) + "\n")
    with pytest.raises(csvsrc.LoadError, match="malformed"):
        loading.load_table(spark, path, table, fail_on_unparsable=False)


def test_plain_scan_changes_no_value(spark, tmp_path):
    path = _write(tmp_path, "c.csv", ",".join(loading.CUSTOMER_COLUMNS) + '\nNA,None,007,null,"a, ""b"""\n,x,, y ,\n')
    assert [tuple(r) for r in loading.scan_csv_table(spark, path).collect()] == [
        ("NA", "None", "007", "null", 'a, "b"'), (None, "x", None, " y ", None)]
    short = _write(tmp_path, "s.csv", ",".join(loading.CUSTOMER_COLUMNS) + "\na,b\n")
    with pytest.raises(csvsrc.LoadError, match="malformed"):
        loading.scan_csv_table(spark, short)
