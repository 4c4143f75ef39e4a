"""Reading a folder tree of raw CSV exports with different column orders.

The files are made up for the test."""

from __future__ import annotations

from flowsentry.sources.flows import normalize_headers, read_csv_exports


def test_headers_are_stripped_and_repeats_suffixed():
    assert normalize_headers([" A", " H", "H ", "Label"]) == ["A", "H", "H.1", "Label"]


def test_files_bind_by_name_with_exact_line_numbers(spark, tmp_path):
    (tmp_path / "day1").mkdir()
    (tmp_path / "day1" / "a.csv").write_text(" Destination Port, Flow Duration,Label\n80,5,BENIGN\n22,7,DDoS\n")
    (tmp_path / "b.CSV").write_text("Label,Flow Duration,Destination Port\r\nPortScan,9,443\r\n")
    (tmp_path / "notes.txt").write_text("not a flow file\n")
    rows = read_csv_exports(spark, str(tmp_path)).collect()
    got = sorted((r["source_file"].split("/")[-1], r["line_no"], r["destination_port"], r["flow_duration"], r["label"])
                 for r in rows)
    assert got == [("a.csv", 2, "80", "5", "BENIGN"), ("a.csv", 3, "22", "7", "DDoS"),
                   ("b.CSV", 2, "443", "9", "PortScan")]


def test_a_large_file_is_numbered_by_several_tasks(spark, tmp_path):
    rows = [(f"{i}", "x" * (i % 40)) for i in range(2, 5002)]
    (tmp_path / "large.csv").write_text("Flow Duration,Label\n" + "".join(f"{n},{text}\n" for n, text in rows))
    (tmp_path / "small.csv").write_text("Label,Flow Duration\nBENIGN,2\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        found = read_csv_exports(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 3
        assert all(r["flow_duration"] == str(r["line_no"]) for r in found.collect())
        assert sorted(r["line_no"] for r in found.collect() if r["source_file"].endswith("large.csv")) == list(range(2, 5002))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
