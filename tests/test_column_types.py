"""Column types against values worked out by hand."""

from __future__ import annotations

import pytest

from flowsentry.operators.column_types import column_types, number_types, select_numeric


def test_types_and_selected_columns(spark):
    rows = [("1", "-129", " 2147483648", "1.5", "abc", None, "9223372036854775808", "7"),
            ("127", "NaN", "0", "Infinity", "1", " ", "1", "1d"),
            (None, "4", "-5", "2e3", "2", "nan", "2", "8")]
    names = ["a", "b b", "c", "d", "e", "f", "g", "h"]
    df = spark.createDataFrame(rows, ", ".join(f"`{n}` STRING" for n in names)).repartition(3)
    types = column_types(df)
    assert [tuple(r)[1:] for r in types.orderBy("position").collect()] == [
        ("a", "tinyint", 2, 0), ("b b", "smallint", 2, 0), ("c", "bigint", 3, 0), ("d", "double", 3, 0),
        ("e", "string", 3, 1), ("f", "void", 0, 0), ("g", "double", 3, 0), ("h", "string", 3, 1)]
    kept = select_numeric(df, types)
    assert kept.dtypes == [("a", "tinyint"), ("b b", "smallint"), ("c", "bigint"), ("d", "double"), ("g", "double")]
    assert sorted((r["c"], r["d"]) for r in kept.collect()) == [(-5, 2000.0), (0, None), (2147483648, 1.5)]

    lenient = {r["column"]: r["type"] for r in column_types(df, max_text_share=0.34).collect()}
    assert (lenient["e"], lenient["h"], lenient["f"]) == ("tinyint", "tinyint", "void")
    with pytest.raises(ValueError):
        select_numeric(df.select("e", "f"), column_types(df.select("e", "f")))
    assert {r["type"] for r in column_types(df.limit(0)).collect()} == {"void"}


def test_other_cells_do_not_change_a_type(spark):
    rows = [("7", "9223372036854775807", "-9223372036854775809", "NaN", " 32768 ", "127.0"),
            ("", "-9223372036854775808", "1", "Infinity", "\t", "1"),
            ("abc", None, "1", "x", "-32768", "1e400"), ("300", "+5", "1", None, "+1", " ")]
    df = spark.createDataFrame(rows, "a STRING, b STRING, c STRING, d STRING, e STRING, f STRING").repartition(3)
    assert {tuple(r) for r in number_types(df).collect()} == {
        ("a", "SMALLINT", 2, 1, 1), ("b", "BIGINT", 3, 1, 0), ("c", "DOUBLE", 4, 0, 0), ("d", "STRING", 0, 1, 3),
        ("e", "INT", 3, 1, 0), ("f", "DOUBLE", 2, 1, 1)}
