"""Cleaning rules on made-up raw rows, including every kind of bad cell."""

from __future__ import annotations

from flowsentry.operators import clean as cl
from flowsentry.schema import FLOW_COLUMNS
from flowsentry.sources.flows import merge_by_name
from tests.helpers import raw_flow_frame, raw_flow_row

F1 = "a/flows-0.csv"
F2 = "b/flows-1.csv"


def audit_rows(spark):
    rows = [
        raw_flow_row(F1, 2, " BENIGN\t"),
        raw_flow_row(F2, 9, "BENIGN"),                               # repeats line 2 of F1
        raw_flow_row(F1, 3, None),                                   # unlabeled
        raw_flow_row(F1, 4, " \t "),                                 # unlabeled after stripping
        raw_flow_row(F1, 5, "DDoS", flow_bytes_s="Infinity"),
        raw_flow_row(F1, 6, "DDoS", flow_duration="abc"),
        raw_flow_row(F1, 7, "DDoS", flow_duration="1d"),
        raw_flow_row(F1, 8, "DDoS", flow_duration=""),
        raw_flow_row(F1, 9, "DDoS", flow_packets_s=" NaN "),
        raw_flow_row(F1, 10, "DDoS", flow_iat_min="-inf"),
        raw_flow_row(F1, 11, "DDoS", idle_min=None),
        raw_flow_row(F1, 12, "PortScan", flow_duration="16777216"),
        raw_flow_row(F1, 13, "PortScan", flow_duration="16777217"),
        raw_flow_row(F1, 12, "PortScan", flow_duration="16777216"),  # re-delivered copy
    ]
    return raw_flow_frame(spark, rows)


def test_audit_counts_partition_the_input(spark):
    got = cl.cleaning_audit(audit_rows(spark)).collect()[0].asDict()
    assert got == {"input_rows": 14, "missing_cells": 7, "unlabeled_rows": 2, "incomplete_rows": 7,
                   "duplicate_rows": 2, "clean_rows": 3}


def test_clean_rows_keep_first_copy_and_strip_labels(spark):
    rows = cl.clean_flows(audit_rows(spark)).collect()
    kept = sorted((r["source_file"], r["line_no"], r["label"]) for r in rows)
    assert kept == [(F1, 2, "BENIGN"), (F1, 12, "PortScan"), (F1, 13, "PortScan")]


def test_values_that_differ_below_float_precision_both_survive(spark):
    rows = cl.clean_flows(audit_rows(spark)).filter("label = 'PortScan'").collect()
    assert [r["flow_duration"] for r in rows] == [16777216.0, 16777216.0]


def test_signed_and_exponent_numbers_parse(spark):
    rows = [raw_flow_row(F1, 2, "BENIGN", flow_duration="-13", flow_iat_min=" 1.5e3 ", idle_min="+.5")]
    got = cl.clean_flows(raw_flow_frame(spark, rows)).collect()[0]
    assert (got["flow_duration"], got["flow_iat_min"], got["idle_min"]) == (-13.0, 1500.0, 0.5)


def test_exports_bind_by_name_not_position(spark):
    first = raw_flow_frame(spark, [raw_flow_row(F1, 2, "BENIGN", flow_duration="5", destination_port="80")])
    reordered = ["label", *reversed(FLOW_COLUMNS), "line_no", "source_file"]
    second = raw_flow_frame(spark, [raw_flow_row(F2, 2, "BENIGN", flow_duration="7", destination_port="22")],
                            reordered)
    got = {r["source_file"]: (r["flow_duration"], r["destination_port"])
           for r in cl.clean_flows(merge_by_name([first, second])).collect()}
    assert got == {F1: (5.0, 80.0), F2: (7.0, 22.0)}


def test_no_benign_class_flags_everything(spark):
    rows = [raw_flow_row(F1, 2, "DDoS"), raw_flow_row(F1, 3, "PortScan", flow_duration="2")]
    flagged = cl.with_binary_label(cl.clean_flows(raw_flow_frame(spark, rows)), has_benign=False)
    assert {r["label_binary"] for r in flagged.collect()} == {1}
