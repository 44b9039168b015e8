"""Streaming jobs end where the batch rules end, across restarts and late rows.

Input files are cut from the sample tables into arrival batches that are
written one after another; the arrival order is shuffled so that usages and
visits come late, and some invoices arrive before their visit.
"""

from __future__ import annotations

import os
import random
from decimal import Decimal as D

import pyarrow.parquet as pq

from workshop_samples import data_dir, normalized_rows
from wrenchworks import jobs
from wrenchworks.streaming.deltas import merge_deltas, read_latest, write_delta
from wrenchworks.streaming.jobs import stream_invoice_totals, stream_last_service, stream_part_usage_stock


class Arrivals:
    """A table cut into ``pieces`` files in a random arrival order, written on demand."""

    def __init__(self, scratch, name, pieces, seed):
        table = pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        order = list(range(table.num_rows))
        random.Random(seed).shuffle(order)
        shuffled = table.take(order)
        size = -(-table.num_rows // pieces)
        self.pieces = [shuffled.slice(i * size, size) for i in range(pieces)]
        self.folder = os.path.join(scratch, f"arrivals-{name}-{seed}")
        os.makedirs(self.folder, exist_ok=True)

    def arrive(self, start, stop=None):
        for i in range(start, stop if stop is not None else len(self.pieces)):
            pq.write_table(self.pieces[i], os.path.join(self.folder, f"part-{i:03d}.parquet"))


def spoil(folder):
    """Replace every Parquet file below ``folder`` by text made up for the test, which no reader accepts."""
    for at, _, files in os.walk(folder):
        for name in files:
            if name.endswith(".parquet"):
                with open(os.path.join(at, name), "w") as f:
                    f.write("not a table")


def test_stock_stream_survives_restart_and_late_rows(spark, scratch):
    base = data_dir("sf0.001")
    usage = Arrivals(scratch, "part_usage", 4, 1)
    source = usage.folder
    work = os.path.join(scratch, "stock-stream")
    usage.arrive(0, 2)
    # Narrow usage_seq ranges, so late rows land in earlier ranges and replays start mid-history.
    stream_part_usage_stock(spark, base, work, usage_source=source, max_files=1, range_width=97).collect()
    usage.arrive(2)
    got = stream_part_usage_stock(spark, base, work, usage_source=source, max_files=1, range_width=97)
    want = jobs.consume_stock(spark, base)
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())
    again = stream_part_usage_stock(spark, base, work, usage_source=source, max_files=1, range_width=97)
    assert normalized_rows(again.collect()) == normalized_rows(want.collect())


def test_stock_stream_with_one_wide_range_matches_batch_rule(spark, scratch):
    base = data_dir("sf0.001")
    usage = Arrivals(scratch, "part_usage", 3, 5)
    work = os.path.join(scratch, "stock-stream-wide")
    usage.arrive(0)
    got = stream_part_usage_stock(spark, base, work, usage_source=usage.folder, max_files=1)
    assert normalized_rows(got.collect()) == normalized_rows(jobs.consume_stock(spark, base).collect())


def test_last_service_stream_matches_batch_rule(spark, scratch):
    base = data_dir("sf0.001")
    visits = Arrivals(scratch, "service_records", 3, 2)
    source = visits.folder
    work = os.path.join(scratch, "last-service-stream")
    visits.arrive(0, 1)
    stream_last_service(spark, base, work, records_source=source, max_files=1).collect()
    visits.arrive(1)
    got = stream_last_service(spark, base, work, records_source=source, max_files=1)
    assert normalized_rows(got.collect()) == normalized_rows(jobs.refresh_last_service(spark, base).collect())


def test_invoice_stream_totals_invoices_whose_visit_comes_later(spark, scratch):
    base = data_dir("sf0.001")
    pays = Arrivals(scratch, "payments", 2, 3)
    visits = Arrivals(scratch, "service_records", 2, 4)
    pay_src, rec_src = pays.folder, visits.folder
    work = os.path.join(scratch, "invoice-stream")
    pays.arrive(0)
    visits.arrive(0, 1)
    stream_invoice_totals(spark, base, work, payments_source=pay_src, records_source=rec_src).collect()
    # What came in earlier is not read again.
    spoil(pay_src)
    spoil(rec_src)
    visits.arrive(1)
    got = stream_invoice_totals(spark, base, work, payments_source=pay_src, records_source=rec_src)
    want = jobs.compute_invoice_total(spark, base).join(
        spark.read.parquet(os.path.join(base, "payments.parquet")).select("payment_id", "record_id"), "payment_id"
    ).select("payment_id", "record_id", "total_amount")
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())


def test_invoice_stream_on_hand_worked_rows(spark, scratch):
    """Made-up invoices: 1 before its visit, 2 after it, 3 without a visit, 4 for an unknown one, 5 for a visit without costs."""
    folder = os.path.join(scratch, "few-invoices")
    visits = "record_id long, service_cost decimal(10,2), material_cost decimal(10,2)"

    def arrive(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    arrive("payments", [(1, 10), (3, None), (4, 99)], "payment_id long, record_id long")
    arrive("service_records", [(20, D(100), D(50)), (30, None, D(5)), (None, D(1), D(1))], visits)
    first = stream_invoice_totals(spark, folder, f"{folder}/work")
    assert sorted(map(tuple, first.select("payment_id", "total_amount").collect())) == [(1, None), (3, None), (4, None)]
    arrive("payments", [(2, 20), (5, 30)], "payment_id long, record_id long")
    arrive("service_records", [(10, D(10), D(0))], visits)
    got = {r.payment_id: r.total_amount for r in stream_invoice_totals(spark, folder, f"{folder}/work").collect()}
    assert {k: v and float(v) for k, v in got.items()} == {1: 11.8, 2: 177.0, 3: None, 4: None, 5: None}


def test_merged_deltas_spare_readers_the_earlier_ones(spark, scratch):
    root, schema = os.path.join(scratch, "deltas"), "key long, value long"
    as_type = spark.createDataFrame([], schema).schema

    def batch(batch_id, rows):
        write_delta(spark.createDataFrame(rows, schema), root, batch_id)
        merge_deltas(spark, root, "key", as_type, batch_id, every=3)

    for i in range(3):
        batch(i, [(0, i), (i + 1, i)])
    spoil(root)
    batch(3, [(1, 30), (7, 30)])
    got = sorted(map(tuple, read_latest(spark, root, "key", as_type).collect()))
    assert got == [(0, 2), (1, 30), (2, 1), (3, 2), (7, 30)]
