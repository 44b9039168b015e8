"""Streaming jobs over the workshop's arrival-ordered tables.

All three read their tables with Structured Streaming's file source and keep
their progress in a checkpoint folder, so a stopped job resumes where it
stopped. Their sinks are idempotent delta tables (``deltas``), so a batch
replayed after a stop changes nothing.

* ``stream_part_usage_stock``: usages may arrive out of usage_seq order (late
  rows). The state is each part's lot count and usage total at the end of
  every usage_seq range; a batch replays a touched part from the range of its
  earliest new usage only, so nothing is applied twice, a late usage lands in
  its place in the order, and the work per batch is bounded by how late rows
  are rather than by a part's history.
* ``stream_last_service``: a streaming max aggregation per vehicle whose state
  lives in the checkpoint; late visits simply update the max.
* ``stream_invoice_totals``: a join of two streams. Its state keeps each side's
  rows by visit, so a batch looks up the partners of its new rows only and
  never reads earlier invoices or visits again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wrenchworks.functions.columns import floor_div, invoice_total, stock_value
from wrenchworks.operators.stock import chunk_end_states
from wrenchworks.plans.publishing import tables_written
from wrenchworks.schema import LOT_SIZE, PART_USAGE, PAYMENTS, SERVICE_RECORDS
from wrenchworks.session import new_run_dir
from wrenchworks.sources.tables import is_dir, path_exists, read_table, table_path, write_table
from wrenchworks.streaming.deltas import merge_deltas, read_all, read_latest, write_delta


def table_stream(spark: SparkSession, source: str, name: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the files of one table.

    ``source`` is a base folder holding ``<name>.parquet`` (one file, or a
    folder of part files), or else a folder whose Parquet files all belong to
    the table and arrive over time.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    source = source.rstrip("/")
    if source.endswith(".parquet"):
        return reader.parquet(source)
    named = table_path(source, name)
    if not path_exists(spark, named):
        return reader.option("pathGlobFilter", "*.parquet").parquet(source)
    if is_dir(spark, named):
        return reader.parquet(named)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)


# Keep the state of streams on disk, and save only what a batch changed.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside use ``STATE_CONF``; the session gets its own settings back."""
    before = {k: spark.conf.get(k, None) for k in STATE_CONF}
    for k, v in STATE_CONF.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _run(stream: DataFrame, work_dir: str, handler, output_mode: str = "append") -> None:
    """Take all available data through ``handler``, from where the last run with this folder stopped."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
    writer = writer.option("checkpointLocation", f"{work_dir}/_checkpoint").trigger(availableNow=True)
    with _state_on_disk(stream.sparkSession):
        query = writer.start()
        query.awaitTermination()


# ---- stock -------------------------------------------------------------------

USAGE_COLS = ("part_id", "usage_seq", "quantity")
# Width of the usage_seq ranges whose end states are kept.
RANGE_WIDTH = 1_000_000
STATE_SCHEMA = StructType().add("part_id", "long").add("seq_range", "long").add("lots", "long").add("used", "long")


def _usage_store_schema() -> StructType:
    fields = {f.name: f for f in PART_USAGE.schema.fields}
    return StructType([fields[c] for c in USAGE_COLS]).add("seq_range", "long")


def _end_of_each_part(states: DataFrame) -> DataFrame:
    """Per part, the state of its highest range: lots added and usage total so far."""
    last = states.groupBy("part_id").agg(F.max_by(F.struct("lots", "used"), "seq_range").alias("_s"))
    return last.select("part_id", F.col("_s.lots").alias("lots"), F.col("_s.used").alias("used"))


def part_usage_stock_handler(parts: DataFrame, work_dir: str, range_width: int = RANGE_WIDTH):
    """foreachBatch handler keeping, per part and usage_seq range, the lots and usage after the range.

    A batch replays each part it touches from the range of its earliest new
    usage, starting from the stored state before that range; a late usage
    therefore costs a replay of the usages after it, not of the part's history.
    """
    opening = parts.select("part_id", F.col("quantity").alias("q0"))
    usage_root, state_root = f"{work_dir}/usage", f"{work_dir}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = (
            batch.where(F.col("part_id").isNotNull())
            .select(*USAGE_COLS)
            .withColumn("seq_range", floor_div(F.col("usage_seq"), range_width))
        )
        write_delta(new, usage_root, batch_id, partition_by="seq_range")
        starts = new.groupBy("part_id").agg(F.min("seq_range").alias("_start"))
        first = starts.agg(F.min("_start")).scalar()
        if first is None:
            return
        states = read_latest(spark, state_root, ["part_id", "seq_range"], STATE_SCHEMA)
        before = _end_of_each_part(
            states.join(starts, "part_id").where(F.col("seq_range") < F.col("_start")).drop("_start")
        )
        start_stock = (
            opening.join(starts.select("part_id"), "part_id")
            .join(before, "part_id", "left")
            .select(
                "part_id",
                F.coalesce("lots", F.lit(0)).alias("_lots0"),
                F.coalesce("used", F.lit(0)).alias("_used0"),
                (F.col("q0") - F.coalesce("used", F.lit(0)) + F.lit(LOT_SIZE) * F.coalesce("lots", F.lit(0))).alias("q0"),
            )
        )
        replay = (
            read_all(spark, usage_root, _usage_store_schema())
            .where(F.col("seq_range") >= F.lit(first))
            .drop("batch_id")
            .dropDuplicates(["usage_seq"])
            .join(starts, "part_id")
            .where(F.col("seq_range") >= F.col("_start"))
            .select("part_id", "usage_seq", "quantity", F.col("seq_range").alias("_bucket"))
        )
        ends = chunk_end_states(start_stock.select("part_id", "q0"), replay)
        new_states = ends.join(start_stock, "part_id").select(
            "part_id",
            F.col("_bucket").alias("seq_range"),
            (F.col("_lots0") + F.col("lots")).alias("lots"),
            (F.col("_used0") + F.col("used")).alias("used"),
        )
        write_delta(new_states, state_root, batch_id)
        merge_deltas(spark, state_root, ["part_id", "seq_range"], STATE_SCHEMA, batch_id)

    return handle


def current_stock(spark: SparkSession, parts: DataFrame, work_dir: str) -> DataFrame:
    """The stock table: each part's stock after every usage seen, opening stock for parts never used."""
    last = _end_of_each_part(read_latest(spark, f"{work_dir}/state", ["part_id", "seq_range"], STATE_SCHEMA))
    quantity = (
        F.when(F.col("lots").isNotNull(), F.col("quantity") - F.col("used") + F.lit(LOT_SIZE) * F.col("lots"))
        .otherwise(F.col("quantity"))
        .cast("int")
    )
    return (
        parts.join(last, "part_id", "left")
        .withColumn("quantity", quantity)
        .withColumn("total_price", stock_value("purchase_price", "quantity"))
        .select(*parts.columns)
    )


def _write_current(spark: SparkSession, base_dir: str, work_dir: str, name: str, table: DataFrame) -> DataFrame:
    """Write the whole table as the stream left it, and show it and its reports in the catalog."""
    run_dir = f"{work_dir}/tables/{uuid.uuid4().hex}"
    written = write_table(table, f"{run_dir}/{name}")
    tables_written(spark, base_dir, run_dir, [name])
    return written


def stream_part_usage_stock(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    usage_source: str | None = None,
    max_files: int | None = None,
    range_width: int = RANGE_WIDTH,
) -> DataFrame:
    """Run the usage stream to the end of the available data, write the part table and return its stock.

    Re-running with the same ``work_dir`` resumes from the checkpoint.
    """
    work_dir = work_dir or new_run_dir(spark, "stream_part_usage_stock")
    parts = read_table(spark, base_dir, "spare_parts")
    stream = table_stream(spark, usage_source or base_dir, "part_usage", PART_USAGE.schema, max_files)
    _run(stream.select(*USAGE_COLS), work_dir, part_usage_stock_handler(parts, work_dir, range_width))
    written = _write_current(spark, base_dir, work_dir, "spare_parts", current_stock(spark, parts, work_dir))
    return written.select("part_id", "quantity", "total_price")


# ---- last service ---------------------------------------------------------------

LAST_SERVICE_SCHEMA = StructType().add("vehicle_id", "long").add("last_delivery", "date")


def last_service_handler(work_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        root = f"{work_dir}/last_service"
        write_delta(batch.select("vehicle_id", "last_delivery"), root, batch_id)
        merge_deltas(batch.sparkSession, root, "vehicle_id", LAST_SERVICE_SCHEMA, batch_id)

    return handle


def current_last_service(spark: SparkSession, vehicles: DataFrame, work_dir: str) -> DataFrame:
    """Vehicles with a visit take the stream's latest delivery date; others keep theirs."""
    latest = read_latest(spark, f"{work_dir}/last_service", "vehicle_id", LAST_SERVICE_SCHEMA).withColumn(
        "_hit", F.lit(True)
    )
    last = F.when(F.col("_hit"), F.col("last_delivery")).otherwise(F.col("prev_service"))
    return vehicles.join(latest, "vehicle_id", "left").withColumn("prev_service", last).select(*vehicles.columns)


def stream_last_service(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    records_source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep each vehicle's last service date from the stream of visits, late ones included, and write the vehicle table."""
    work_dir = work_dir or new_run_dir(spark, "stream_last_service")
    vehicles = read_table(spark, base_dir, "vehicles")
    visits = table_stream(spark, records_source or base_dir, "service_records", SERVICE_RECORDS.schema, max_files)
    latest = (
        visits.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.max("delivery_date").alias("last_delivery"))
    )
    _run(latest, work_dir, last_service_handler(work_dir), "update")
    written = _write_current(spark, base_dir, work_dir, "vehicles", current_last_service(spark, vehicles, work_dir))
    return written.select("vehicle_id", "prev_service")


# ---- invoice totals ---------------------------------------------------------------

TOTAL_SCHEMA = StructType().add("payment_id", "long").add("record_id", "long").add("total_amount", "decimal(10,2)")


def total_changes(pays: DataFrame, visits: DataFrame) -> DataFrame:
    """The stream of invoice totals: every invoice on arrival without a total, and again when its visit is there too."""
    arrived = pays.select("payment_id", "record_id", F.lit(None).cast("decimal(10,2)").alias("total_amount"), F.lit(False).alias("met"))
    costs = visits.where(F.col("record_id").isNotNull()).select("record_id", invoice_total().alias("total_amount"))
    met = pays.where(F.col("record_id").isNotNull()).select("payment_id", "record_id").join(costs, "record_id")
    return arrived.unionByName(met.withColumn("met", F.lit(True)))


def invoice_totals_handler(work_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # An invoice that arrives with or after its visit has both rows in one batch.
        last = F.max_by(F.struct("record_id", "total_amount"), F.struct("met", "record_id", "total_amount"))
        totals = batch.groupBy("payment_id").agg(last.alias("_t")).select("payment_id", "_t.*")
        write_delta(totals, f"{work_dir}/totals", batch_id)

    return handle


def stream_invoice_totals(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    payments_source: str | None = None,
    records_source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain every invoice's taxed total from the streams of invoices and visits.

    An invoice whose visit arrives later gets its total when the visit arrives,
    however late, so the join keeps all invoices and visits as its state, on
    disk (``STATE_CONF``). The state is spread over as many
    partitions as the session has shuffle partitions when the stream first starts.
    """
    work_dir = work_dir or new_run_dir(spark, "stream_invoice_totals")
    pays = table_stream(spark, payments_source or base_dir, "payments", PAYMENTS.schema, max_files)
    visits = table_stream(spark, records_source or base_dir, "service_records", SERVICE_RECORDS.schema, max_files)
    _run(total_changes(pays, visits), work_dir, invoice_totals_handler(work_dir))
    return read_latest(spark, f"{work_dir}/totals", "payment_id", TOTAL_SCHEMA)
