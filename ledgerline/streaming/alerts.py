"""Alerts to subscribers whose usage passes an allowance, kept while usage streams in.

The three feeds are one streaming query. Each micro-batch adds what arrived to a
table of arrivals, under the batch's number, and then finds the alerts of the months
it touched anew. A batch repeated after a failure replaces its own arrivals, and
alerts follow from all arrivals of a month, so neither restarts nor late files nor
the cut into batches change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.spreading import partitions_for
from ledgerline.plans import allowances
from ledgerline.plans.incremental import _materialise, _month_in
from ledgerline.plans.publish import empty_months
from ledgerline.schemas import KEYS
from ledgerline.sources.warehouse import Warehouse

ARRIVALS = "state.usage_arrivals"
ALERTS = "gold.allowance_alerts"


def _take_in(warehouse: Warehouse, limits: DataFrame, batch: DataFrame, number: int) -> None:
    spark = batch.sparkSession
    partitions = partitions_for(batch)
    arrived = _materialise(allowances.by_arrival(batch, partitions).drop("day"))
    months = [row.month_year for row in arrived.select("month_year").distinct().collect()]
    if not months:
        return
    (
        arrived.withColumn("batch", F.lit(number))
        .repartitionByRange(partitions, "month_year", "loaded_at")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_year", "batch")
        .parquet(warehouse.path(ARRIVALS))
    )
    stored = warehouse.read(spark, ARRIVALS, f"{allowances.ARRIVALS_DDL}, month_year date, batch int")
    alerts = _materialise(allowances.allowance_alerts(stored.where(_month_in(F.col("month_year"), set(months))), limits))
    (
        alerts.hint("rebalance", "month_year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_year")
        .parquet(warehouse.path(ALERTS))
    )
    with_alerts = {row.month_year for row in alerts.select("month_year").distinct().collect()}
    empty_months(spark, warehouse.path(ALERTS), [m for m in months if m not in with_alerts], alerts.schema)


def read_alerts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    schema = f"{allowances.ALERTS_DDL}, month_year date"
    if not warehouse.exists(spark, ALERTS):
        return spark.createDataFrame([], schema).select(*KEYS, "resource", "allowance", "used", "exceeded_at")
    return warehouse.read(spark, ALERTS, schema).select(*KEYS, "resource", "allowance", "used", "exceeded_at")


def stream_allowance_alerts(
    spark: SparkSession, warehouse: Warehouse, feeds: dict[str, DataFrame], users: DataFrame, plans: DataFrame
) -> DataFrame:
    """Consume the usage that has arrived in the streams ``feeds`` so far, keep
    the alerts current, then stop. Returns all alerts. A later run goes on from there."""
    limits = _materialise(allowances.user_allowances(users, plans))
    query = (
        allowances.usage_arrivals(feeds)
        .writeStream.option("checkpointLocation", warehouse.path("state.stream_allowance_alerts"))
        .foreachBatch(lambda batch, number: _take_in(warehouse, limits, batch, number))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_alerts(spark, warehouse)
