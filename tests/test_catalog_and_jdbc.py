"""Catalog registration of the fact and the JDBC settings builders (no
database is started by these tests)."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from support import tables_dir
from ledgerline import jobs
from ledgerline.plans import publish
from ledgerline.plans.export import month_table
from ledgerline.sources import catalog
from ledgerline.sources.jdbc import JdbcConnection
from ledgerline.sources.warehouse import Warehouse


def test_published_fact_can_be_declared_in_the_catalog(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    published = jobs.fact_month_range(spark, tables_dir("sf0.001"), wh, dt.date(1900, 1, 1), dt.date(2100, 1, 1))
    db = f"gold_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / 'catalog'}'")
    publish.register_fact_table(spark, f"{db}.fct_monthly_usage", wh.path(publish.FACT_TABLE))
    publish.register_fact_table(spark, f"{db}.fct_monthly_usage", wh.path(publish.FACT_TABLE))
    spark.sql(f"MSCK REPAIR TABLE {db}.fct_monthly_usage")
    table = catalog.scan_named_table(spark, db, "fct_monthly_usage")
    assert table.count() == publish.read_fact(spark, wh).count()
    assert table.filter(F.col("month_year") == dt.date(2025, 1, 1)).count() == published.filter(
        F.col("month_year") == dt.date(2025, 1, 1)
    ).count()


def test_named_tables_fall_back_to_views(spark):
    frame = spark.createDataFrame([(1,)], "x int")
    catalog.register_named_table(frame, "staging_test", "things")
    assert catalog.scan_named_table(spark, "staging_test", "things").collect()[0].x == 1


def test_connection_options_and_month_tables():
    # Made-up connection settings for the test; nothing connects to them.
    conn = JdbcConnection("jdbc:postgresql://db.example/warehouse", "org.postgresql.Driver", "loader", "secret", {"ssl": "true"})
    assert conn.options() == {
        "url": "jdbc:postgresql://db.example/warehouse",
        "ssl": "true",
        "driver": "org.postgresql.Driver",
        "user": "loader",
        "password": "secret",
    }
    assert month_table("gold.fct_monthly_usage", dt.date(2025, 2, 1)) == "gold.fct_monthly_usage_2025_02"
