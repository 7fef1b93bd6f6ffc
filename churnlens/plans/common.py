"""Shared steps of the jobs: cleaned lines, the stored snapshot, the scored snapshot.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the input tables and
the job writes what it stores under :func:`churnlens.sources.storage.folder_root`
for that folder, unless an explicit ``out_root`` is given.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.cleaning import clean_transactions
from churnlens.operators.snapshot import (
    SNAPSHOT_DDL,
    customer_snapshot,
    pick_reference_date,
    snapshot_columns,
)
from churnlens.sources.storage import folder_root, input_state, path_exists, read_run, read_stored, write_run
from churnlens.sources.tables import INVOICE_LINES, read_invoice_lines, table_path

log = logging.getLogger("churnlens")


def output_root(spark: SparkSession, data_dir: str, out_root: str | None = None) -> str:
    """Folder the jobs of ``data_dir`` store into (explicit, or under the shared folder)."""
    return (out_root or folder_root(spark, data_dir)).rstrip("/")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchase lines of the folder's raw invoice table (lazy)."""
    return clean_transactions(read_invoice_lines(spark, data_dir))


def stored_snapshot(
    spark: SparkSession,
    clean: DataFrame,
    path: str,
    ref: dt.date | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build the snapshot at ``ref`` (picked when None), store it, read it back.

    The snapshot is written partitioned by ``reference_date``; a rerun replaces
    only its own date. Reading the stored rows back cuts the lineage, so the
    ranking and model steps that follow scan a small table, not the raw lines.
    """
    if ref is None:
        ref = pick_reference_date(clean)
    snap = customer_snapshot(clean, ref)
    stored = write_run(snap, path, "reference_date", run_id or uuid.uuid4().hex)
    log.info("stored snapshot for %s at %s", ref, path)
    return stored.where(F.col("reference_date") == F.lit(ref)).select(*snapshot_columns())


def snapshot(
    spark: SparkSession, data_dir: str, out_root: str | None = None, *, rebuild: bool = False
) -> DataFrame:
    """The customer snapshot of the folder's invoice lines, as stored.

    Jobs that only read it reuse a complete one. It is built (and marked complete
    for the present input) when missing, when the invoice lines have changed
    since, or when ``rebuild`` is set, as the snapshot job itself does.
    """
    root = output_root(spark, data_dir, out_root)
    path = posixpath.join(root, "features", "customer_snapshot")
    ready = posixpath.join(root, "features", "customer_snapshot_complete")
    state = input_state(spark, table_path(data_dir, INVOICE_LINES))
    marker_ddl = "reference_date date, run_id string, input_state string"
    if not rebuild and path_exists(spark, ready):
        done = read_stored(spark, ready, marker_ddl).first()
        if done and done["input_state"] == state:
            stored = read_run(spark, path, SNAPSHOT_DDL, done["run_id"])
            return stored.where(F.col("reference_date") == F.lit(done["reference_date"])).select(*snapshot_columns())
    clean = clean_lines(spark, data_dir)
    ref, run_id = pick_reference_date(clean, lines=read_invoice_lines(spark, data_dir)), uuid.uuid4().hex
    out = stored_snapshot(spark, clean, path, ref, run_id)
    spark.createDataFrame([(ref, run_id, state)], marker_ddl).write.mode("overwrite").parquet(ready)
    return out
