"""Ingest uploaded export files into curated tables, restartably.

Layout of an ingest folder::

    <out>/runs/<run>/orders, names, trips, quarantine, taken   (Parquet)
    <out>/committed/<run>                                      (an empty file)

Pending files are assigned to runs once per call, in order of first arrival,
and their lines are written once, apart for each run. A run parses the
not-yet-committed lines of its files, writes its tables and then adds its file
to ``committed``. Readers only read the runs named there, so a stopped run
leaves nothing visible and a restart redoes exactly the missing work. Progress is the set
of committed (file_id, line_no) keys: files already taken are skipped, a
second delivery of a file adds nothing, and late lines of a finished file are
picked up by the next run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.operators.ranking import running_totals
from platebook.operators.uploads import export_meta, ingest_rows, rejected_with_text
from platebook.plans.commits import commit_file, names_in
from platebook.session import fresh_work_dir
from platebook.sources.uploads import NAMES_FILE, ORDER_FILE, TRIPS_FILE, distinct_lines, parsed_files

TABLES = {"orders": ORDER_FILE, "names": NAMES_FILE, "trips": TRIPS_FILE}
QUARANTINE = "quarantine"


def committed_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    runs = names_in(spark, os.path.join(out_dir, "committed"))
    return spark.read.parquet(*[os.path.join(out_dir, "runs", run, table) for run in runs]) if runs else None


TAKEN = "taken"


def _committed_keys(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """(file_id, line_no) of every line some committed run has taken."""
    return committed_table(spark, out_dir, TAKEN)


class StopRequested(RuntimeError):
    """Raised by the ``stop_before_commit`` hook to simulate a stopped job."""


def _assign_runs(files: DataFrame, files_per_run: int | None, runs: int | None) -> DataFrame:
    """file_id, run: consecutive files in arrival order share a run.

    ``files_per_run`` caps the files of a run; ``runs`` splits the pending
    lines into about that many runs of equal line counts (a file is never
    split, so a very large file may form a run of its own).
    """
    if files_per_run is None and runs is None:
        return files.select("file_id", F.lit(0).cast("long").alias("run"))
    if files_per_run is not None and runs is not None:
        raise ValueError("give files_per_run or runs, not both")
    if files_per_run is not None:
        weighted, budget = files.withColumn("_w", F.lit(1).cast("long")), float(files_per_run)
    else:
        total = files.agg(F.sum("lines")).first()[0] or 0
        weighted, budget = files.withColumn("_w", F.col("lines")), max(1.0, total / runs)
    ordered = running_totals(weighted, [F.col("first"), F.col("file_id")], "_w", "_before")
    return ordered.select("file_id", F.floor(F.col("_before") / F.lit(budget)).cast("long").alias("run"))


def ingest_uploads(
    spark: SparkSession,
    upload_lines: DataFrame,
    exports: DataFrame,
    out_dir: str,
    files_per_run: int | None = None,
    stop_before_commit: int | None = None,
    runs: int | None = None,
) -> int:
    """Ingest every uncommitted uploaded line of the three export file types.

    Files are taken in order of first arrival (then id) and committed in
    runs: one run by default, runs of at most ``files_per_run`` files, or
    about ``runs`` runs of equal line counts, whose size grows with the data
    so the number of commits does not. ``stop_before_commit=k`` stops just
    before the k-th commit (for restart tests). Returns the number of runs
    committed by this call.
    """
    keys = ["file_id", "line_no"]
    lines = distinct_lines(upload_lines).where(F.col("file_name").isin(*TABLES.values()))
    # Progress as of this call; the runs below only add files not in it.
    done = _committed_keys(spark, out_dir)
    pending = lines if done is None else lines.join(done, keys, "left_anti")
    files = pending.groupBy("file_id").agg(
        F.min("received_at").alias("first"), F.count(F.lit(1)).alias("lines")
    )
    assigned = _assign_runs(files, files_per_run, runs).checkpoint(eager=True)
    run_ids = sorted(r["run"] for r in assigned.select("run").distinct().collect())
    # The lines that no committed run has taken, with the headers that late lines need.
    taken_before = F.lit(False)
    if done is not None:
        lines = lines.join(done.withColumn("_done", F.lit(True)), keys, "left")
        taken_before = F.col("_done").isNotNull()
    wanted = (
        lines.withColumn("_taken", ~taken_before)
        .where(F.col("_taken") | (F.col("line_no") == 0))
        .select(*upload_lines.columns, "_taken")
    )
    work = fresh_work_dir(spark, "ingest-lines")
    wanted.join(assigned, "file_id").hint("rebalance", "run").write.partitionBy("run").parquet(work)
    meta = export_meta(exports)
    committed = 0
    for run_id in run_ids:
        run = f"run-{uuid.uuid4().hex}"
        folder = os.path.join(out_dir, "runs", run)
        subset = spark.read.schema(wanted.schema).parquet(os.path.join(work, f"run={run_id}"))
        # Lines whose header has not arrived cannot be parsed yet; they stay untaken for a later run.
        headed = subset.where(F.col("line_no") == 0).select("file_id").distinct()
        taken = subset.where("_taken").join(headed, "file_id", "left_semi").select(*keys)
        subset = subset.drop("_taken")
        parsed = parsed_files(spark, subset).checkpoint(eager=True)
        for table, file_name in TABLES.items():
            ingest_rows(parsed, exports, file_name, meta).write.parquet(os.path.join(folder, table))
        rejected_with_text(subset, parsed).write.parquet(os.path.join(folder, QUARANTINE))
        taken.write.parquet(os.path.join(folder, TAKEN))
        if stop_before_commit is not None and committed + 1 >= stop_before_commit:
            raise StopRequested(f"stopped before commit {committed + 1}")
        commit_file(spark, os.path.join(out_dir, "committed"), run)
        committed += 1
    return committed


def read_ingested(spark: SparkSession, out_dir: str, table: str = "orders") -> DataFrame | None:
    """The committed rows of one ingested table (``orders``, ``names``, ``trips``, ``quarantine``)."""
    return committed_table(spark, out_dir, table)
