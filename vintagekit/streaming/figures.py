"""Streaming jobs over appended figures.

Sources are folders into which new Parquet files land; ``file_glob`` picks the table's files.
Every job keeps its checkpoint in the shared folder, so a restarted query resumes where the last
committed micro-batch ended, and every sink write is an append whose repetition the reader absorbs,
so a re-run micro-batch never double counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vintagekit.plans.store import dedupe_figures
from vintagekit.runtime import scratch_dir
from vintagekit.sources import files
from vintagekit.sources.tables import FIGURES_SCHEMA, SCHEMAS, table_path

DEDUPE_KEYS = ["organisation_id", "organisation_name", "year", "quarter", "original"]
FIGURE_COLUMNS = [f.name for f in FIGURES_SCHEMA.fields]


def table_stream(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``table`` from ``source_dir`` with the declared schema.

    Without ``file_glob`` the table is what batch jobs read: one file, or a folder of part files.
    With it, the files of that name landing in ``source_dir``.
    """
    folder = table_path(source_dir, table)
    if file_glob is None and files.is_folder(spark, folder):
        source_dir, file_glob = folder, "*.parquet"
    r = (spark.readStream.schema(SCHEMAS[table])
         .option("pathGlobFilter", file_glob or f"{table}.parquet"))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def _run(query_builder, available_now: bool, checkpoint: str, trigger_seconds: int) -> StreamingQuery:
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()


def start_period_counts(figures: DataFrame, out_root: str, available_now: bool = True,
                        trigger_seconds: int = 60) -> StreamingQuery:
    """Maintain rows per (year, quarter, original) as figures arrive.

    Each micro-batch appends the counts it changed. Counts only grow, so the largest is the current one
    (see ``read_period_counts``), and a repeated micro-batch changes nothing.
    """
    counts = figures.groupBy("year", "quarter", "original").agg(F.count(F.lit(1)).alias("n_rows"))

    def record(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("error").parquet(f"{out_root}/changes/epoch={epoch}-{uuid.uuid4().hex[:8]}")

    return _run(counts.writeStream.outputMode("update").foreachBatch(record), available_now,
                f"{out_root}/_checkpoint", trigger_seconds)


def read_period_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The current counts: the largest of each quarter and vintage over every appended change."""
    changes = spark.read.parquet(f"{out_root}/changes/epoch=*")
    return changes.groupBy("year", "quarter", "original").agg(F.max("n_rows").alias("n_rows"))


def stream_period_counts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Live row counts per quarter and vintage over the streamed store; returns the table once
    every file present has been processed."""
    out_root = out_root or scratch_dir(spark, "period-counts")
    q = start_period_counts(table_stream(spark, tables_dir, "staff_figures"), out_root)
    q.awaitTermination()
    return read_period_counts(spark, out_root)


def start_figure_dedupe(figures: DataFrame, out_root: str, available_now: bool = True,
                        trigger_seconds: int = 60) -> StreamingQuery:
    """Maintain one row per (organisation_id with NULLs equal, name, quarter, vintage): the row
    with the smallest id, whatever the arrival order.

    The streaming aggregate keeps each key's current minimum in the state store and each
    micro-batch emits only the keys it changed. Those rows are appended under
    ``out_root/changes`` (every attempt in its own folder), so a micro-batch costs in proportion
    to its own size, never to the table. A key's minimum only decreases, so the table is the
    smallest-id row per key over all appended changes (see ``read_deduplicated``); a repeated
    micro-batch only repeats rows that this reduction absorbs.
    """
    others = [c for c in FIGURE_COLUMNS if c not in DEDUPE_KEYS and c != "id"]
    best = figures.groupBy(*DEDUPE_KEYS).agg(F.min(F.struct("id", *others)).alias("_m"))

    def record(batch: DataFrame, epoch: int) -> None:
        changed = batch.select(*DEDUPE_KEYS, "_m.*").select(*FIGURE_COLUMNS)
        changed.write.mode("error").parquet(f"{out_root}/changes/epoch={epoch}-{uuid.uuid4().hex[:8]}")

    return _run(best.writeStream.outputMode("update").foreachBatch(record), available_now,
                f"{out_root}/_checkpoint", trigger_seconds)


def read_deduplicated(spark: SparkSession, out_root: str) -> DataFrame:
    """The deduplicated figures: the smallest-id row per key over every appended change."""
    changes = spark.read.schema(FIGURES_SCHEMA).parquet(f"{out_root}/changes/epoch=*")
    return dedupe_figures(changes)


def stream_figure_dedupe(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """A deduplicated copy of the streamed store, equal to the batch dedupe once drained."""
    out_root = out_root or scratch_dir(spark, "figure-dedupe")
    q = start_figure_dedupe(table_stream(spark, tables_dir, "staff_figures"), out_root)
    q.awaitTermination()
    return read_deduplicated(spark, out_root)
