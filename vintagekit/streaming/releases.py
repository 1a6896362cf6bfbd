"""Continuous release ingestion: grid rows stream in, in any order and any split, and each
complete, valid release is appended exactly once.

A grid carries no end-of-sheet marker, so a release can only be judged once its rows have all
arrived. Every micro-batch is therefore first made durable in the shared folder (each attempt in
its own folder; a re-run epoch only repeats identical rows, which the loader de-duplicates by
release and row), and releases are validated and published when the stream is drained. Publication reuses the batch loader with ``resume=True``, so releases already
committed by an earlier run or a restart are skipped and none is appended twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vintagekit.plans.loads import load_releases
from vintagekit.plans.releases import ReleaseInputs
from vintagekit.runtime import scratch_dir
from vintagekit.sources.figure_store import open_store
from vintagekit.sources.tables import SCHEMAS, Tables
from vintagekit.streaming.figures import _run, table_stream


def start_grid_capture(grid: DataFrame, out_root: str, available_now: bool = True,
                       trigger_seconds: int = 60) -> StreamingQuery:
    """Persist each micro-batch of grid rows under ``out_root/grid/epoch=<n>-<attempt>``."""

    def capture(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("error").parquet(f"{out_root}/grid/epoch={epoch}-{uuid.uuid4().hex[:8]}")

    return _run(grid.writeStream.foreachBatch(capture), available_now,
                f"{out_root}/_checkpoint", trigger_seconds)


def captured_grid(spark: SparkSession, out_root: str) -> DataFrame:
    return (spark.read.schema(SCHEMAS["release_grid"])
            .parquet(f"{out_root}/grid/epoch=*").select("release_id", "row_idx", "cells"))


def publish_arrived(spark: SparkSession, manifest: DataFrame, organisation: DataFrame,
                    store: str, out_root: str) -> DataFrame:
    """Validate the captured releases and append the valid ones not yet committed."""
    inputs = ReleaseInputs(manifest, captured_grid(spark, out_root), organisation)
    return load_releases(inputs, store, out_root, resume=True)


def stream_release_ingest(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                          grid_dir: str | None = None, grid_glob: str | None = None,
                          store: str | None = None) -> DataFrame:
    """Stream the release grid, then append every valid release to ``store`` once; returns the rows
    appended."""
    out_root = out_root or scratch_dir(spark, "release-stream")
    grid = table_stream(spark, grid_dir or tables_dir, "release_grid", file_glob=grid_glob)
    start_grid_capture(grid, out_root).awaitTermination()
    t = Tables(spark, tables_dir)
    store = open_store(spark, store, t.staff_figures)
    return publish_arrived(spark, t.release_manifest, t.organisation, store, out_root)
