"""Streams whose input arrives as several files in shuffled order equal the batch results."""

import os
import random

from pyspark.sql import functions as F

from vintagekit.plans import loads, store
from vintagekit.runtime import scratch_dir
from vintagekit.sources.tables import Tables
from vintagekit.streaming import figures as sf


def split_into_files(spark, df, folder, name, parts=5, seed=7):
    """Write ``df`` as ``parts`` Parquet files named ``<name>-<k>.parquet``, in shuffled order."""
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    tagged = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for k in order:
        path = os.path.join(folder, f"_tmp_{k}")
        tagged.filter(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(path)
        produced = [f for f in os.listdir(path) if f.endswith(".parquet")]
        os.rename(os.path.join(path, produced[0]), os.path.join(folder, f"{name}-{k}.parquet"))


def test_dedupe_stream_equals_batch_dedupe(spark, odd, tmp_path):
    figures = Tables(spark, odd).staff_figures
    split_into_files(spark, figures, str(tmp_path), "staff_figures")
    out = scratch_dir(spark, "test-stream-dedupe")
    stream = sf.table_stream(spark, str(tmp_path), "staff_figures", "staff_figures-*.parquet",
                             max_files_per_trigger=1)
    sf.start_figure_dedupe(stream, out).awaitTermination()
    got = sorted(tuple(r) for r in sf.read_deduplicated(spark, out).collect())
    want = sorted(tuple(r) for r in store.dedupe_figures(figures).collect())
    assert got == want
    # Restarting from the checkpoint finds no new files and leaves the result unchanged.
    sf.start_figure_dedupe(sf.table_stream(spark, str(tmp_path), "staff_figures", "staff_figures-*.parquet"),
                           out).awaitTermination()
    assert sorted(tuple(r) for r in sf.read_deduplicated(spark, out).collect()) == want


def test_period_count_stream_equals_batch_counts(spark, odd, tmp_path):
    figures = Tables(spark, odd).staff_figures
    split_into_files(spark, figures, str(tmp_path), "staff_figures")
    out = scratch_dir(spark, "test-stream-counts")
    stream = sf.table_stream(spark, str(tmp_path), "staff_figures", "staff_figures-*.parquet",
                             max_files_per_trigger=2)
    sf.start_period_counts(stream, out).awaitTermination()
    got = sorted(tuple(r) for r in sf.read_period_counts(spark, out).collect())
    want = sorted(tuple(r) for r in figures.groupBy("year", "quarter", "original").count().collect())
    assert got == want
