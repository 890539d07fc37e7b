"""Streams keep their progress: a restart with more input neither loses nor repeats rows."""

import os

from riskloom.operators.evaluation import Evaluation
from riskloom.operators.tracking import run_metrics
from riskloom.sources import tables
from riskloom.streaming import common, jobs as streams


def _split_files(df, folder, parts):
    # Write the table as several arrival files, one after another.
    for i, chunk in enumerate(parts):
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"arrival-{i}"))


def test_run_auc_survives_restart_and_repeats(spark, small_dir, tmp_path):
    scores = tables.model_scores(spark, small_dir)
    a, b = scores.randomSplit([0.5, 0.5], seed=3)
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    a.write.parquet(f"{src}/part-a")
    schema = scores.schema
    def stream():
        return common.file_stream(spark, src + "/*", schema)

    streams.maintain_run_auc(spark, stream(), f"{out}/counts", f"{out}/auc", f"{out}/ck")
    # More rows arrive, including a repeated block of the first file.
    b.write.parquet(f"{src}/part-b")
    a.limit(200).write.parquet(f"{src}/part-c")
    streams.maintain_run_auc(spark, stream(), f"{out}/counts", f"{out}/auc", f"{out}/ck")
    got = {r["run_id"]: (r["positives"], r["negatives"], round(r["roc_auc"], 12)) for r in streams.read_run_auc(spark, f"{out}/auc").collect()}
    want = {r["run_id"]: (r["positives"], r["negatives"], round(r["roc_auc"], 12)) for r in Evaluation(scores).roc_auc().collect()}
    assert got == want


def test_run_metrics_stream_equals_batch(spark, small_dir, tmp_path):
    metrics = tables.tracked_metrics(spark, small_dir)
    runs = tables.tracked_runs(spark, small_dir)
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    first, second = metrics.randomSplit([0.6, 0.4], seed=5)
    second.write.parquet(f"{src}/late-first")
    streams.maintain_run_metrics(spark, common.file_stream(spark, src + "/*", metrics.schema), runs, f"{out}/t", f"{out}/ck")
    first.write.parquet(f"{src}/early-later")
    streams.maintain_run_metrics(spark, common.file_stream(spark, src + "/*", metrics.schema), runs, f"{out}/t", f"{out}/ck")
    got = sorted(tuple(r) for r in streams.read_run_metrics(spark, f"{out}/t").collect())
    want = sorted(tuple(r) for r in run_metrics(runs, metrics).drop("log_count").collect())
    assert got == want
