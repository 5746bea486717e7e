"""The command-line entry point writes a job's result."""

import os

from platewise.__main__ import available_jobs, main


def test_cli_writes_result(spark, data_dir, scratch):
    assert {"refresh_warehouse", "kpi_panel", "order_payload_totals"} <= set(available_jobs())
    out = f"{scratch}/restaurants"
    assert main(["restaurant_list", os.path.join(data_dir, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count() > 0
