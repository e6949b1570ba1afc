"""The command line lists the jobs and runs one."""

from __future__ import annotations

import tempfile

from support import sf_dir
from strata.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"dim_customers", "warehouse_refresh", "trim_text", "sales_late_orders"} <= listed
    assert listed == set(available_jobs())


def test_runs_a_job_to_parquet(spark):
    out = tempfile.mkdtemp(prefix="strata-cli-") + "/values"
    assert main(["cat_category_values", sf_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == \
        available_jobs()["cat_category_values"](spark, sf_dir("sf0.001")).count()
