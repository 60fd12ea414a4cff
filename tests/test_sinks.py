"""Key/value text output: format, refusals and read-back."""

import os

import pytest
from tallyline.plans.lateness import lateness_report_job
from tests.conftest import write_files


def test_refused_job_writes_nothing(spark, workdir):
    write_files(workdir, {"in/a.tsv": "a\t1\n", "out/old": "x"})
    shared = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before = sorted(os.listdir(os.path.join(shared, "tallyline"))) if os.path.isdir(os.path.join(shared, "tallyline")) else []
    with pytest.raises(FileExistsError):
        lateness_report_job(spark, f"{workdir}/in", f"{workdir}/out")
    after = sorted(os.listdir(os.path.join(shared, "tallyline"))) if os.path.isdir(os.path.join(shared, "tallyline")) else []
    assert after == before
