"""The command-line runner."""

from __future__ import annotations

from linework.__main__ import main


def test_runner_writes_job_output(spark, small, tmp_path):
    out = str(tmp_path / "euler")
    assert main(["euler_circuit_job", small, out]) == 0
    lines = [r.value for r in spark.read.text(f"{out}/text").collect()]
    assert lines in (["Yes"], ["No"])
