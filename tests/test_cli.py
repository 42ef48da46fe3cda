"""The job catalog and command line."""

from __future__ import annotations

import tempfile

import pytest

from quarry.__main__ import main
from quarry.plans.catalog import jobs


def test_catalog_lists_jobs():
    names = jobs()
    for name in ["word_count", "parse_event_log", "vin_report", "streaming_word_count", "lead_propensity_model"]:
        assert name in names
    assert "raw_log" not in names or callable(names["raw_log"])


def test_run_writes_output(spark, small_tables):
    out = tempfile.mkdtemp(prefix="quarry-cli-test-") + "/wc"
    assert main(["run", "word_count", small_tables, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_files_run_prints_counters(spark, capsys):
    root = tempfile.mkdtemp(prefix="quarry-cli-test-")
    for name in ("a", "b"):
        spark.createDataFrame([("x y",), ("x",)], "value string").write.text(f"{root}/{name}")
    assert main(["files", "word_count", f"{root}/a,{root}/b", f"{root}/out"]) == 0
    assert '{"input_lines": 4}' in capsys.readouterr().out
    assert {r.value for r in spark.read.text(f"{root}/out").collect()} == {"x\t4", "y\t2"}
    with pytest.raises(SystemExit):
        main(["files", "vin_report", f"{root}/a", f"{root}/out2"])


def test_list(capsys):
    assert main(["list"]) == 0
    assert "word_count:" in capsys.readouterr().out
