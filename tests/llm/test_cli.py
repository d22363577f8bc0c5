"""Tests for the corpus operators' CLI."""

from __future__ import annotations

import pytest

from airgrade.llm import cli
from tests.llm.samples import write_tables
from tests.support import assert_rows


def test_job_writes_result(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, pages=[(1, "u", "<nav>Menu</nav><p>Story")])
    cli.main(["page_texts", "--data-dir", data_dir, "--result", out_dir])
    assert_rows(spark.read.parquet(out_dir), [(1, "u", "Story", 5)])


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {job.__name__ for job in cli.JOBS} <= set(capsys.readouterr().out.split())
