"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from airgrade import cli
from airgrade.sources.store import read_published
from tests.support import assert_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {"classify", *cli.find_jobs()} <= set(capsys.readouterr().out.split())


def test_job_accepts_parameters_as_options(spark, odd_dir, out_dir):
    options = ["--data-dir", odd_dir, "--places", "1", "--result", out_dir]
    cli.main(["worst_sites_per_network", *options])
    assert {row.place for row in spark.read.parquet(out_dir).collect()} == {1}


def test_prints_result_when_no_output_path_is_given(spark, odd_dir, capsys):
    cli.main(["class_distribution", "--data-dir", odd_dir])
    assert "Very High" in capsys.readouterr().out


@pytest.mark.parametrize(("last_line", "n_inside"), [("3646", 3632), ("end", 8760)])
def test_classify_applies_options_to_full_year_export(
    spark, tmp_path, out_dir, last_line, n_inside
):
    lines = ["comment"] * 15
    for n in range(8760):
        hour = datetime(2023, 1, 1) + timedelta(hours=n)
        value = -999 if n % 100 == 0 else 0.1 + 0.8 * (hour.hour >= 12)
        lines.append(f"{hour:%d/%m/%Y,%H}" + f",{value},{value},1," * 2)
    (tmp_path / "year.csv").write_text("\n".join(lines))
    options = (
        "--markers -999 --edges 0.7 --features co_a --tree-counts 2 --depths 2".split()
    )
    cli.main(
        [
            "classify",
            str(tmp_path / "year.csv"),
            out_dir,
            "--last-line",
            last_line,
            *options,
        ]
    )

    n_truncated = 8760 - n_inside
    line_counts = [
        ("accepted", n_inside, n_inside),
        ("outside", 15 + n_truncated, n_truncated),
    ]
    assert_rows(read_published(spark, f"{out_dir}/line_counts"), line_counts)
    assert (
        read_published(spark, f"{out_dir}/scored")
        .filter("co_a < 0.1 OR band_a > 1")
        .isEmpty()
    )
    accuracy_df = read_published(spark, f"{out_dir}/metrics").filter(
        "metric = 'accuracy'"
    )
    assert_rows(accuracy_df.select("value"), [(1.0,)] * 4)
