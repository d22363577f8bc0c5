"""Tests for text file readers, versioned tables and the shared scratch folder."""

from __future__ import annotations

import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from airgrade.operators.cleaning import validate_export_lines
from airgrade.operators.versions import get_latest_records
from airgrade.sources import landing, store
from airgrade.sources.filesystem import list_file_groups
from airgrade.sources.lines import read_numbered_lines
from airgrade.sources.tables import read_table
from airgrade.sources.upserts import UpsertLog
from airgrade.sources.workspace import ScratchFolder, new_shared_path, get_shared_folder
from tests import odd_tables
from tests.support import (
    assert_rows,
    group_rows,
    losing_first_attempts,
    setting,
    stopped_before_commit,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_line_numbers_are_consistent_across_file_splits(spark, tmp_path):
    for index, (line_ending, n_lines) in enumerate(
        [("\n", 20_000), ("\r\n", 9_000), ("\r", 9_000)]
    ):
        content = "\ufeff" + line_ending.join(map(str, range(n_lines)))
        (tmp_path / f"large-{index}.csv").write_bytes(content.encode())
    (tmp_path / "small.csv").write_text("0\n1\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"0\n1\n2"))

    with setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        lines = read_numbered_lines(
            spark, str(tmp_path), whole_file_bytes=1000
        ).collect()

    assert all(row.line == str(row.line_no) for row in lines)
    line_counts = sorted(map(len, group_rows(lines, lambda row: row.file).values()))
    assert line_counts == [2, 3, 9_000, 9_000, 20_000]


def test_restore_exports_is_idempotent_and_preserves_content(spark, odd_dir, tmp_path):
    landing_dir = tmp_path / "with space"
    files_df = read_table(spark, odd_dir, "export_files")
    with losing_first_attempts(spark):
        landing.restore_exports(files_df.filter("file_id % 2 = 0"), str(landing_dir))
    for _ in range(2):
        landing.restore_exports(files_df, str(landing_dir))
    assert sorted(
        (path.name, path.read_bytes()) for path in landing_dir.rglob("*.csv")
    ) == sorted(
        (f"file-{file_id}_network-{network_id}_pair-{pair_id}.csv", content.encode())
        for file_id, network_id, pair_id, _, _, content in odd_tables.export_files()
        if content is not None
    )


def test_file_groups_respect_max_files_and_cover_all_files(spark, tmp_path):
    names = [
        f"{folder}/[{n}].csv" for folder in (".", "a", "b/c", "b/{d}") for n in range(3)
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f"first\n{name}")

    groups = list(list_file_groups(spark, str(tmp_path), max_files=5))
    assert (
        max(len(spark.read.text(group.patterns).inputFiles()) for group in groups) <= 5
    )
    lines_df = read_numbered_lines(spark, str(tmp_path), files_per_listing=5)
    assert_rows(
        lines_df.filter("line_no = 1").select("line"), [(name,) for name in names]
    )


def test_export_parsing_uses_single_scan_without_shuffle(spark, odd_dir, out_dir):
    validated_df = validate_export_lines(landing.export_lines(spark, odd_dir, out_dir))
    plan = validated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_exports_with_arbitrary_names_get_distinct_file_ids(spark, tmp_path):
    for name in ("CO export (copy).CSV", "sheet [2].csv"):
        (tmp_path / name).write_text("same\n")
    rows = landing.read_export_lines(spark, str(tmp_path)).collect()
    assert len({row.file_id for row in rows}) == 2
    assert {(row.pair_id, row.line_no, row.line) for row in rows} == {(None, 0, "same")}


def test_publish_is_atomic_and_retains_existing_files(spark, out_dir):
    store.publish(spark.range(2), f"{out_dir}/ids")
    with stopped_before_commit("ids"):
        store.publish(spark.range(5), f"{out_dir}/ids")
    assert store.read_published(spark, f"{out_dir}/ids").count() == 2

    existing_files = set(Path(out_dir).rglob("*"))
    store.publish(spark.range(3), f"{out_dir}/ids")
    assert_rows(store.read_published(spark, f"{out_dir}/ids"), [(0,), (1,), (2,)])
    assert existing_files < set(Path(out_dir).rglob("*"))


def test_versions_are_ordered_numerically(spark, out_dir):
    for _ in range(10):
        with store.new_version(spark, out_dir):
            pass
    assert store.get_latest_version(spark, out_dir).endswith("version=10")


def test_batch_append_is_idempotent(spark, out_dir):
    with stopped_before_commit("ids"):
        store.append_batch_if_absent(spark.range(1), f"{out_dir}/ids", 0)
    for batch_id in (0, 0, 1, 1):
        store.append_batch_if_absent(
            spark.range(batch_id, batch_id + 1), f"{out_dir}/ids", batch_id
        )
    assert_rows(store.read_all_batches(spark, f"{out_dir}/ids"), [(0,), (1,)])


def test_upsert_rewrites_only_affected_partitions(spark, out_dir):
    table = store.DailyTable(spark, out_dir)

    def upsert(*rows):
        changes_df = store.create_literal_df(
            spark, rows, "id int, revision int, obs_date date"
        )
        return table.upsert(
            changes_df,
            lambda df: get_latest_records(df, ["id", "obs_date"], ["revision"]),
        )

    upsert((1, 1, MONDAY), (2, 5, TUESDAY), (3, 1, TUESDAY))
    rewritten_df = upsert((2, 4, TUESDAY), (3, 2, TUESDAY))
    assert_rows(rewritten_df, [(2, 5, TUESDAY), (3, 2, TUESDAY)])
    assert_rows(table.read(), [(1, 1, MONDAY), (2, 5, TUESDAY), (3, 2, TUESDAY)])
    assert table.superseded_folders() == [
        f"file:{out_dir}/version=1/obs_date={TUESDAY}"
    ]
    upsert((1, 2, MONDAY))
    assert table.superseded_folders() == [f"file:{out_dir}/version=1"]


def test_upsert_log_is_consistent_across_compactions_and_interrupted_writes(
    spark, out_dir
):
    schema = "id int, revision int, obs_date date"
    log = UpsertLog(
        spark,
        out_dir,
        schema,
        lambda df: get_latest_records(df, ["id"], ["revision"]),
        2,
    )
    batches = [
        (1, 5, MONDAY),
        (2, 1, TUESDAY),
        (2, 3, TUESDAY),
        (1, 4, MONDAY),
        (3, 1, TUESDAY),
    ]
    expected_by_id = {}
    for batch_id, row in enumerate(batches):
        changes_df = store.create_literal_df(spark, [row], schema)
        if batch_id in (2, 4):
            with stopped_before_commit("days" if batch_id == 2 else "changes"):
                log.append(changes_df, batch_id)
            assert_rows(log.read(), expected_by_id.values())
        log.append(changes_df, batch_id)
        expected_by_id[row[0]] = max(row, expected_by_id.get(row[0], row))
    assert_rows(log.read(), expected_by_id.values())


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_shared_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_shared_path(spark, "trial") != new_shared_path(spark, "trial")


def test_scratch_folder_deletes_only_its_own_data_on_error(spark):
    with ScratchFolder(spark, "trial") as outer_scratch:
        outer_df = outer_scratch.keep(spark.range(2))
        with pytest.raises(InterruptedError), ScratchFolder(
            spark, "trial"
        ) as inner_scratch:
            [file] = inner_scratch.keep(spark.range(1, numPartitions=1)).inputFiles()
            raise InterruptedError
        assert not Path(file.removeprefix("file://")).exists() and outer_df.count() == 2


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
