"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from changeloom.cli import main
from changeloom.jobs import loads_sql
from changeloom.sinks.keyed_table import KeyedTable
from changeloom.sinks.tables import StoredTable
from tests.support import assert_matches_sql, assert_rows_equal


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    assert "compact_changes\n    Shrink the changelog" in capsys.readouterr().out


def test_job_rerun_in_same_work_dir_is_idempotent(spark, smallest_tables, tmp_path):
    dir_args = [f"--data={smallest_tables}", f"--work={tmp_path}"]
    command = ["run", "bulk_load_then_catch_up", *dir_args]
    versions = []
    for output in ("first", "second"):
        main([*command, f"--output={tmp_path}/{output}"], spark)
        result_df = spark.read.parquet(f"{tmp_path}/{output}")
        assert_matches_sql(
            result_df, loads_sql.BULK_LOAD_THEN_CATCH_UP, smallest_tables
        )
        versions.append(KeyedTable(spark, f"{tmp_path}/products").version_number)
    assert versions[0] == versions[1]


def test_csv_load_enforces_error_budget(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "line,id,name\n9,1,old\n10,1,new\n11,x,bad\n12,2,long\n"
    )
    command = [
        "load",
        f"--input={tmp_path}/in.csv",
        "--csv-columns=line,id,name",
        "--order=line",
    ]
    command += [
        f"--target={tmp_path}/t",
        "--columns=id int, name varchar(3)",
        "--key=id",
    ]
    with pytest.raises(SystemExit, match="2 bad rows, 0 allowed"):
        main(command, spark)
    assert_rows_equal(KeyedTable(spark, f"{tmp_path}/t").read(), [])
    main([*command, "--max-error-rows=2", f"--rejects={tmp_path}/bad"], spark)
    assert_rows_equal(KeyedTable(spark, f"{tmp_path}/t").read(), [(1, "new")])
    rejected_df = StoredTable(spark, f"{tmp_path}/bad").read()
    assert_rows_equal(
        rejected_df.select("line", "reason"), [(11, "bad_id"), (12, "long_name")]
    )
