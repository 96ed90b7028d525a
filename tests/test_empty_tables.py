"""Every job runs on empty copies of the tables and reports zeros, not errors."""

import glob
import os

import pytest

from datasieve.plans import cleaning, files, reports, storage

JOBS = [
    *(getattr(cleaning, n) for n in (
        "clean_customers", "clean_orders", "monthly_valid_orders", "purchase_month", "rule_id32",
        "rule_zip", "rule_split", "row_id", "rejects_union", "rejects_dedup", "remove_rejects")),
    *(getattr(reports, n) for n in (
        "rule_report", "row_accounting", "quality_gate", "drop_rate_check", "null_rate_check",
        "duplicate_rate_check", "reject_reasons", "quality_by_month", "rule_range",
        "orphan_check", "cascade_rejects", "column_profile", "duplicate_keys",
        "approx_distinct_keys", "approx_value_quantiles", "schema_inference",
        "top_invalid_values", "validation_result", "threshold_check")),
    *(getattr(files, n) for n in (
        "file_list", "file_inventory", "file_lookup", "file_routing", "folder_stats",
        "folder_stats_by_prefix")),
    storage.parquet_scan, storage.quarantine_sink,
]


@pytest.fixture(scope="module")
def empty_tables(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for path in glob.glob(os.path.join(data_root, "sf0.001", "*.parquet")):
        name = os.path.basename(path)
        spark.read.parquet(path).limit(0).write.parquet(os.path.join(folder, name))
    return folder


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_on_empty_tables(spark, empty_tables, job):
    rows = job(spark, empty_tables).collect()
    for r in rows:
        d = r.asDict()
        for key in ("rows_in", "rows", "total", "child_rows", "total_files"):
            if key in d:
                assert d[key] == 0


def test_gate_on_empty_tables(spark, empty_tables):
    assert {r["gate"] for r in reports.quality_gate(spark, empty_tables).collect()} == {"empty"}
    s = files.folder_stats(spark, empty_tables).first()
    assert (s["total_files"], s["total_formatted"], s["largest_path"]) == (0, "0 B", None)
