"""Tests for the physical plan properties that determine whether a query scales."""

import inspect
import re

import pytest

from tenorline.paths import SharedPath
from tenorline.queries.registry import get_all_queries
from tenorline.session import PARSE_TASKS, Scratch, materialize, new_shared_folder
from tenorline.sources.tables import Tables
from tests.support import session_settings

QUERIES = get_all_queries()
REPORT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "out_dir" not in inspect.signature(query).parameters
]
PYTHON_UDF_QUERIES = {
    "split_column_custom",
    "product_correlations",
    "fit_curve_model",
    "curve_factors",
}


@pytest.fixture
def plan_of(spark, odd_dir, as_on_a_cluster, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_plan_avoids_cross_joins_and_single_partition_shuffles(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert bool(re.search("ArrowEvalPython|InArrow", plan)) == (
        name in PYTHON_UDF_QUERIES
    )
    # The outage report needs the table's max date; that global aggregate shuffles only one row per task.
    assert plan.count("SinglePartition") == (name == "missing_snapshot_days")


@pytest.mark.parametrize(
    "name", ["extract_page_tables", "snapshot_manifest", "coalesce_column_groups"]
)
def test_row_wise_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["extract_page_tables", "capture_run_health", "page_layouts"]
)
def test_pages_are_parsed_once(plan_of, name):
    assert plan_of(name).count("script|style") == 1


def test_analytics_scan_prunes_unused_columns(plan_of):
    scanned_cols = re.findall(
        r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan_of("strip_averages")))
    )
    key_cols = {"feed_id", "snapshot_date", "version_no", "row_pos"}
    assert set(scanned_cols) == key_cols | {"metric_id", "month_label", "prior_settle"}


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_raw_quote_rows_are_aggregated_before_any_shuffle(
    spark, odd_dir, as_on_a_cluster, capsys, name
):
    QUERIES[name](spark, odd_dir).explain()
    nodes = capsys.readouterr().out.splitlines()
    for n, node in enumerate(nodes):
        if re.search(r"FileScan parquet \[feed_id#\w+,snapshot_date", node):
            downstream_ops = (
                match[0]
                for line in nodes[n::-1]
                if (match := re.search("Aggregate|Exchange", line))
            )
            assert next(downstream_ops) == "Aggregate"


def test_intermediate_results_are_written_to_shared_storage(spark):
    root = new_shared_folder(spark, "probe").rsplit("/", 1)[0]
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or root).rstrip("/")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(root.removeprefix("file:") in file for file in files)


@pytest.fixture
def write_plans(spark, odd_dir, as_on_a_cluster, monkeypatch):
    """Yield a function that runs a job and returns the physical plan of each DataFrame it writes."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def record_write(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    def run(name: str) -> list[str]:
        QUERIES[name](spark, odd_dir)
        return plans

    monkeypatch.setattr(df_class, "write", property(record_write))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield run


@pytest.mark.parametrize("name", ["backfill_curves", "template_driven_curves"])
def test_curves_and_quarantine_share_one_quote_scan(write_plans, name):
    (scan,) = [
        line
        for plan in write_plans(name)
        for line in plan.splitlines()
        if "quote_rows.parquet" in line
    ]
    assert "In(snapshot_date" in scan


def test_archived_pages_are_shuffled_once(write_plans):
    (plan,) = write_plans("archive_pages")
    nodes = [(len(re.match(r"[ :+-]*", line)[0]), line) for line in plan.splitlines()]
    depth, n_exchanges = None, 0
    for indent, line in reversed(nodes):
        if depth is None and re.search(
            r"Project \[capture_id#\w+, html|FileScan parquet \[capture_id#\w+,html",
            line,
        ):
            depth = indent
        elif depth is not None and indent < depth:
            depth = indent
            n_exchanges = n_exchanges + ("Exchange" in line)
    assert n_exchanges == 1


@pytest.mark.parametrize("name", ["curve_history", "nightly_run"])
def test_history_is_sorted_once_without_single_partition_shuffles(write_plans, name):
    plans = "".join(write_plans(name))
    assert (
        len(
            re.findall(
                r"rangepartitioning\(feed_id#\w+ ASC NULLS FIRST, snapshot_date", plans
            )
        )
        == 1
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|SinglePartition",
        plans,
    )


def test_pages_are_repartitioned_only_when_configured(spark, odd_dir):
    spark.conf.set(PARSE_TASKS, "5")
    try:
        assert Tables(spark, odd_dir).page_captures.rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(PARSE_TASKS)
    assert Tables(spark, odd_dir).page_captures.rdd.getNumPartitions() == 1


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch() as scratch:
        (file,) = scratch.table(spark.range(3, numPartitions=1)).inputFiles()
        assert SharedPath(spark, file).exists()
    assert not SharedPath(spark, file).exists()
