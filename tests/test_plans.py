"""Physical plans: pushed filters, pruned scans, group limits, no Python UDFs."""

import contextlib
import io
import os

import pytest

from platewise import jobs


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_top_one_per_group_limits_before_the_shuffle(spark, root):
    text = plan_text(jobs.top_customer_per_restaurant(spark, root))
    assert "WindowGroupLimit" in text


def test_overall_winner_is_a_distributed_top_k(spark, root):
    assert "TakeOrderedAndProject" in plan_text(jobs.most_visited_restaurant(spark, root))


def test_landing_scans_read_only_needed_columns(spark, root):
    text = plan_text(jobs.restaurant_visits(spark, root))
    files_scans = [line for line in text.splitlines() if line.strip().startswith("ReadSchema") and "path" in line]
    assert files_scans and all("byte_size" not in line for line in files_scans)


def test_message_scan_pushes_the_null_filter(spark, root):
    text = plan_text(jobs.parse_sale_messages(spark, root))
    assert "PushedFilters: [IsNotNull(msg_value)]" in text


def test_restaurant_filter_reaches_the_staged_rows(spark, root):
    text = plan_text(jobs.filter_restaurant(spark, root, "copper-kettle-grill"), mode="simple")
    # The tree lists the root first, so an operator printed after the first
    # aggregation runs before it: the selection is applied to staged rows.
    lines = text.splitlines()
    first_aggregate = next(i for i, line in enumerate(lines) if "HashAggregate" in line)
    uses = [i for i, line in enumerate(lines) if "copper-kettle-grill" in line]
    assert uses and min(uses) > first_aggregate


@pytest.mark.parametrize("name", ["clean_sales", "customer_visits", "kpi_panel", "dedupe_sale_messages",
                                  "order_payload_totals", "duplicate_deliveries"])
def test_no_python_functions_on_rows(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


@pytest.mark.parametrize("name", ["restaurant_earnings", "food_sales", "customer_visits"])
def test_summaries_group_staged_sales_once(spark, root, name):
    steps = plan_text(getattr(jobs, name)(spark, root), mode="simple").splitlines()
    grouped = [line for line in steps if "HashAggregate" in line and "restaurant_name#" in line]
    assert len(grouped) == 2  # before and after the shuffle
    assert not any("first_name" in line and "food_name" in line for line in grouped)
