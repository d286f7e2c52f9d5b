"""Plan shape: filters reach the scan, no Python in the hot path, top-k without a full sort."""

from __future__ import annotations

import pytest

from ledgerlens.plans import epidemic, epidemic_summary, housing, retail, retail_customers
from ledgerlens.plans.retail_reports import REPORTS, report_batch, report_from_batch
from tests.compare import norm_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_range_reaches_the_parquet_scan(spark, sf001):
    plan = plan_text(retail.by_segment(spark, sf001))
    assert "GreaterThanOrEqual(date,2023-01-01)" in plan
    assert "LessThan(date,2024-01-01)" in plan


def test_reports_read_only_needed_columns(spark, sf001):
    plan = plan_text(retail.by_gender(spark, sf001))
    assert "ReadSchema: struct<date:date,gender:string,quantity:int,total_amount:int>" in plan


def test_top_k_avoids_a_full_sort(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(retail.top_customers(spark, sf001))


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(retail.top_customers_all_categories(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_deduplicate_limits_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_text(housing.deduplicated(spark, sf001))


@pytest.mark.parametrize(
    "job",
    [retail.by_segment, retail.duplicate_audit, epidemic.vaccination_progress, housing.deduplicated,
     housing.address_candidates, epidemic.global_totals_daily],
)
def test_no_python_udf_or_cartesian_product(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_report_batch_serves_every_report(spark, sf0001):
    batch = report_batch(spark, sf0001).cache()
    for name in REPORTS:
        direct = getattr(retail, name)(spark, sf0001)
        served = report_from_batch(batch, name)
        assert served.columns == direct.columns, name
        assert norm_rows(served.collect()) == norm_rows(direct.collect()), name
    batch.unpersist()


def test_report_rows_add_up_to_the_year(spark, sf001):
    year_rows = retail.enriched_view(spark, sf001).count()
    for name in ("by_segment", "by_month", "segment_category_price", "daytype_category_price"):
        df = getattr(retail, name)(spark, sf001)
        count_col = df.columns[len(REPORTS[name].keys)]
        if count_col == "TotalPurchase":
            continue
        assert df.agg({count_col: "sum"}).first()[0] == year_rows, name


def test_vaccination_variants_agree(spark, sf001):
    progress = epidemic.vaccination_progress(spark, sf001).drop("VacPercentage")
    view = epidemic.vaccination_view(spark, sf001)
    assert progress.exceptAll(view).count() == 0 and view.exceptAll(progress).count() == 0
    staged = epidemic.vaccination_staged(spark, sf001)
    assert staged.count() == view.count()
    assert spark.table("percent_population_vaccinated").count() == view.count()


def test_clean_table_is_written_and_input_unchanged(spark, sf001):
    before = housing.sales(spark, sf001).count()
    clean = housing.clean(spark, sf001)
    assert clean.columns == housing.CLEAN_COLUMNS
    assert clean.select("unique_id").distinct().count() == clean.count()
    assert housing.sales(spark, sf001).count() == before
    assert all("ledgerlens/property_sales_clean/" in f for f in clean.inputFiles())


def test_cumulative_doses_read_and_join_each_panel_once(spark, sf001):
    plan = epidemic.vaccination_view(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2 and plan.count("Join Inner") == 1


def staged_totals(spark, data_dir):
    """What the staging table of vaccinations is loaded with."""
    return epidemic.vaccination_totals(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("covid_deaths", "covid_vaccinations")))


@pytest.mark.parametrize("job", [epidemic_summary.vaccination_milestones, epidemic.vaccination_progress, staged_totals, epidemic.vaccination_view])
def test_vaccination_panels_are_never_broadcast(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_retention_reads_the_transactions_once(spark, sf001):
    plan = retail_customers.customer_retention(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
