"""Every job compared with its reference SQL, run by DuckDB over the same tables.

Two inputs: the sf0.01 sample and ``odd``, a small copy with extra nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import epidemic, epidemic_sql, housing, housing_sql, retail, retail_sql
from ledgerlens.plans import epidemic_summary, epidemic_summary_sql, housing_market, housing_market_sql
from ledgerlens.plans import events, events_sql, orders, orders_sql, retail_activity, retail_activity_sql
from ledgerlens.plans import housing_addresses, housing_addresses_sql, retail_customers, retail_customers_sql
from tests.compare import assert_same_rows, duck

CASES = [
    (retail.browse, retail_sql.TRANSACTIONS_BY_DATE),
    (retail.duplicate_audit, retail_sql.REPEAT_PURCHASES),
    (retail.transaction_id_check, retail_sql.REPEATED_TRANSACTION_IDS),
    (retail.gender_segments, retail_sql.GENDER_SEGMENTED_TRANSACTIONS),
    (retail.item_segments, retail_sql.BASKET_SEGMENTED_TRANSACTIONS_2023),
    (retail.calendar_segments, retail_sql.CALENDAR_SEGMENTED_TRANSACTIONS_2023),
    (retail.enriched_view, retail_sql.ENRICHED_TRANSACTIONS_2023),
    (retail.top_customers, retail_sql.TOP_SPENDERS_2023),
    (retail.bottom_customers, retail_sql.BOTTOM_SPENDERS_2023),
    (retail.top_customers_category, retail_sql.TOP_BEAUTY_SPENDERS_2023),
    (retail.bottom_customers_category, retail_sql.BOTTOM_BEAUTY_SPENDERS_2023),
    (retail.top_customers_all_categories, retail_sql.TOP_SPENDERS_PER_CATEGORY_2023),
    (retail.bottom_customers_all_categories, retail_sql.BOTTOM_SPENDERS_PER_CATEGORY_2023),
    (retail.by_gender, retail_sql.SPENDING_BY_GENDER),
    (retail.by_age, retail_sql.SPENDING_BY_AGE),
    (retail.by_segment, retail_sql.SPENDING_BY_SEGMENT),
    (retail.segment_category, retail_sql.REVENUE_BY_SEGMENT_CATEGORY),
    (retail.segment_price, retail_sql.SALES_BY_SEGMENT_PRICE),
    (retail.segment_category_price, retail_sql.SALES_BY_SEGMENT_CATEGORY_PRICE),
    (retail.by_basket, retail_sql.SPENDING_BY_BASKET),
    (retail.segment_basket, retail_sql.SPENDING_BY_SEGMENT_BASKET),
    (retail.category_basket, retail_sql.SPENDING_BY_CATEGORY_BASKET),
    (retail.category_basket_price, retail_sql.SALES_BY_CATEGORY_BASKET_PRICE),
    (retail.by_month, retail_sql.SALES_BY_MONTH),
    (retail.by_quarter, retail_sql.SALES_BY_QUARTER),
    (retail.by_monthpart, retail_sql.SALES_BY_MONTHPART),
    (retail.month_monthpart, retail_sql.SALES_BY_MONTH_MONTHPART),
    (retail.by_daytype, retail_sql.SALES_BY_DAYTYPE),
    (retail.weekday_month, retail_sql.WEEKDAY_SALES_BY_MONTH),
    (retail.weekend_month, retail_sql.WEEKEND_SALES_BY_MONTH),
    (retail.month_gender, retail_sql.SPENDING_BY_MONTH_GENDER),
    (retail.month_segment, retail_sql.SALES_BY_MONTH_SEGMENT),
    (retail.quarter_gender, retail_sql.SPENDING_BY_QUARTER_GENDER),
    (retail.quarter_segment, retail_sql.SALES_BY_QUARTER_SEGMENT),
    (retail.monthpart_gender, retail_sql.SPENDING_BY_MONTHPART_GENDER),
    (retail.monthpart_segment, retail_sql.SPENDING_BY_MONTHPART_SEGMENT),
    (retail.daytype_gender, retail_sql.SPENDING_BY_DAYTYPE_GENDER),
    (retail.weekday_month_gender, retail_sql.WEEKDAY_SPENDING_BY_MONTH_GENDER),
    (retail.weekend_month_gender, retail_sql.WEEKEND_SPENDING_BY_MONTH_GENDER),
    (retail.daytype_segment, retail_sql.SPENDING_BY_DAYTYPE_SEGMENT),
    (retail.weekday_month_segment, retail_sql.WEEKDAY_SPENDING_BY_MONTH_SEGMENT),
    (retail.weekend_month_segment, retail_sql.WEEKEND_SPENDING_BY_MONTH_SEGMENT),
    (retail.by_category, retail_sql.SALES_BY_CATEGORY),
    (retail.month_category, retail_sql.SALES_BY_MONTH_CATEGORY),
    (retail.month_category_price, retail_sql.SALES_BY_MONTH_CATEGORY_PRICE),
    (retail.quarter_category, retail_sql.SALES_BY_QUARTER_CATEGORY),
    (retail.quarter_category_price, retail_sql.SALES_BY_QUARTER_CATEGORY_PRICE),
    (retail.monthpart_category, retail_sql.SPENDING_BY_MONTHPART_CATEGORY),
    (retail.monthpart_category_price, retail_sql.SPENDING_BY_MONTHPART_CATEGORY_PRICE),
    (retail.daytype_category, retail_sql.SPENDING_BY_DAYTYPE_CATEGORY),
    (retail.daytype_category_price, retail_sql.SPENDING_BY_DAYTYPE_CATEGORY_PRICE),
    (retail.weekday_month_category, retail_sql.WEEKDAY_SPENDING_BY_MONTH_CATEGORY),
    (retail.weekday_month_category_price, retail_sql.WEEKDAY_SPENDING_BY_MONTH_CATEGORY_PRICE),
    (retail.weekend_month_category, retail_sql.WEEKEND_SPENDING_BY_MONTH_CATEGORY),
    (retail.weekend_month_category_price, retail_sql.WEEKEND_SPENDING_BY_MONTH_CATEGORY_PRICE),
    (epidemic.deaths_browse, epidemic_sql.PANEL_BY_LOCATION_DATE),
    (epidemic.vaccinations_browse, epidemic_sql.VACCINATIONS_BY_LOCATION_DATE),
    (epidemic.core_series, epidemic_sql.CORE_SERIES),
    (epidemic.death_rate, epidemic_sql.DEATH_PERCENTAGE_BAYABALAND),
    (epidemic.infection_rate, epidemic_sql.CASES_PERCENTAGE),
    (epidemic.peak_infection, epidemic_sql.PEAK_SHARE_INFECTED),
    (epidemic.peak_deaths_location, epidemic_sql.PEAK_DEATHS_PER_LOCATION),
    (epidemic.peak_deaths_continent, epidemic_sql.PEAK_DEATHS_PER_CONTINENT),
    (epidemic.deaths_conformed, epidemic_sql.TYPED_PANEL),
    (epidemic.global_totals, epidemic_sql.WORLD_TOTALS),
    (epidemic.global_totals_daily, epidemic_sql.WORLD_TOTALS_PER_DAY),
    (epidemic.vaccination_progress, epidemic_sql.CUMULATIVE_DOSE_COVERAGE),
    (epidemic.vaccination_staged, epidemic_sql.STAGED_DOSE_COVERAGE),
    (epidemic.vaccination_view, epidemic_sql.CUMULATIVE_DOSES),
    (housing.browse, housing_sql.SALES_BY_PARCEL),
    (housing.date_preview, housing_sql.SALE_DATE_PREVIEW),
    (housing.standardized_dates, housing_sql.DATED_SALES),
    (housing.address_candidates, housing_sql.ADDRESS_DONOR_PAIRS),
    (housing.filled_addresses, housing_sql.FILLED_SALES),
    (housing.property_split_preview, housing_sql.PROPERTY_ADDRESS_PARTS),
    (housing.split_property, housing_sql.PROPERTY_SPLIT_SALES),
    (housing.owner_split_preview, housing_sql.OWNER_ADDRESS_PARTS),
    (housing.split_owner, housing_sql.OWNER_SPLIT_SALES),
    (housing.vacant_preview, housing_sql.VACANT_FLAG_PREVIEW),
    (housing.recode_vacant, housing_sql.RECODED_SALES),
    (housing.deduplicated, housing_sql.DEDUPLICATED_SALES),
    (housing.clean, housing_sql.CLEAN_SALES),
    (retail_customers.clean, retail_customers_sql.USABLE_TRANSACTIONS),
    (retail_customers.customer_retention, retail_customers_sql.RETENTION_BY_FIRST_MONTH),
    (retail_customers.snapshot_report, retail_customers_sql.SEGMENT_SUBTOTALS_2023),
    (epidemic_summary.country_scorecard, epidemic_summary_sql.COUNTRY_SCORECARD),
    (epidemic_summary.seven_day_incidence, epidemic_summary_sql.SEVEN_DAY_INCIDENCE),
    (epidemic_summary.vaccination_milestones, epidemic_summary_sql.VACCINATION_MILESTONES),
    (housing_market.market_report, housing_market_sql.MEDIAN_PRICES_PER_CITY),
    (orders.open_peaks, orders_sql.OPEN_ORDER_PEAKS),
    (orders.price_quantiles, orders_sql.PRICE_QUANTILES_PER_YEAR),
    (events.error_clicks, events_sql.LAST_CLICK_BEFORE_ERROR),
    (events.funnel, events_sql.PASSES_FROM_SIGNUP_TO_PURCHASE),
    (housing_addresses.address_variants, housing_addresses_sql.SIMILAR_ADDRESSES),
    (retail_customers.customer_scores, retail_customers_sql.SCORED_CUSTOMERS),
    (retail_activity.active_customers, retail_activity_sql.ACTIVE_CUSTOMERS_PER_DAY),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    c = duck(folder)
    yield folder, c
    c.close()


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql):
    folder, con = tables
    assert_same_rows(job(spark, folder), con, sql)
