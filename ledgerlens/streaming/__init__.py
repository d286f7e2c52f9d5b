"""Incremental versions of the jobs: keep a result current as input files keep arriving."""

from ledgerlens.streaming.daily_sales import current_daily_sales, daily_sales, start_daily_sales
from ledgerlens.streaming.housing_merge import current_clean_sales, start_housing_merge
from ledgerlens.streaming.vaccination import current_vaccination_progress, start_vaccination_progress

__all__ = [
    "current_clean_sales",
    "current_daily_sales",
    "current_vaccination_progress",
    "daily_sales",
    "start_daily_sales",
    "start_housing_merge",
    "start_vaccination_progress",
]
