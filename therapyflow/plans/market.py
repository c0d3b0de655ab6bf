"""Derive national sales and their historical allocation from launches and sales extracts."""

from functools import cached_property

from pyspark.sql import DataFrame

from therapyflow.operators import launches, national_sales, reports, uptake
from therapyflow.plans.base import Plan
from therapyflow.sources.scratch import materialize


class MarketPlan(Plan):
    """The market model for the years before claims data is available."""

    @cached_property
    def national_sales(self) -> DataFrame:
        return national_sales.national_sales(
            self.inputs.wide_extracts(), self.inputs["sales_long"], self.rules
        )

    @cached_property
    def brand_sales(self) -> DataFrame:
        """Built from materialized sales, as wide extracts give a poor estimate of lookup size."""
        return national_sales.brand_sales(self.keep("national_sales").national_sales)

    @cached_property
    def aligned_sales(self) -> DataFrame:
        return reports.launch_aligned_sales(
            self.inputs["launches"], self.brand_sales, self.rules
        )

    @cached_property
    def entries(self) -> DataFrame:
        """Launch entries, always materialized because every part of the model reads them."""
        approvals = self.inputs["launches"]
        incidence = self.inputs["incidence"]
        return materialize(
            launches.launch_entries(approvals, incidence, self.rules), "entries"
        )

    @cached_property
    def epi_proportions(self) -> DataFrame:
        return launches.epi_proportions(self.entries)

    @cached_property
    def entry_shares(self) -> DataFrame:
        return launches.entry_shares(self.entries, self.rules)

    @cached_property
    def change_log(self) -> DataFrame:
        return launches.share_change_log(self.entry_shares, self.epi_proportions)

    @cached_property
    def axis(self) -> uptake.MonthAxis:
        modelled_entries = self.entries.filter("in_window")
        return uptake.MonthAxis.spanning(
            modelled_entries, "approval_date", self.rules.uptake_until
        )

    @cached_property
    def transitions(self) -> DataFrame:
        return uptake.share_transitions(self.change_log, self.axis)

    @cached_property
    def curves(self) -> DataFrame:
        return uptake.stretch_curves(
            self.inputs["uptake_curves"], self.rules.longest_time_to_peak
        )

    @cached_property
    def monthly_uptake(self) -> DataFrame:
        return uptake.monthly_uptake(self.transitions, self.curves, self.axis)

    @cached_property
    def quarter_allocation(self) -> DataFrame:
        return uptake.quarter_allocation(self.monthly_uptake, self.entries)

    @cached_property
    def historical_sales(self) -> DataFrame:
        return national_sales.historical_sales(
            self.quarter_allocation, self.brand_sales
        )

    @cached_property
    def market_sales_shares(self) -> DataFrame:
        return reports.market_sales_shares(self.historical_sales)
