"""Build the final sales table from regimens, national sales and their historical allocation."""

from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame

from therapyflow.concurrency import run_concurrently
from therapyflow.operators import allocation, reports
from therapyflow.plans.market import MarketPlan
from therapyflow.plans.treatment import TreatmentPlan


class SalesPlan(TreatmentPlan, MarketPlan):
    """The end-to-end plan: treatment analysis, market model and the allocation that joins them."""

    def keep_branches(self) -> Self:
        """Materialize the three independent inputs of the allocation concurrently."""
        branches = ["regimen_table", "quarter_allocation", "national_sales"]
        run_concurrently(
            self.inputs.spark, [partial(self.keep, branch) for branch in branches]
        )
        return self

    @cached_property
    def treatment_days(self) -> DataFrame:
        return allocation.treatment_days(self.regimen_table, self.brands, self.rules)

    @cached_property
    def claim_based_sales(self) -> DataFrame:
        sales = allocation.filter_tracked_brand_sales(self.brand_sales, self.brands)
        return allocation.allocate_by_share_of_days(self.treatment_days, sales)

    @cached_property
    def combined_sales(self) -> DataFrame:
        return allocation.combine_sales(
            self.claim_based_sales, self.historical_sales, self.inputs["analog_ref"]
        )

    @cached_property
    def attributed_sales(self) -> DataFrame:
        return allocation.with_route_and_mechanism(
            self.combined_sales, self.inputs["routes"], self.inputs["mechanisms"]
        )

    @cached_property
    def split_sales(self) -> DataFrame:
        """Built from the only materialized copy of the sales rows, as market shares reread it."""
        attributed = self.keep_if_large("attributed_sales").attributed_sales
        return allocation.split_multi_indication(
            attributed, self.inputs["epi_split"], self.rules
        )

    @cached_property
    def final_sales(self) -> DataFrame:
        return allocation.with_market_shares(self.split_sales)

    @cached_property
    def exported_sales(self) -> DataFrame:
        return reports.select_export_rows(self.final_sales, self.national_sales)
