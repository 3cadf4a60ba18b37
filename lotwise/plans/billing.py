"""The billing job end to end: demand, allocation, pricing and the split.

``BillingRun`` builds the plan once and shares its intermediate results
(demand, allocation, priced lines) between the outputs; the demand and the
priced lines are written to the checkpoint folder once, by column, because
several outputs read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.config import DEMAND_COLUMNS, LINE_COLUMNS, REGION_ORDER
from lotwise.operators.allocation import Allocation, allocation_lines
from lotwise.operators.demand import billing_demand, route
from lotwise.operators.pricing import price_lines, with_outcome
from lotwise.session import written


class BillingRun:
    """One run of the billing job over a dict of input DataFrames."""

    def __init__(self, inputs: dict[str, DataFrame]):
        self.inputs = inputs
        demand = billing_demand(
            inputs["shipments"], inputs["billed"], inputs["products"],
            inputs["b2c"], inputs["b2b"], inputs["order_lines"],
        )
        self.demand = written(demand, "demand")
        self.routed = route(self.demand)
        self._allocation: Allocation | None = None
        self._lines: DataFrame | None = None

    @property
    def allocation(self) -> Allocation:
        if self._allocation is None:
            self._allocation = Allocation(self.routed, self.inputs["stock"])
        return self._allocation

    def unpriced_lines(self) -> DataFrame:
        """Allocated, lot-less and shortage lines with their demand columns."""
        lines = allocation_lines(self.routed, self.inputs["stock"], self.allocation)
        demand_cols = self.demand.select(*[c for c in DEMAND_COLUMNS if c != "stock_sku"])
        return lines.join(demand_cols, ["order_id", "sku"], "inner")

    @property
    def lines(self) -> DataFrame:
        """Every priced line with its ``outcome`` ('clean' or 'error')."""
        if self._lines is None:
            priced = with_outcome(price_lines(self.unpriced_lines()))
            self._lines = written(priced.select(*LINE_COLUMNS, "outcome"), "lines")
        return self._lines

    def clean_lines(self) -> DataFrame:
        return self.lines.where(F.col("outcome") == "clean").select(*LINE_COLUMNS)

    def error_lines(self) -> DataFrame:
        return self.lines.where(F.col("outcome") == "error").select(*LINE_COLUMNS)

    def error_lines_by_region(self) -> dict[str, DataFrame]:
        errors = self.error_lines()
        return {region: errors.where(F.col("region") == region) for region in REGION_ORDER}
