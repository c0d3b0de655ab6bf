"""Plans compose operators into pipelines. Each plan attribute is a lazily built result."""

from therapyflow.plans.market import MarketPlan
from therapyflow.plans.sales import SalesPlan
from therapyflow.plans.treatment import (
    CohortClaimsPlan,
    PatientClaimsPlan,
    TreatmentPlan,
)

__all__ = [
    "CohortClaimsPlan",
    "MarketPlan",
    "PatientClaimsPlan",
    "SalesPlan",
    "TreatmentPlan",
]
