"""Configurable business rules and their default values."""

from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

EPISODE_RULES = ("adjacent", "merged")


class EntrantProfile(NamedTuple):
    """Target market share, uptake curve and years to peak for a brand entering a market."""

    market_share: float
    uptake_curve: int
    time_to_peak: int


# Profiles for a market's first entrant, and for later entrants by efficacy relative to their
# predecessor. Unrecognized or missing efficacy values are treated as comparable.
FIRST_ENTRANT = EntrantProfile(1.0, 1, 1)
ENTRANTS_BY_EFFICACY = {
    "Better": EntrantProfile(0.4, 7, 2),
    "Comparable": EntrantProfile(0.25, 5, 3),
    "Lower": EntrantProfile(0.1, 4, 4),
}

# Treatments that may accompany an approved regimen, in the order they are removed during matching.
SUPPORTIVE_PRODUCTS = ("dexamethasone", "chemo", "radiation therapy", "ai")


@dataclass(frozen=True)
class Rules:
    """Business rule parameters shared by all jobs.

    Attributes:
        days_supply: Default days of supply when neither the claim nor the supply reference has one.
        grace_period: Days that a patient may go without supply and still be on a product.
        numeric_priority: Rank same-day diagnoses numerically ('2' before '10'), not as strings.
        episode_rule: 'adjacent' compares each claim with the previous one; 'merged' merges all
            overlapping claims. See `operators.episodes`.
        extra_days: Days added to each episode's coverage and to each row of the regimen table.
        supportive_products: Products that may be removed from a regimen to find a match.
        max_gap_days: Maximum gap between two services for a patient to still count as observed.
        first_approval, last_approval: Approval date range for the historical market model.
        first_entrant, entrants_by_efficacy, other_entrant: Profiles of brands entering a market.
        uptake_until: Model uptake up to this date, if it is later than the last approval.
        last_wide_quarter: Last quarter read from wide sales extracts; later ones use the long one.
        signed_amounts: Keep minus signs and decimal points in the long extract's amounts.
        split_segments: Label split rows with the split list's segment instead of its biomarker.
    """

    days_supply: int = 30
    grace_period: int = 30
    numeric_priority: bool = False
    episode_rule: str = "adjacent"
    extra_days: int = 1
    supportive_products: tuple[str, ...] = SUPPORTIVE_PRODUCTS

    first_approval: date = date(1998, 1, 1)
    last_approval: date = date(2015, 1, 1)
    first_entrant: EntrantProfile = FIRST_ENTRANT
    entrants_by_efficacy: dict[str, EntrantProfile] = field(
        default_factory=ENTRANTS_BY_EFFICACY.copy
    )
    other_entrant: EntrantProfile = ENTRANTS_BY_EFFICACY["Comparable"]
    uptake_until: date | None = None

    last_wide_quarter: str = "2017 Q2"
    signed_amounts: bool = False
    split_segments: bool = False
    max_gap_days: int = 365

    def __post_init__(self) -> None:
        if self.episode_rule not in EPISODE_RULES:
            raise ValueError(f"episode_rule must be one of {EPISODE_RULES}")
        if (
            min(self.days_supply, self.grace_period, self.extra_days, self.max_gap_days)
            < 0
        ):
            raise ValueError("no number of days may be negative")
        if self.first_approval > self.last_approval:
            raise ValueError("first_approval must not lie after last_approval")

    @property
    def longest_time_to_peak(self) -> int:
        profiles = [
            self.first_entrant,
            self.other_entrant,
            *self.entrants_by_efficacy.values(),
        ]
        return max(profile.time_to_peak for profile in profiles)


DEFAULT_RULES = Rules()
