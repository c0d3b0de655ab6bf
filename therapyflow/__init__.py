"""Spark pipelines that derive treatment patterns from insurance claims and allocate drug sales."""

from therapyflow.rules import DEFAULT_RULES, EntrantProfile, Rules
from therapyflow.sources.inputs import Inputs
from therapyflow.sources.warehouse import Warehouse

__all__ = ["DEFAULT_RULES", "EntrantProfile", "Inputs", "Rules", "Warehouse"]
