"""Base class for all plans."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from therapyflow.operators.skew import is_large
from therapyflow.rules import DEFAULT_RULES, Rules
from therapyflow.sources.inputs import Inputs
from therapyflow.sources.scratch import materialize


class Plan:
    """A pipeline of named results derived from `inputs`.

    Results passed as keyword arguments are used instead of being computed. This lets a job resume
    from a table written by an upstream job.
    """

    def __init__(
        self, inputs: Inputs, rules: Rules = DEFAULT_RULES, **given: DataFrame
    ) -> None:
        self.inputs = inputs
        self.rules = rules
        self._stored = set(given)
        for name, result in given.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise TypeError(f"{type(self).__name__} has no result named {name!r}")
            setattr(self, name, result)

    def keep(self, *names: str) -> Self:
        """Materialize the named results, in the given order, for reuse by downstream results."""
        for name in names:
            if name not in self._stored:
                setattr(self, name, materialize(getattr(self, name), name))
                self._stored.add(name)
        return self

    def keep_if_large(self, name: str) -> Self:
        return self.keep(name) if is_large(getattr(self, name)) else self
