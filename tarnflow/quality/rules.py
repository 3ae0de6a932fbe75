"""Data quality rule types. Each rule has one metric and passes if it is within ``expected``."""

import json
import operator
from dataclasses import asdict, astuple, dataclass, field
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnflow.functions.times import time_literal

# Sentinel bound that resolves to the rule evaluation timestamp.
AS_OF = "as_of"

Bound = int | float | str | None


@dataclass(frozen=True)
class Bounds:
    """A value range. Each bound is a number, an ISO timestamp, or :data:`AS_OF`."""

    above: Bound = None
    at_least: Bound = None
    at_most: Bound = None
    below: Bound = None

    @property
    def are_times(self) -> bool:
        """Whether the bounds are timestamps rather than numbers."""
        return any(isinstance(bound, str) for bound in astuple(self))

    def hold_for(self, value: Column, as_of: datetime | None = None) -> Column:
        """Return a predicate that is true when ``value`` is non-null and within the bounds."""
        comparisons = (
            (operator.gt, self.above),
            (operator.ge, self.at_least),
            (operator.le, self.at_most),
            (operator.lt, self.below),
        )
        predicates = (
            compare(value, _bound_to_literal(bound, as_of))
            for compare, bound in comparisons
            if bound is not None
        )
        return reduce(operator.and_, predicates, value.isNotNull())


def _bound_to_literal(bound: Bound, as_of: datetime | None) -> Column:
    if isinstance(bound, str):
        return time_literal(as_of if bound == AS_OF else datetime.fromisoformat(bound))
    return F.lit(bound)


def exactly(value: int | float) -> Bounds:
    """Return bounds that match only ``value``."""
    return Bounds(at_least=value, at_most=value)


@dataclass(frozen=True)
class Rule:
    """Base class for data quality checks on a table."""

    expected: Bounds = field(default=exactly(1), kw_only=True)

    @property
    def kind(self) -> str:
        return type(self).__name__

    @property
    def column_name(self) -> str | None:
        return None


@dataclass(frozen=True)
class ColumnCount(Rule):
    """Checks the number of columns."""


@dataclass(frozen=True)
class RowCount(Rule):
    """Checks the number of rows."""


@dataclass(frozen=True)
class RowCountMatch(Rule):
    """Checks the ratio of the row count to that of a reference ``table``."""

    table: str


@dataclass(frozen=True)
class RowRule(Rule):
    """Base class for row-level rules. The metric is the fraction of all rows that pass."""

    column: str

    @property
    def column_name(self) -> str:
        return self.column


@dataclass(frozen=True)
class IsComplete(RowRule):
    """Checks that the value is not null. Empty strings pass."""


@dataclass(frozen=True)
class ColumnValues(RowRule):
    """Checks that the value is within ``allowed``. Null and NaN fail."""

    allowed: Bounds


@dataclass(frozen=True)
class IsPrimaryKey(RowRule):
    """Checks that the key is non-null and unique. Separate composite key columns with commas."""

    @property
    def key(self) -> list[str]:
        return self.column.split(",")


@dataclass(frozen=True)
class ReferentialIntegrity(RowRule):
    """Checks that the value exists in column ``target`` of ``table``. Nulls fail by default.

    For an optional foreign key, set ``no_link`` to the sentinel that means "no reference". Both
    the sentinel and null then pass.
    """

    table: str
    target: str
    no_link: int | str | None = None

    def is_waived(self) -> Column:
        """Return a predicate that is true when an optional foreign key is null or ``no_link``."""
        if self.no_link is None:
            return F.lit(False)
        return F.ifnull(
            F.col(self.column).cast("string") == str(self.no_link), F.lit(True)
        )


_RULE_TYPES_BY_NAME = {
    rule_type.__name__: rule_type
    for rule_type in (
        ColumnCount,
        RowCount,
        RowCountMatch,
        IsComplete,
        ColumnValues,
        IsPrimaryKey,
        ReferentialIntegrity,
    )
}


def rule_to_json(rule: Rule) -> str:
    """Serialize a rule to a JSON object. A ruleset file is a JSON array of these objects."""
    settings = asdict(
        rule, dict_factory=lambda items: {k: v for k, v in items if v is not None}
    )
    return json.dumps({"rule": rule.kind, **settings})


def rules_from_json(text: str) -> list[Rule]:
    """Deserialize rules from the JSON contents of a ruleset file."""
    return [_build_rule(**entry) for entry in json.loads(text)]


def _build_rule(rule: str, **settings: Any) -> Rule:
    if rule not in _RULE_TYPES_BY_NAME:
        raise ValueError(
            f"Unknown rule {rule!r}; choose from {', '.join(_RULE_TYPES_BY_NAME)}"
        )
    return _RULE_TYPES_BY_NAME[rule](
        **{k: Bounds(**v) if isinstance(v, dict) else v for k, v in settings.items()}
    )
