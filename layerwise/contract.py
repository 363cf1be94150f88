"""Table contracts that define a table's schema, data quality rules and derived Gold columns.

A contract is plain data. Operators translate it into Spark expressions, so one declaration drives
type casting, validation, quarantine, features, assertions and summaries.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum

from layerwise.functions.sql import all_of, literal, quoted


@dataclass(frozen=True)
class Required:
    """The value must be neither null nor NaN."""

    column: str

    @property
    def tag(self) -> str:
        return f"missing_{self.column}"


@dataclass(frozen=True)
class OneOf:
    """The value, if present, must be one of `values`."""

    column: str
    values: tuple[int | str, ...]

    @property
    def tag(self) -> str:
        return f"invalid_{self.column}"

    @property
    def accepts(self) -> str:
        """SQL predicate that is true for valid values."""
        if not self.values:
            return "false"
        return f"{quoted(self.column)} IN ({', '.join(map(literal, self.values))})"


@dataclass(frozen=True)
class Between:
    """The value, if present, must be within an inclusive range. None means unbounded."""

    column: str
    low: float | None
    high: float | None

    @property
    def tag(self) -> str:
        return f"out_of_range_{self.column}"

    @property
    def accepts(self) -> str:
        """SQL predicate that is true for valid values."""
        return all_of(
            f"{quoted(self.column)} {comparison} {literal(bound)}"
            for comparison, bound in ((">=", self.low), ("<=", self.high))
            if bound is not None
        )


Rule = Required | OneOf | Between


@dataclass(frozen=True)
class Banding:
    """Bins a numeric column into labelled bands.

    `upper_edges` maps labels to inclusive upper bounds in ascending order. Values that are missing,
    below `lowest` or above the last bound map to null.
    """

    name: str
    column: str
    upper_edges: Mapping[str, float]
    lowest: float = 0

    def __post_init__(self):
        edges = list(self.upper_edges.values())
        if not edges or edges != sorted(set(edges)):
            raise ValueError(f"The edges of {self.name} must rise strictly: {edges}")

    @property
    def expression(self) -> str:
        value = quoted(self.column)
        when_clauses = " ".join(
            f"WHEN {value} <= {literal(edge)} THEN {literal(label)}"
            for label, edge in self.upper_edges.items()
        )
        return (
            f"CASE WHEN {value} < {literal(self.lowest)} THEN NULL {when_clauses} END"
        )


@dataclass(frozen=True)
class Score:
    """Counts the SQL `conditions` that are true, treating null as false.

    A single condition produces a 0/1 flag.
    """

    name: str
    conditions: tuple[str, ...]

    @property
    def expression(self) -> str:
        return " + ".join(f"IF({condition}, 1, 0)" for condition in self.conditions)


class Kind(Enum):
    """The type that the Silver step casts a column to."""

    INTEGER = "integer"
    REAL = "real"
    UNCHANGED = "unchanged"


@dataclass(frozen=True)
class Field:
    """A column definition. Categorical codes set `allowed`; numeric measures set `bounds`."""

    name: str
    kind: Kind = Kind.INTEGER
    allowed: tuple[int | str, ...] | None = None
    bounds: tuple[float, float] | None = None
    required: bool = True

    def __post_init__(self):
        if self.kind is not Kind.UNCHANGED and any(
            isinstance(v, str) for v in self.allowed or ()
        ):
            raise ValueError(f"{self.name} allows text, so its kind must be UNCHANGED")

    @property
    def span(self) -> tuple[int, int] | None:
        """The (min, max) valid values of a bounded integer field, otherwise None."""
        limits = self.allowed or self.bounds
        if (
            self.kind is not Kind.INTEGER
            or not limits
            or not all(map(math.isfinite, limits))
        ):
            return None
        return math.floor(min(limits)), math.ceil(max(limits))


@dataclass(frozen=True)
class TableContract:
    """The schema, quality rules, derived features and summary metrics for one record type.

    All `fields` together form the record key. `label` names the optional binary target field, and
    `averages` maps each summary metric name to the column it averages.
    """

    fields: tuple[Field, ...]
    derived: tuple[Banding | Score, ...] = ()
    id_column: str = "record_id"
    label: str | None = None
    averages: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        names = [
            *self.columns,
            *(feature.name for feature in self.derived),
            self.id_column,
        ]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(f"The contract declares these columns twice: {duplicates}")
        if invalid_names := [name for name in names if "." in name or "`" in name]:
            raise ValueError(
                f"Spark reads dots and backticks in a name as syntax: {invalid_names}"
            )
        referenced = {
            self.label,
            *self.averages.values(),
            *(band.column for band in self.bandings),
        }
        if undeclared := sorted(referenced - {None, *self.columns}):
            raise ValueError(
                f"The contract uses columns that it does not declare: {undeclared}"
            )

    def bounds(self, measure: str) -> tuple[float, float]:
        """Return the valid range of a measure."""
        return {f.name: f.bounds for f in self.fields if f.bounds}[measure]

    def feature(self, name: str) -> Banding | Score:
        """Look up a derived feature by name."""
        return {feature.name: feature for feature in self.derived}[name]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def features(self) -> list[str]:
        return [name for name in self.columns if name != self.label]

    @property
    def codes(self) -> list[str]:
        return [f.name for f in self.fields if f.allowed is not None]

    @property
    def measures(self) -> list[str]:
        return [f.name for f in self.fields if f.bounds is not None]

    @property
    def integers(self) -> list[str]:
        return [f.name for f in self.fields if f.kind is Kind.INTEGER]

    @property
    def bandings(self) -> list[Banding]:
        return [feature for feature in self.derived if isinstance(feature, Banding)]

    @property
    def rules(self) -> list[Rule]:
        """The data quality rules, in the order they appear in a rejection reason."""
        return [
            *(Required(f.name) for f in self.fields if f.required),
            *(OneOf(f.name, f.allowed) for f in self.fields if f.allowed is not None),
            *(Between(f.name, *f.bounds) for f in self.fields if f.bounds is not None),
        ]
