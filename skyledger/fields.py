"""Types for declaring source columns and their validation rules."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto


class Kind(Enum):
    """Expected type of a non-missing value. The string `8.0` is WHOLE but not INTEGER."""

    INTEGER = auto()
    WHOLE = auto()
    NUMBER = auto()
    DATETIME = auto()
    TEXT = auto()


@dataclass(frozen=True)
class Field:
    """A source column definition: table column name, CSV header and validation rule.

    `bounds` is a half-open range [lower, upper) for numbers. `pattern` applies to strings and
    must match the whole value.
    """

    name: str
    header: str
    kind: Kind
    required: bool = False
    bounds: tuple[float, float] | None = None
    pattern: str | None = None

    @property
    def is_numeric(self) -> bool:
        return self.kind in (Kind.INTEGER, Kind.WHOLE, Kind.NUMBER)
