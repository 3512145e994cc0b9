"""Business settings: the reporting period, matching tolerances and data quality thresholds."""

from __future__ import annotations

import calendar
import json
import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date

_YEAR_MONTH = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")


class SettingsError(ValueError):
    """Raised when a setting is unknown, malformed or out of range."""


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise SettingsError(
                f"period starts on {self.first_day}, after its end {self.last_day}"
            )

    @property
    def month_count(self) -> int:
        """The number of calendar months in the period, including partial months."""
        return (
            12 * (self.last_day.year - self.first_day.year)
            + self.last_day.month
            - self.first_day.month
            + 1
        )

    @classmethod
    def of_months(cls, first_month: str, last_month: str) -> Period:
        """Create a period of full calendar months from inclusive yyyy-MM bounds."""
        for month in (first_month, last_month):
            if not _YEAR_MONTH.fullmatch(month):
                raise SettingsError(f"{month!r} is not a month in the form yyyy-MM")
        last_month_start = date.fromisoformat(f"{last_month}-01")
        _, days_in_month = calendar.monthrange(
            last_month_start.year, last_month_start.month
        )
        return cls(
            date.fromisoformat(f"{first_month}-01"),
            last_month_start.replace(day=days_in_month),
        )


FIRST_MONTH = "2023-02"
LAST_MONTH = "2025-07"
REPORTING_PERIOD = Period.of_months(FIRST_MONTH, LAST_MONTH)

# Used instead of the current date, so that reruns on the same data are deterministic.
CLOSING_DATE = REPORTING_PERIOD.last_day

# Allowed difference between billed and packed weight (kg) and volume (cubic metres).
DEFAULT_TOLERANCE = 0.10

MAX_BACKUPS = 5

# Inclusive bounds for integer settings. Exhaustive subset search doubles in cost with each additional item.
_INTEGER_RANGES = {
    "backups": (1, MAX_BACKUPS),
    "exact_items": (0, 22),
    "max_sweeps": (1, 1_000_000),
    "proposal_units": (1, 32),
}

# Data quality thresholds, as ratios from 0 to 1.
QUALITY_MINIMUMS = {
    "sku_coverage": 0.95,
    "location_coverage": 0.95,
    "flow_coverage": 0.90,
}
QUALITY_MAXIMUMS = {
    "duplicate_skus": 0.01,
    "null_gw": 0.05,
    "null_cbm": 0.05,
    "flow_errors": 0.02,
    "time_reversal": 0.01,
    "invoice_fail": 0.20,
    "inventory_discrepancy": 0.05,
}


@dataclass(frozen=True)
class Settings:
    """Options that a settings file can override. Values are validated on construction.

    Attributes:
        tolerance: allowed difference between billed and packed values, for both weight and volume.
        monthly_tolerances: tolerances by billing month (yyyy-MM), which take precedence over all others.
        same_month_only: match an invoice only with packing lines received in its billing month.
        quality_limits: overrides for entries of `QUALITY_MINIMUMS` and `QUALITY_MAXIMUMS`.
        backups: number of previous master table versions to retain.
        exact_items: maximum pool size, in packages, for exhaustive search, where a failure proves no subset matches.
            Larger pools improve an initial selection by swap search, which may miss a matching subset.
        max_sweeps: maximum number of swap search passes over the selected packages.
        proposal_units: number of leading packages searched exhaustively for the best proposals for a failed code.
        min_weight, min_volume: lines below these thresholds are quarantined during input validation.
    """

    tolerance: float = DEFAULT_TOLERANCE
    monthly_tolerances: Mapping[str, float] = field(default_factory=dict)
    same_month_only: bool = False
    quality_limits: Mapping[str, float] = field(default_factory=dict)
    backups: int = MAX_BACKUPS
    exact_items: int = 18
    max_sweeps: int = 300
    proposal_units: int = 22
    min_weight: float = 0.1
    min_volume: float = 0.001

    def __post_init__(self) -> None:
        if errors := self._problems():
            raise SettingsError("; ".join(errors))

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from JSON, using defaults for omitted keys."""
        try:
            values = json.loads(text)
        except json.JSONDecodeError as error:
            raise SettingsError(f"settings are not valid JSON: {error}") from error
        if not isinstance(values, dict):
            raise SettingsError("settings must be a JSON object")
        if unknown_keys := sorted(
            values.keys() - {setting.name for setting in fields(cls)}
        ):
            raise SettingsError(f"unknown settings: {', '.join(unknown_keys)}")
        return cls(**values)

    def _problems(self) -> list[str]:
        if not isinstance(self.monthly_tolerances, Mapping) or not isinstance(
            self.quality_limits, Mapping
        ):
            return ["monthly_tolerances and quality_limits must map names to numbers"]
        errors = []
        if not _is_number(self.tolerance) or self.tolerance <= 0:
            errors.append("tolerance must be a positive number")
        for month, tolerance in self.monthly_tolerances.items():
            if (
                not _YEAR_MONTH.fullmatch(month)
                or not _is_number(tolerance)
                or tolerance <= 0
            ):
                errors.append(
                    f"monthly tolerance {month!r} needs a yyyy-MM name and a positive number"
                )
        if not isinstance(self.same_month_only, bool):
            errors.append("same_month_only must be true or false")
        for metric, threshold in self.quality_limits.items():
            if metric not in QUALITY_MINIMUMS | QUALITY_MAXIMUMS:
                errors.append(f"unknown quality limit {metric!r}")
            elif not _is_number(threshold) or not 0 <= threshold <= 1:
                errors.append(f"quality limit {metric!r} must lie between 0 and 1")
        for name, (min_value, max_value) in _INTEGER_RANGES.items():
            if (
                type(value := getattr(self, name)) is not int
                or not min_value <= value <= max_value
            ):
                errors.append(
                    f"{name} must be a whole number from {min_value} to {max_value}"
                )
        if not all(
            _is_number(minimum) and minimum >= 0
            for minimum in (self.min_weight, self.min_volume)
        ):
            errors.append(
                "min_weight and min_volume must be numbers that are not negative"
            )
        return errors


def _is_number(value: object) -> bool:
    return type(value) in (int, float) and math.isfinite(value)


DEFAULT_SETTINGS = Settings()
