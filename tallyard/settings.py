"""Settings that vary by run or by retail chain."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import MISSING, dataclass, fields
from datetime import date
from typing import Any, get_type_hints


class SettingsError(ValueError):
    """A run setting is missing, unknown or of the wrong type."""


@dataclass(frozen=True)
class RunSettings:
    """Parameters of a run. Jobs never read the system clock, so runs are reproducible.

    Attributes:
        business_date: The date assigned to new documents and postings.
        last_month_end: The last day of the latest closed month.
        in_warehouse: The virtual warehouse used as the counterparty of every "in" leg.
        out_warehouse: The virtual warehouse used as the counterparty of every "out" leg.
        costing_location: The location whose costs and price events drive chain-wide valuation.
        home_currency: The ledger currency.
        user: Recorded as creator and approver of new transfers.
        vat_region: The region in which an item needs a VAT rate to have a landed cost.
        number_lanes: The maximum number of tasks that assign transfer numbers in parallel.
    """

    business_date: date
    last_month_end: date
    in_warehouse: int
    out_warehouse: int
    costing_location: int
    home_currency: str
    user: str
    vat_region: int = 1000
    number_lanes: int = 64

    def __post_init__(self) -> None:
        missing = [name for name, value in vars(self).items() if value in (None, "")]
        if missing:
            raise SettingsError(f"missing run settings: {', '.join(missing)}")
        for name, expected_type in get_type_hints(RunSettings).items():
            value = getattr(self, name)
            if type(value) is not expected_type:
                raise SettingsError(
                    f"{name} must be of type {expected_type.__name__}, not {value!r}"
                )

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> RunSettings:
        """Build settings from parsed configuration, reporting any unknown or missing keys."""
        unknown = sorted(set(values) - {field.name for field in fields(cls)})
        if unknown:
            raise SettingsError(f"unknown run settings: {', '.join(unknown)}")
        required = {
            field.name: None for field in fields(cls) if field.default is MISSING
        }
        return cls(**{**required, **values})
