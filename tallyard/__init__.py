"""Settlement of retail commission (consignment) trade on Apache Spark."""

from tallyard.plans.day_end import run_day_end
from tallyard.plans.settlement import run_settlement
from tallyard.plans.validation import RunAborted, SettlementAborted, check_settlement
from tallyard.settings import RunSettings, SettingsError
from tallyard.sources.store import TableStore
from tallyard.sources.tables import Tables

__all__ = [
    "RunAborted",
    "RunSettings",
    "SettingsError",
    "SettlementAborted",
    "TableStore",
    "Tables",
    "check_settlement",
    "run_day_end",
    "run_settlement",
]
