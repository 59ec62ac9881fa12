"""Jobs that record an audit trail for warehouse builds and order validation."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation

from parcelhouse.models.builds import parse_build_steps
from parcelhouse.models.orders import ORDER_RULES
from parcelhouse.operators.cleaning import add_load_timestamp
from parcelhouse.operators.quality import filter_valid_rows
from parcelhouse.sources.documents import read_documents
from parcelhouse.sources.tables import StoredTable

log = logging.getLogger(__name__)


def log_build_results(
    results_folder: str, run_log: StoredTable, logged_at: datetime | None = None
) -> None:
    """Append one row per build step to ``run_log`` from a folder of JSON results. Malformed files are skipped."""
    steps = parse_build_steps(read_documents(run_log.spark, results_folder))
    run_log.append(add_load_timestamp(steps, "logged_at", logged_at))


def validate_and_store_orders(
    orders: DataFrame, target_table: StoredTable
) -> dict[str, int]:
    """Overwrite ``target_table`` with the valid orders and return the validation counts collected in the same pass."""
    observation = Observation()
    target_table.overwrite(filter_valid_rows(orders, ORDER_RULES, observation))
    log.info("Screened orders: %s", observation.get)
    return observation.get
