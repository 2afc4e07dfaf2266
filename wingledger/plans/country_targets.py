"""Materialized per-country tables for consumers that cannot use a view of the dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingledger.operators import dimension
from wingledger.operators.frames import partition_values, union
from wingledger.plans.warehouse import Warehouse
from wingledger.schemas import COUNTRY_TARGETS
from wingledger.sources.scratch import materialize


def route_members(warehouse: Warehouse, members: DataFrame) -> None:
    """Rebuild all targets in one write, with one partition per target code. Empty countries get no partition."""
    warehouse.country_targets.replace(
        dimension.with_target_code(members).select(COUNTRY_TARGETS.names)
    )


def sync_targets(warehouse: Warehouse, members: DataFrame) -> DataFrame:
    """Incrementally sync the targets with ``members`` and return the applied changes."""
    existing = warehouse.country_targets.read()
    desired = dimension.with_target_code(members)
    changes = materialize(dimension.target_changes(existing, desired))
    apply_target_changes(warehouse, changes)
    return changes


def apply_target_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Apply inserts, updates and deletes idempotently, rewriting only the affected partitions."""
    table = warehouse.country_targets
    join_keys = ["target_code", "member_id"]
    affected_codes = partition_values(changes, "target_code")
    if affected_codes:
        unchanged = table.read(target_code=affected_codes).join(
            changes.select(join_keys), join_keys, "left_anti"
        )
        upserts = changes.filter(F.col("change_type") != "delete").drop("change_type")
        table.replace(union([unchanged, upserts]), target_code=affected_codes)
