"""Read and compact the pending changes that streams write for the regional targets and the transaction table.

Rewriting a large table for every micro-batch would cause heavy write amplification. Instead, streams append to a
separate change table, which is merged on read and compacted into the base table once it reaches a threshold.
The merge is idempotent, so a compaction that fails partway can safely be retried.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingledger.functions.dates import run_timestamp
from wingledger.operators import dimension, staging, transactions
from wingledger.operators.frames import union
from wingledger.operators.skew import estimated_bytes
from wingledger.plans.redemption_load import upsert_transactions
from wingledger.plans.warehouse import Warehouse
from wingledger.policy import Policy
from wingledger.sources.tables import Table

COMPACTION_RATIO = 0.1
_MAX_PENDING_FILES = 2_000


def needs_compaction(
    change_table: Table, base_table: Table, ratio: float = COMPACTION_RATIO
) -> bool:
    """Return whether pending changes reach ``ratio`` of the base table's size or span enough files to slow reads."""
    pending_df = change_table.read()
    size_threshold_reached = estimated_bytes(pending_df) >= ratio * estimated_bytes(
        base_table.read()
    )
    return size_threshold_reached or len(pending_df.inputFiles()) > _MAX_PENDING_FILES


def current_members(warehouse: Warehouse) -> DataFrame:
    """Return the regional targets merged with their pending changes."""
    base_df = warehouse.regional_members.read()
    changes_df = warehouse.regional_changes.read()
    return (
        dimension.merge(base_df, changes_df, F.col("updated_ts"))
        if changes_df.inputFiles()
        else base_df
    )


def compact_members(warehouse: Warehouse, policy: Policy) -> None:
    """If changes are pending, rewrite the regional targets and recompute age and staleness as of ``policy.as_of``."""
    if warehouse.regional_changes.read().inputFiles():
        warehouse.regional_members.replace(
            staging.with_age_and_staleness(current_members(warehouse), policy)
        )
        warehouse.regional_changes.drop()


def current_transactions(warehouse: Warehouse) -> DataFrame:
    """Return the transaction table merged with its pending changes."""
    base_df = warehouse.transactions.read()
    changes_df = warehouse.transaction_changes.read()
    if not changes_df.inputFiles():
        return base_df
    changed_ids_df = changes_df.select("txn_id").distinct()
    merged_df = transactions.merge_reports(
        base_df.join(changed_ids_df, "txn_id", "left_semi"), changes_df, run_timestamp()
    )
    return union([merged_df, base_df.join(changed_ids_df, "txn_id", "left_anti")])


def compact_transactions(warehouse: Warehouse) -> None:
    """Upsert any pending changes into the transaction table, rewriting the affected feed date partitions."""
    changes_df = warehouse.transaction_changes.read()
    if changes_df.inputFiles():
        upsert_transactions(warehouse, changes_df)
        warehouse.transaction_changes.drop()
