"""Registry of streaming jobs by name, each wired to the inbox feeds it reads."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from wingledger.plans.warehouse import Warehouse
from wingledger.policy import Policy
from wingledger.sources.layouts import FORMAL
from wingledger.streaming import members, redemptions
from wingledger.streaming.inbox import Inbox

STREAMS: dict[str, Callable[[Warehouse, Inbox, Policy, str | None], StreamingQuery]] = {
    "stage-members": lambda warehouse, inbox, policy, trigger_interval: members.stage_arrivals(
        warehouse, inbox.member_feeds((FORMAL,)), policy, trigger_interval
    ),
    "upsert-members": lambda warehouse, inbox, policy, trigger_interval: members.upsert_regional_members(
        warehouse, inbox.member_feeds(), policy, trigger_interval
    ),
    "monitor-quality": lambda warehouse, inbox, policy, trigger_interval: members.monitor_quality(
        warehouse, inbox.member_feed(FORMAL), FORMAL, policy, trigger_interval
    ),
    "ingest-lines": lambda warehouse, inbox, _, trigger_interval: redemptions.ingest_lines(
        warehouse, inbox.redemption_lines(), trigger_interval
    ),
    "track-transactions": lambda warehouse, inbox, _, trigger_interval: redemptions.track_transactions(
        warehouse, inbox.redemption_feed(), trigger_interval
    ),
    "report-miles": lambda warehouse, inbox, _, trigger_interval: redemptions.report_miles(
        warehouse, inbox.redemption_feed(), warehouse.members.read, trigger_interval
    ),
    "hold-orphans": lambda warehouse, inbox, policy, trigger_interval: redemptions.hold_orphans(
        warehouse,
        inbox.redemption_feed(),
        inbox.member_feed(FORMAL),
        warehouse.members.read,
        policy,
        trigger_interval,
    ),
}
