"""Tests for streaming from raw source files, including stops, failures and restarts. All files are synthetic."""

import os
from datetime import date, datetime, timezone
from pathlib import Path
from uuid import uuid4

import pytest

from tests.rows import (
    POLICY,
    count_rows,
    index_by_key,
    envelope,
    fact,
    get_input_files,
    formal,
    member,
    member_dim,
    payload,
    report,
    txn,
)
from wingledger.operators import dimension
from wingledger.plans import pending, redemption_load
from wingledger.sources.dataset import FEEDS, MEMBER_FEEDS
from wingledger.sources.layouts import FORMAL, IND, USA, Layout
from wingledger.streaming import redemptions
from wingledger.streaming.catalog import STREAMS
from wingledger.streaming.inbox import Inbox


@pytest.fixture
def inbox(spark, tmp_path):
    for feed in FEEDS:
        (tmp_path / "inbox" / feed).mkdir(parents=True)
    return Inbox(spark, str(tmp_path / "inbox"), as_sent=True)


@pytest.fixture
def run(warehouse, inbox):
    return lambda stream_name: STREAMS[stream_name](
        warehouse, inbox, POLICY, None
    ).awaitTermination()


def write_inbox_file(inbox: Inbox, feed: str, *lines: str, day: int = 2) -> None:
    file = Path(inbox.root, uuid4().hex)
    file.write_text("\n".join(lines))
    mtime = datetime(2022, 8, day, 23, tzinfo=timezone.utc).timestamp()
    os.utime(file, (mtime, mtime))
    file.rename(Path(inbox.root, feed, file.name))


def write_member_file(inbox: Inbox, layout: Layout, *lines: str, day: int = 2) -> None:
    write_inbox_file(
        inbox, MEMBER_FEEDS[layout], ",".join(layout.columns), *lines, day=day
    )


def write_formal_file(inbox: Inbox, *rows: dict, day: int = 2) -> None:
    write_member_file(
        inbox,
        FORMAL,
        *(",".join(row.get(column, "") for column in FORMAL.columns) for row in rows),
        day=day,
    )


def write_redemption_file(inbox: Inbox, *envelopes: dict) -> None:
    write_inbox_file(inbox, "redemption_feed", *map(payload, envelopes))


def test_files_are_staged_once_even_if_late_and_empty_run_writes_nothing(
    warehouse, inbox, run, failing
):
    write_formal_file(inbox, formal("1"), formal("2", tier_code="BRZ"), day=15)
    with failing(warehouse.staged_members):
        run("stage-members")
    write_formal_file(inbox, formal("3"), day=2)
    run("stage-members")
    latest_run = warehouse.staged_members.newest_run()
    run("stage-members")

    assert warehouse.staged_members.newest_run() == latest_run
    on_time = ("20220815", datetime(2022, 8, 15, 23))
    late = ("20220802", datetime(2022, 8, 2, 23))
    staged = index_by_key(
        warehouse.staged_members.read(), "member_id", "batch_id", "ingestion_ts"
    )
    assert staged == {"1": on_time, "2": on_time, "3": late}
    assert count_rows(warehouse.member_rejects.read(), "member_id") == {"2": 1}


def test_member_upsert_applies_latest_record_and_ignores_late_older_record(
    warehouse, inbox, run
):
    write_member_file(inbox, USA, "1,Ila Voss,GLD,,2022-01-01,", "2,,GLD,,2022-01-01,")
    run("upsert-members")
    write_member_file(inbox, IND, "1,Ila Voss,,GLD,6/1/2022,I,", day=3)
    write_member_file(inbox, USA, "1,Ila Voss,PLT,,2021-01-01,", day=4)
    run("upsert-members")
    assert index_by_key(
        warehouse.regional_members.read(), "member_id", "country", "tier_code"
    ) == {"1": ("IND", "GLD")}
    assert count_rows(warehouse.regional_members.files(), "country") == {"IND": 1}
    assert count_rows(warehouse.member_rejects.read(), "rejection_reason") == {
        "name_missing": 1
    }


def test_malformed_member_lines_are_quarantined_once_and_not_loaded(
    warehouse, inbox, run, failing
):
    malformed_lines = {
        "2,Bo Lind,GLD,,2022-01-01": "wrong_field_count",
        "3,Cy Marsh,GLD,,2022-01-01,,extra": "wrong_field_count",
        '4,"Di Noor,GLD,,2022-01-01,': "broken_quotes",
    }
    write_member_file(inbox, USA, *malformed_lines, '1,"Voss, Ila",GLD,,2022-01-01,')
    with failing(warehouse.regional_changes):
        run("upsert-members")
    run("upsert-members")
    assert index_by_key(
        warehouse.regional_members.read(), "member_id", "member_name"
    ) == {"1": "Voss, Ila"}
    assert count_rows(
        warehouse.unreadable.read(), "raw_text", "rejection_reason"
    ) == dict.fromkeys(malformed_lines.items(), 1)
    assert warehouse.member_rejects.read().isEmpty()


def test_line_with_extra_field_is_excluded_from_staging_metrics_and_arrived_members(
    warehouse, inbox, run
):
    first_line, second_line = (
        ",".join(formal(member_id).get(column, "") for column in FORMAL.columns)
        for member_id in "12"
    )
    write_member_file(inbox, FORMAL, first_line, f"{second_line},extra")
    for stream_name in ("stage-members", "monitor-quality", "hold-orphans"):
        run(stream_name)
    assert count_rows(warehouse.unreadable.read(), "raw_text") == {
        f"{second_line},extra": 1
    }
    assert count_rows(warehouse.staged_members.read(), "member_id") == {"1": 1}
    assert count_rows(warehouse.arrived_members.read(), "member_id") == {"1": 1}
    assert set(count_rows(warehouse.rule_failures.read(), "input_rows")) == {1}


def test_single_member_upsert_does_not_rewrite_large_target_table(
    spark, warehouse, inbox, run
):
    table = warehouse.regional_members
    existing_df = member_dim(
        spark, *(member(str(n), member_name=uuid4().hex) for n in range(9_000))
    )
    table.replace(dimension.adopt(existing_df))
    files_before = get_input_files(table.read())
    write_member_file(inbox, IND, "1,Ila Voss,,GLD,6/1/2022,I,")
    run("upsert-members")
    assert get_input_files(table.read()) == files_before
    assert count_rows(pending.current_members(warehouse), "country") == {
        "USA": 8_999,
        "IND": 1,
    }

    pending.compact_members(warehouse, POLICY)
    assert count_rows(spark.read.parquet(table.location()), "country") == {
        "USA": 8_999,
        "IND": 1,
    }
    assert warehouse.regional_changes.read().isEmpty()


def test_single_transaction_upsert_does_not_rewrite_large_target_table(
    spark, warehouse, inbox, run
):
    table = warehouse.transactions
    existing_rows = (
        report(f"T{n}", partner=uuid4().hex, status="PENDING") for n in range(9_000)
    )
    redemption_load.upsert_transactions(warehouse, fact(spark, *existing_rows))
    files_before = get_input_files(table.read())
    write_redemption_file(inbox, envelope("1", txn("T1")))
    run("track-transactions")
    assert get_input_files(table.read()) == files_before
    assert count_rows(pending.current_transactions(warehouse), "status") == {
        "PENDING": 8_999,
        "COMPLETED": 1,
    }

    pending.compact_transactions(warehouse)
    assert count_rows(table.read(), "status") == {"PENDING": 8_999, "COMPLETED": 1}


def test_truncated_line_is_quarantined_and_string_miles_are_cast(warehouse, inbox, run):
    write_inbox_file(
        inbox,
        "redemption_feed",
        payload(envelope("1", txn(miles_redeemed="12"))),
        '{"member_id": "cut',
    )
    run("track-transactions")
    assert count_rows(warehouse.transactions.read(), "miles_redeemed") == {12: 1}
    assert count_rows(warehouse.unreadable.read(), "raw_text") == {
        '{"member_id": "cut': 1
    }


def test_running_streams_pick_up_member_dimension_updates(
    spark, warehouse, inbox, request
):
    write_redemption_file(inbox, envelope("1", txn("early")))
    queries = [
        STREAMS[name](warehouse, inbox, POLICY, "0.2 seconds")
        for name in ("report-miles", "hold-orphans")
    ]
    for query in queries:
        request.addfinalizer(query.stop)
        query.processAllAvailable()
    warehouse.adopt_members(member_dim(spark, member("1"), member("2")))
    write_redemption_file(inbox, envelope("2", txn("later")))
    for query in queries:
        query.processAllAvailable()
    assert count_rows(warehouse.miles_report.read()) == {("USA", "SLV", 1, 1, 500): 1}
    assert count_rows(warehouse.redemptions.read(), "txn_id") == {
        "early": 1,
        "later": 1,
    }


def test_late_file_updates_quality_metrics_for_its_own_batch(warehouse, inbox, run):
    write_formal_file(inbox, formal(tier_code="BRZ"))
    write_formal_file(inbox, formal(), day=3)
    run("monitor-quality")
    write_formal_file(inbox, formal())
    run("monitor-quality")
    tier_failures_df = warehouse.rule_failures.read().filter(
        "rule_name = 'invalid_tier'"
    )
    assert index_by_key(tier_failures_df, "batch_id", "input_rows", "failed_share") == {
        "20220802": (2, 0.5),
        "20220803": (1, 0.0),
    }


def test_lines_are_loaded_or_quarantined_exactly_once(warehouse, inbox, run, failing):
    write_inbox_file(
        inbox, "redemption_json_lines", payload(envelope("1", txn(), txn())), "<html>"
    )
    with failing(warehouse.redemptions):
        run("ingest-lines")
    run("ingest-lines")
    assert count_rows(warehouse.redemptions.read(), "txn_id") == {"T1": 2}
    assert count_rows(warehouse.unreadable.read(), "raw_text") == {"<html>": 1}


def test_late_pending_report_does_not_overwrite_completed_status(warehouse, inbox, run):
    for record in (
        envelope("1", txn(), day=9),
        envelope("1", txn(status="PENDING"), day=2),
    ):
        write_redemption_file(inbox, record)
        run("track-transactions")
    txns_by_id = index_by_key(
        warehouse.transactions.read(),
        "txn_id",
        "status",
        "feed_date",
        "first_feed_date",
    )
    assert txns_by_id == {"T1": ("COMPLETED", date(2022, 8, 9), date(2022, 8, 2))}


def test_miles_report_counts_returning_member_once_after_failure(
    spark, warehouse, inbox, run, failing
):
    warehouse.adopt_members(member_dim(spark, member("1"), member("2")))
    write_redemption_file(inbox, envelope("1", txn()), envelope("stranger", txn()))
    with failing(warehouse.counted_members):
        run("report-miles")
    write_redemption_file(inbox, envelope("1", txn()), envelope("2", txn()))
    run("report-miles")
    assert count_rows(warehouse.miles_report.read()) == {("USA", "SLV", 3, 2, 1500): 1}


def test_orphan_transaction_is_released_once_when_member_arrives(
    spark, warehouse, inbox, run, failing
):
    warehouse.adopt_members(member_dim(spark, member("known")))
    write_redemption_file(
        inbox,
        *(
            envelope(member_id, txn(member_id))
            for member_id in ("known", "late", "never")
        ),
    )
    run("hold-orphans")
    assert count_rows(warehouse.redemptions.read(), "txn_id") == {"known": 1}
    backlog_files = get_input_files(warehouse.backlog.read())

    write_formal_file(inbox, formal("late"), formal("never", tier_code="BRZ"))
    with failing(warehouse.backlog):
        run("hold-orphans")
    run("hold-orphans")
    assert count_rows(warehouse.redemptions.read(), "txn_id") == {"known": 1, "late": 1}
    assert count_rows(redemptions.get_orphan_backlog_by_member(warehouse)) == {
        ("never", 1, 500, date(2022, 8, 2)): 1
    }
    assert get_input_files(warehouse.backlog.read()) == backlog_files
