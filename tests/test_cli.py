"""Tests for CLI commands, from the initial warehouse load through maintenance. All data is synthetic."""

import pytest

from tests import odd_tables
from tests.rows import (
    count_rows,
    index_by_key,
    envelope,
    formal,
    member,
    payload,
    report,
    txn,
)
from wingledger.cli import main

AS_OF = "--as-of-date 2022-08-15"
AUS_FILE = "id,name,tier_code,enrollment_date,flight_date\n1,Ila Voss,GLD,1052022,\n"


def run(command: str) -> None:
    main(command.split())


@pytest.fixture
def data(tmp_path):
    feed_rows = [
        formal("1", country="IND", record_id=1),
        formal("2", day=3, record_id=2),
    ]
    portal_record = formal("3", day=4)
    partner_envelope = envelope("3", txn("T4"), day=4)
    tables = {
        "member_dim": [member("1")],
        "redemption_fact": [report("T1", "1", status="PENDING"), report("T2", "2")],
        "member_feed_formal": feed_rows,
        "redemption_feed": [envelope("1", txn("T3"))],
        "member_landing": [
            {**portal_record, "record_id": 1, "raw_record": payload(portal_record)}
        ],
        "redemption_json_lines": [
            {**partner_envelope, "record_id": 1, "json_text": payload(partner_envelope)}
        ],
    }
    return odd_tables.write(tmp_path, tables)


def test_file_commands(spark, tmp_path, warehouse, capsys):
    country_dir = tmp_path / "drop" / "country=AUS"
    json_lines_dir = tmp_path / "inbox" / "redemption_json_lines"
    for directory, text in (
        (country_dir, AUS_FILE),
        (json_lines_dir, payload(envelope("1", txn()))),
    ):
        directory.mkdir(parents=True)
        (directory / "sent").write_text(text)

    run(
        f"members --input {country_dir} --country AUS {AS_OF} --output {warehouse.root}"
    )
    assert "Ila Voss" in capsys.readouterr().out
    run(f"members-day --input {country_dir.parent} {AS_OF} --output {warehouse.root}")
    assert count_rows(warehouse.regional_runs.read(), "members") == {1: 1, 0: 2}
    run(f"fold --warehouse {warehouse.root} {AS_OF}")
    run(f"reconcile --warehouse {warehouse.root}")
    assert "regional_only" in capsys.readouterr().out
    run(
        f"branch-files --input {country_dir.parent} --warehouse {warehouse.root} {AS_OF}"
    )
    assert count_rows(warehouse.branch_members.read(), "country") == {"AUS": 1}
    run(f"redemptions --input {json_lines_dir} --output {warehouse.root}")
    run(f"export --table {warehouse.flat_redemptions.path} --output {tmp_path}/plain")
    assert count_rows(
        spark.read.parquet(f"{tmp_path}/plain/feed_date=2022-08-02"), "txn_id"
    ) == {"T1": 1}
    run(
        f"stream ingest-lines --inbox {json_lines_dir.parent} --as-sent --warehouse {warehouse.root} {AS_OF}"
    )
    assert count_rows(warehouse.redemptions.read(), "txn_id") == {"T1": 1}


def test_incremental_commands(data, warehouse, capsys):
    load_args = f"--data {data} --warehouse {warehouse.root}"
    run(f"adopt {load_args}")
    run(f"merge-members {load_args} {AS_OF} --batch 20220802")
    run(f"sync-countries --warehouse {warehouse.root}")
    assert index_by_key(
        warehouse.country_targets.read(), "member_id", "target_code"
    ) == {"1": "IND"}

    run(f"reload-files {load_args} {AS_OF} --batch 20220803")
    run(f"release-orphans {load_args} {AS_OF}")
    assert index_by_key(warehouse.orphans.read(), "txn_id", "outcome") == {
        "T2": "released"
    }
    run(f"merge-transactions {load_args} {AS_OF}")
    assert count_rows(warehouse.transactions.read(), "txn_id") == {"T3": 1}

    run(f"daily-load {load_args} {AS_OF}")
    run(f"withdraw {load_args} {AS_OF} --batch 20220802")
    run(f"refresh --warehouse {warehouse.root} --as-of-date 2023-08-15")
    run(f"compact --table {warehouse.members.path}")
    assert index_by_key(
        warehouse.members.read(), "member_id", "country", "age"
    ) == dict.fromkeys("13", ("USA", 33))
    run(f"unused --table {warehouse.members.path}")
    assert "/target_code=IND" in capsys.readouterr().out


def test_warehouse_model_and_query_commands(spark, data, warehouse, tmp_path, capsys):
    run(f"adopt --data {data} --warehouse {warehouse.root}")
    run(f"warehouse --data {data} --warehouse {warehouse.root} {AS_OF}")
    assert "orphan_redemptions" in capsys.readouterr().out
    statement = "SELECT txn_id FROM redemptions JOIN table_india USING (member_id)"
    main(
        [
            "sql",
            statement,
            "--warehouse",
            warehouse.root,
            "--output",
            f"{tmp_path}/answer",
        ]
    )
    assert count_rows(spark.read.parquet(f"{tmp_path}/answer"), "txn_id") == {
        "T1": 1,
        "T3": 1,
    }
    run(f"replay-quarantine --warehouse {warehouse.root} {AS_OF} --tier GOLD GLD")
    run(f"publish --warehouse {warehouse.root}")
    published_path = capsys.readouterr().out.splitlines()[-1]
    assert count_rows(
        spark.read.parquet(f"{published_path}/transactions"), "target_code"
    ) == {"IND": 2, "USA": 1}
    run(f"train --warehouse {warehouse.root} {AS_OF} --cutoff 2022-08-01")
    run(f"forecast --warehouse {warehouse.root}")
    assert "Kestrel Inns" in capsys.readouterr().out
    run(
        f"query stale_members_by_segment --data {data} --as-of-date 2031-01-01 --output {tmp_path}/report"
    )
    assert count_rows(
        spark.read.parquet(f"{tmp_path}/report"), "age_band", "stale_members"
    ) == {(40, 1): 1}


def test_rejects_country_without_layout_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        run(f"members --input anywhere --country NZL {AS_OF}")
    assert "invalid choice" in capsys.readouterr().err
