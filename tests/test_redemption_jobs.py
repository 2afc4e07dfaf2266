"""Tests for flattening, loading and cleaning redemptions. All files are synthetic; some are deliberately corrupt."""

import json
from datetime import date, datetime

from tests.rows import (
    POLICY,
    RUN_TS,
    count_rows,
    index_by_key,
    envelope,
    fact,
    get_input_files,
    formal,
    frame,
    make_json_lines_df,
    member,
    member_dim,
    member_feed,
    payload,
    redemption_feed,
    report,
    txn,
)
from wingledger.functions.dates import run_timestamp
from wingledger.operators import envelopes, staging, transactions
from wingledger.operators.landing import readable_rows
from wingledger.plans import redemption_load
from wingledger.plans.publication import publish_countries
from wingledger.plans.redemption_job import run_redemption_job
from wingledger.sources.layouts import FORMAL


def test_flatten_keeps_empty_envelopes_and_fact_rows_require_keys(spark):
    feed_df = redemption_feed(
        spark,
        envelope("full", None, txn(None), txn("", status="pending", txn_date="soon")),
        envelope("empty"),
        envelope("null", redemptions=None),
        envelope("undated", txn(), feed_date="2022-08-02"),
        envelope(None, txn()),
    )
    assert count_rows(envelopes.flatten(feed_df), "member_id") == {
        "full": 3,
        "empty": 1,
        "null": 1,
        "undated": 1,
        None: 1,
    }
    loaded = index_by_key(
        envelopes.fact_rows(feed_df), "txn_id", "element_no", "txn_date", "status"
    )
    assert loaded == {"": (3, None, "PENDING")}


def test_non_object_elements_fail_strict_parsing_but_are_skipped_by_lenient_parsing(
    spark,
):
    lines_df = make_json_lines_df(
        spark,
        envelope("1", 7, json.dumps(txn("quoted")), txn("T1", miles_redeemed=" 2.5")),
    )
    assert count_rows(envelopes.parse_lines(lines_df), "rejection_reason") == {
        "wrong_shape": 1
    }
    fact_df = envelopes.fact_rows(
        readable_rows(envelopes.parse_lines_lenient(lines_df))
    )
    assert index_by_key(fact_df, "txn_id", "element_no", "miles_redeemed") == {
        "T1": (3, 3)
    }


def test_job_quarantines_malformed_lines_and_rerun_overwrites_only_its_dates(
    spark, tmp_path, warehouse
):
    file = tmp_path / "partner.json"
    rows = (
        envelope("1", txn("T1")),
        envelope("1", txn("T2"), day=3),
        envelope("1", txn("T3"), feed_date=None),
    )
    file.write_text("\n".join([*map(payload, rows), '{"member_id": "cut']))
    assert (
        run_redemption_job(spark, str(file), warehouse.root).transactions.count() == 3
    )
    assert index_by_key(
        warehouse.unreadable.read(), "raw_text", "rejection_reason"
    ) == {'{"member_id": "cut': "malformed"}

    file.write_text("\n".join(map(payload, [envelope("1", txn("T4")), rows[2]])))
    location = run_redemption_job(spark, str(file), warehouse.root).location
    assert count_rows(spark.read.parquet(location), "txn_id") == {"T4": 1, "T3": 1}
    feed_dates = index_by_key(warehouse.flat_redemptions.read(), "txn_id", "feed_date")
    assert feed_dates == {"T4": date(2022, 8, 2), "T2": date(2022, 8, 3), "T3": None}
    assert warehouse.unreadable.read().isEmpty()


def test_job_preserves_undated_and_quarantined_rows_from_other_days(
    spark, tmp_path, warehouse
):
    for day in (2, 3, 3):
        file = tmp_path / f"d{day}" / "x.json"
        file.parent.mkdir(exist_ok=True)
        rows = envelope("1", txn(f"dated{day}"), day=day), envelope(
            "1", txn(f"undated{day}"), feed_date=None
        )
        file.write_text("\n".join([*map(payload, rows), f"cut{day}"]))
        run_redemption_job(spark, str(file), warehouse.root)
    assert count_rows(warehouse.flat_redemptions.read(), "txn_id") == dict(
        dated2=1, dated3=1, undated2=1, undated3=1
    )
    assert count_rows(warehouse.unreadable.read(), "raw_text") == {"cut2": 1, "cut3": 1}


def test_parsers_accept_duplicate_json_keys_and_preserve_numeric_literals(spark):
    prefix = '{"member_id": "old", "member_id": 1.50, "feed_date": "20220802", "redemptions": '
    nested = '{"status":1.5,"x":2.50,"y":["3.0",-0]}'
    lines = [
        f'{prefix}[{{"txn_id": 1e3, "partner": {nested}}}]}}',
        f'{prefix}[7, {{"txn_id": "T1", "txn_id": "T2"}}]}}',
    ]
    lines_df = frame(spark, "json_text string", [(line,) for line in lines])
    files_df = frame(spark, "file_text string", [(f"[{lines[0]}, 2.50]",)])

    def collect_facts(parsed_df) -> dict:
        return index_by_key(
            envelopes.fact_rows(readable_rows(parsed_df)),
            "txn_id",
            "member_id",
            "partner",
        )

    expected = {"1e3": ("1.50", nested)}
    assert (
        collect_facts(envelopes.parse_lines(lines_df))
        == collect_facts(envelopes.parse_files(files_df))
        == expected
    )
    assert collect_facts(envelopes.parse_lines_lenient(lines_df)) == {
        **expected,
        "T2": ("1.50", None),
    }
    assert collect_facts(
        envelopes.from_variant(envelopes.as_variant_feed(lines_df))
    ) == {**expected, "T2": ("1.50", None)}


def test_variant_feed_preserves_unknown_keys_and_reports_rejection_reasons(spark):
    lines = [
        payload(envelope("1", txn(seat="A"), 7)),
        payload(envelope("2", redemptions="none")),
        "[]",
        "{",
    ]
    raw_df = envelopes.as_variant_feed(
        frame(spark, "json_text string", [(line,) for line in lines])
    )
    rejected_df = raw_df.dropna(subset="raw_text")
    assert index_by_key(rejected_df, "raw_text", "rejection_reason") == {
        "[]": "wrong_shape",
        "{": "malformed",
    }
    seats_df = readable_rows(raw_df).selectExpr(
        "member_id", "try_variant_get(redemptions, '$[0].seat', 'string') AS seat"
    )
    assert index_by_key(seats_df, "member_id", "seat") == {"1": "A", "2": None}
    flat_df = envelopes.flatten(envelopes.from_variant(readable_rows(raw_df)))
    element_counts = count_rows(flat_df, "member_id", "element_no", "miles_redeemed")
    assert element_counts == {("1", 1, 500): 1, ("1", 2, None): 1, ("2", None, None): 1}


def test_multiline_job_rejects_bad_envelopes_individually_and_truncated_files_entirely(
    spark, tmp_path, warehouse
):
    valid_json = payload(envelope("1", txn()))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    contents = {
        "array": f'[\n{valid_json},\n{{"redemptions": 7}},\n{valid_json}\n]',
        "lone": valid_json,
        "cut": f"[{valid_json},",
    }
    for file_name, text in contents.items():
        (inbox / file_name).write_text(text)
    for _ in range(2):
        run_redemption_job(spark, str(inbox), warehouse.root, multi_line=True)

    file_name = "substring_index(source_file, '/', -1) AS name"
    assert count_rows(
        warehouse.flat_redemptions.read().selectExpr(file_name), "name"
    ) == {"array": 2, "lone": 1}
    rejected = index_by_key(
        warehouse.unreadable.read().selectExpr("*", file_name),
        "name",
        "part_no",
        "rejection_reason",
    )
    assert rejected == {"array": (2, "wrong_shape"), "cut": (None, "malformed")}


def test_reloading_batch_replaces_it_and_preserves_other_fact_rows(spark, warehouse):
    warehouse.adopt_redemptions(
        fact(spark, report("stored", feed_date=date(2022, 8, 2)))
    )
    initial_df = redemption_feed(
        spark,
        envelope("1", txn("wrong"), txn(None)),
        envelope("1", txn("other"), day=3),
    )
    redemption_load.load_redemptions(warehouse, initial_df, run_ts=RUN_TS)
    assert count_rows(warehouse.redemption_rejects.read(), "rejection_reason") == {
        "txn_id_missing": 1
    }

    corrected_df = redemption_feed(
        spark, envelope("1", txn("right"), ingestion_ts=None)
    )
    redemption_load.load_redemptions(warehouse, corrected_df, run_ts=RUN_TS)
    ingestion_times = index_by_key(
        warehouse.redemptions.read(), "txn_id", "ingestion_ts"
    )
    assert ingestion_times == {
        "stored": datetime(2022, 7, 1, 6),
        "other": datetime(2022, 8, 3, 6),
        "right": RUN_TS,
    }
    assert warehouse.redemption_rejects.read().isEmpty()


def test_validated_load_accounts_for_every_element_and_is_idempotent(spark, warehouse):
    feed_df = redemption_feed(
        spark,
        envelope(
            "1",
            txn("T1", status="PENDING"),
            txn("T2"),
            txn("T2"),
            txn("T3", status=None, miles_redeemed=None),
        ),
        envelope("1", txn("T1", miles_redeemed=-1, status="REFUNDED"), day=3),
        envelope("stranger", txn("T4")),
    )
    for _ in range(2):
        redemption_load.load_validated(
            warehouse, feed_df, member_dim(spark, member("1")), POLICY, RUN_TS
        )
        loaded = index_by_key(warehouse.transactions.read(), "txn_id", "status")
        assert loaded == {"T1": "PENDING", "T2": "COMPLETED", "T3": None}
        rejected = index_by_key(
            warehouse.redemption_rejects.read(), "txn_id", "rejection_reason"
        )
        assert rejected == {
            "T1": "negative_miles,unknown_status",
            "T2": "duplicate_txn",
            "T4": "orphan",
        }


def test_validated_load_deduplicates_across_batches_and_retries(
    spark, warehouse, failing
):
    def load_batch(day: int, status: str) -> None:
        feed_df = redemption_feed(spark, envelope("1", txn(status=status), day=day))
        redemption_load.load_validated(
            warehouse, feed_df, member_dim(spark, member("1")), POLICY, RUN_TS
        )

    load_batch(3, "PENDING")
    with failing(warehouse.transactions):
        load_batch(4, "COMPLETED")
    for day, status in ((4, "COMPLETED"), (4, "COMPLETED"), (3, "PENDING")):
        load_batch(day, status)
        assert count_rows(warehouse.transactions.read(), "status") == {"COMPLETED": 1}
        rejected = index_by_key(
            warehouse.redemption_rejects.read(), "batch_id", "rejection_reason"
        )
        assert rejected == {"20220803": "duplicate_txn"}


def test_publication_is_plain_parquet_and_routes_history_to_current_member_country(
    spark, warehouse
):
    reports_df = fact(spark, report("T1", "1"), report("T2", "stranger"))
    for country in ("USA", "IND"):
        warehouse.adopt_members(member_dim(spark, member("1", country=country)))
        publication = publish_countries(warehouse, reports_df)
        parquet_df = spark.read.parquet(f"{publication.location}/transactions")
        assert index_by_key(parquet_df, "txn_id", "target_code") == {"T1": country}
        assert count_rows(publication.members(), "target_code") == {country: 1}
        assert count_rows(publication.orphans(), "txn_id") == {"T2": 1}


def test_notes_join_latest_reports_without_extra_shuffle_and_are_published(
    spark, warehouse, no_broadcast, capsys
):
    reports_df = fact(
        spark,
        report("T1", "2", day=1),
        report("T1", "1", day=2),
        report("T2", "1"),
        report("T3", "2"),
    )
    notes_df = spark.createDataFrame(
        [("T1", "AUS"), ("T9", "USA")], "txn_id string, earlier string"
    )
    annotated_df = transactions.latest_reports_with(reports_df, notes_df)
    annotated_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2

    warehouse.adopt_members(member_dim(spark, member("1", country="IND")))
    publication = publish_countries(
        warehouse, annotated_df, drawn_from=reports_df, notes=["earlier"]
    )
    published = index_by_key(
        publication.transactions(), "txn_id", "target_code", "earlier"
    )
    assert published == {"T1": ("IND", "AUS"), "T2": ("IND", None)}
    assert count_rows(publication.orphans(), "txn_id") == {"T3": 1}


def test_upsert_is_atomic_and_moves_settled_transaction_to_new_partition(
    spark, warehouse, failing
):
    table = warehouse.transactions
    existing_df = fact(
        spark,
        report("settled", status="PENDING"),
        report("newer", day=5),
        report("idle", day=6),
    )
    redemption_load.upsert_transactions(warehouse, existing_df, datetime(2022, 8, 1))
    rows_before = count_rows(table.read())
    untouched_files = get_input_files(table.read(feed_date=[date(2022, 7, 6)]))

    updates_df = fact(
        spark,
        report("settled", day=9),
        report("newer", day=2, status="PENDING"),
        report("new", day=9),
    )
    with failing(table):
        redemption_load.upsert_transactions(warehouse, updates_df, RUN_TS)
    assert count_rows(table.read()) == rows_before

    redemption_load.upsert_transactions(warehouse, updates_df, RUN_TS)
    merged_df = table.read().withColumn(
        "action", transactions.merge_action(run_timestamp(RUN_TS))
    )
    assert index_by_key(merged_df, "txn_id", "action") == dict(
        settled="updated", newer="kept", idle="kept", new="inserted"
    )
    assert sorted(count_rows(table.files(), "feed_date")) == [
        date(2022, 7, day) for day in (5, 6, 9)
    ]
    assert get_input_files(table.read(feed_date=[date(2022, 7, 6)])) == untouched_files


def test_orphans_are_released_only_when_valid_member_arrives(spark, warehouse):
    reports_df = fact(
        spark, report("T1", "known"), report("T2", "late"), report("T3", "invalid")
    )
    redemption_load.write_orphans(
        warehouse, reports_df, member_dim(spark, member("known"))
    )
    staged_df = staging.stage(
        member_feed(spark, formal("late", day=4), formal("invalid", tier_code="")),
        FORMAL,
        POLICY,
    )
    for _ in range(2):
        redemption_load.release_orphans(
            warehouse, staging.valid_members(staged_df, POLICY)
        )
    outcomes = index_by_key(
        warehouse.orphans.read(), "txn_id", "outcome", "released_batch_id"
    )
    assert outcomes == {"T2": ("released", "20220804"), "T3": ("waiting", None)}
