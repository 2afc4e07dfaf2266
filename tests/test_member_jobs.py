"""Test the member load and maintenance jobs, including reruns. All member data and files are synthetic."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.rows import (
    POLICY,
    RUN_TS,
    count_rows,
    index_by_key,
    get_input_files,
    formal,
    frame,
    make_landing_df,
    member,
    member_dim,
    member_feed,
    stamps,
)
from wingledger import schemas
from wingledger.operators import dimension, staging
from wingledger.plans import country_targets, maintenance, member_load
from wingledger.plans.member_job import ALL, run_member_job, run_regional_day
from wingledger.plans.warehouse import Warehouse
from wingledger.sources.layouts import AUS, FORMAL, IND, USA, Layout


def write_member_csv(base_dir: Path, layout: Layout, *lines: str) -> str:
    country_dir = base_dir / layout.country
    country_dir.mkdir(parents=True, exist_ok=True)
    (country_dir / "members.csv").write_text(
        "\n".join([",".join(layout.columns), *lines])
    )
    return str(country_dir)


def stage(warehouse, *rows):
    return member_load.stage_members(
        warehouse, {FORMAL: member_feed(warehouse.spark, *rows)}, POLICY, RUN_TS
    )


def test_job_without_output_path_returns_members_and_rejects_with_audit_columns(
    spark, tmp_path
):
    input_path = write_member_csv(
        tmp_path,
        USA,
        '007,"Voss, ""Ila""",gld,NULL,2022-05-11,',
        "8,Oren Pike,SLV,,2021-13-13,",
    )
    current_df, rejected_df, *_ = run_member_job(
        spark, input_path, "USA", POLICY, run_ts=RUN_TS
    )
    members_by_id = index_by_key(
        current_df, "member_id", "member_name", "batch_id", "ingestion_ts"
    )
    assert members_by_id == {"007": ('Voss, "Ila"', "20220815", RUN_TS)}
    reason, source_file = index_by_key(
        rejected_df, "member_id", "rejection_reason", "source_file"
    )["8"]
    assert reason == "enrollment_missing" and source_file.endswith("USA/members.csv")


def test_job_raises_on_unknown_country_or_mismatched_header(spark, tmp_path):
    input_path = write_member_csv(tmp_path, AUS, "1,Ila Voss,GLD,1052022,")
    with pytest.raises(ValueError, match="no layout"):
        run_member_job(spark, input_path, "NZL", POLICY)
    with pytest.raises(ValueError, match="lacks the columns"):
        run_member_job(spark, input_path, "USA", POLICY)


def test_reruns_preserve_other_countries_and_remove_moved_members_from_old_partition(
    spark, tmp_path, warehouse
):
    def run_job(input_path: str, country: str) -> dict:
        location = run_member_job(
            spark, input_path, country, POLICY, warehouse.root, RUN_TS
        ).location
        return index_by_key(spark.read.parquet(location), "member_id", "country")

    input_dir = tmp_path / "inbox"
    assert run_job(
        write_member_csv(input_dir, USA, "1,Ila Voss,GLD,,2022-01-01,", "3,,GLD,,,"),
        "USA",
    ) == {"1": "USA"}
    assert run_job(
        write_member_csv(input_dir, AUS, "2,Oren Pike,SLV,1052022,"), "AUS"
    ) == {"1": "USA", "2": "AUS"}
    with pytest.raises(FileNotFoundError, match="IND"):
        run_job(str(input_dir), ALL)
    (input_dir / "ind-mumbai.csv").write_text(
        ",".join(IND.columns) + "\n1,Ila Voss,,GLD,6/1/2022,I,"
    )
    assert run_job(str(input_dir), ALL) == {"1": "IND", "2": "AUS"}
    partition_dirs = Path(warehouse.regional_members.location()).glob("country=*")
    assert sorted(path.name for path in partition_dirs) == [
        "country=AUS",
        "country=IND",
    ]
    assert count_rows(warehouse.member_rejects.read(), "member_id") == {"3": 1}


def test_every_input_file_is_loaded_or_quarantined(spark, tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    write_member_csv(input_dir, AUS, "1,Ila Voss,GLD,1052022,")
    input_files = {
        "late_usa.csv": (USA, "2,Oren Pike,GLD,,2022-01-01,"),
        "India.csv": (IND, "3,Zoe Lund,,GLD,6/1/2022,I,"),
        "Austria.csv": (AUS, "4,Max Gruber,GLD,1052022,"),
        "usa_or_aus.csv": (AUS, "5,Kit Amos,GLD,1052022,"),
    }
    for name, (layout, line) in input_files.items():
        (input_dir / name).write_text(f"{','.join(layout.columns)}\n{line}")
    result = run_member_job(spark, str(input_dir), ALL, POLICY, warehouse.root, RUN_TS)
    assert index_by_key(result.current, "member_id", "country") == {
        "1": "AUS",
        "2": "USA",
        "3": "IND",
    }
    rejection_reasons = index_by_key(
        warehouse.unreadable.read(), "source_file", "rejection_reason"
    )
    assert rejection_reasons == {
        f"{input_dir}/{name}": "unknown_layout"
        for name in ("Austria.csv", "usa_or_aus.csv")
    }


@pytest.mark.parametrize("multi_line", [False, True])
def test_headers_are_parsed_per_file_and_malformed_lines_do_not_affect_other_rows(
    spark, tmp_path, multi_line
):
    field_count_errors = dict.fromkeys(
        ["3,Zoe", "4,Kit,GLD,1052022,,x"], "wrong_field_count"
    )
    malformed_lines = {'2,"Oren,GLD,1052022,': "broken_quotes", **field_count_errors}
    country_dir = Path(
        write_member_csv(
            tmp_path,
            AUS,
            "1,Ila Voss,GLD,1052022,",
            *malformed_lines,
            '5,"Amos, Kit",GLD,1052022,',
        )
    )
    reordered_csv = (
        "\ufeffname,id,flight_date,tier_code,enrollment_date\r\nMax,6,,GLD,1052022\r\n"
    )
    (country_dir / "reordered.csv").write_text(reordered_csv)
    (country_dir / "foreign.csv").write_text("number,name\n7,Ann")
    result = run_member_job(
        spark, str(country_dir), "AUS", POLICY, multi_line=multi_line
    )
    assert index_by_key(result.current, "member_id", "member_name") == {
        "1": "Ila Voss",
        "5": "Amos, Kit",
        "6": "Max",
    }
    assert index_by_key(result.unreadable, "raw_text", "rejection_reason") == {
        **malformed_lines,
        "7,Ann": "missing_column",
    }


def test_daily_load_retains_absent_members_and_is_idempotent(
    spark, tmp_path, warehouse
):
    def run_job(day: str) -> dict:
        location = run_regional_day(
            spark, str(tmp_path / day), day, POLICY, warehouse.root
        ).location
        return index_by_key(
            spark.read.parquet(location), "member_id", "country", "tier_code"
        )

    member_ids = "absent", "mover", "riser", "late"
    write_member_csv(
        tmp_path / "d1",
        USA,
        *(f"{member_id},Ila Voss,SLV,,2022-01-01," for member_id in member_ids),
    )
    write_member_csv(
        tmp_path / "d2",
        USA,
        "riser,Ila,GLD,,2022-01-01,2022-02-01",
        "late,Ila,PLT,,2020-01-01,",
        "x,,,,,",
    )
    write_member_csv(
        tmp_path / "d2",
        AUS,
        "mover,Ila Voss,SLV,6012022,",
        "new,Oren Pike,SLV,6012022,",
    )
    run_job("d1")
    expected_usa = {
        "absent": ("USA", "SLV"),
        "riser": ("USA", "GLD"),
        "late": ("USA", "SLV"),
    }
    assert run_job("d2") == {
        **expected_usa,
        "mover": ("AUS", "SLV"),
        "new": ("AUS", "SLV"),
    }

    tables = (
        warehouse.regional_members,
        warehouse.regional_runs,
        warehouse.member_rejects,
    )
    before_rerun = [count_rows(table.read()) for table in tables]
    run_job("d2")
    assert [count_rows(table.read()) for table in tables] == before_rerun
    assert {row[1]: row[2:] for row in before_rerun[1] if row[0] == "d2"} == {
        "USA": (3, 1, 3, 0, 0, 1, 2, 1),
        "AUS": (2, 0, 2, 1, 1, 0, 0, 0),
        "IND": (0, 0, 0, 0, 0, 0, 0, 0),
    }


def test_restaging_a_batch_replaces_its_rows_and_clears_its_rejects(warehouse):
    stage(warehouse, formal("1", tier_code="BRZ"), formal("2", day=3, tier_code="BRZ"))
    stage(warehouse, formal("1"))
    assert index_by_key(warehouse.staged_members.read(), "member_id", "tier_code") == {
        "1": "GLD",
        "2": "BRZ",
    }
    assert index_by_key(
        warehouse.member_rejects.read(), "member_id", "rejected_ts"
    ) == {"2": RUN_TS}

    member_load.quarantine_feed(
        warehouse, member_feed(warehouse.spark, formal("2", day=3)), FORMAL, POLICY
    )
    assert warehouse.member_rejects.read().isEmpty()


def test_landing_rerun_appends_only_new_files(spark, warehouse):
    first_row = formal("1")
    late_row = formal("2", source_file="late.csv")
    member_load.land_members(warehouse, {FORMAL: member_feed(spark, first_row)})
    initial_files = get_input_files(warehouse.raw_members.read())
    member_load.land_members(
        warehouse, {FORMAL: member_feed(spark, first_row, late_row)}
    )
    assert count_rows(warehouse.raw_members.read(), "source_file") == {
        "a.csv": 1,
        "late.csv": 1,
    }
    assert initial_files < get_input_files(warehouse.raw_members.read())


def test_redelivered_file_replaces_its_rows_and_outdated_version_is_ignored(
    spark, warehouse
):
    original_rows = formal("1", tier_code="BRZ"), formal("withdrawn")
    stage(
        warehouse, *original_rows, formal("2", source_file="b.csv"), formal("3", day=3)
    )
    other_batch_files = get_input_files(
        warehouse.staged_members.read(batch_id=["20220803"])
    )
    corrected_row = formal("1", **stamps(hour=9))
    for delivery in ([corrected_row], [corrected_row, *original_rows]):
        member_load.stage_deliveries(
            warehouse, member_feed(spark, *delivery), FORMAL, POLICY, RUN_TS
        )
        assert index_by_key(
            warehouse.staged_members.read(), "member_id", "tier_code"
        ) == dict.fromkeys("123", "GLD")
    assert (
        get_input_files(warehouse.staged_members.read(batch_id=["20220803"]))
        == other_batch_files
    )
    assert warehouse.member_rejects.read().isEmpty()


def test_schema_evolution_adds_only_allowed_columns_without_rewriting_files(
    spark, warehouse
):
    table = warehouse.portal_members
    member_load.stage_with_schema_evolution(
        warehouse, make_landing_df(spark, formal("1", home_airport="SYD")), POLICY
    )
    assert "home_airport" not in table.schema.names
    initial_files = get_input_files(table.read())

    next_batch_df = make_landing_df(
        spark, formal("2", day=3, home_airport="DEL", seat="A")
    )
    member_load.stage_with_schema_evolution(
        warehouse, next_batch_df, POLICY, admit=["home_airport"]
    )
    staged = index_by_key(table.read(), "member_id", "home_airport", "refused_fields")
    assert staged == {"1": (None, "home_airport"), "2": ("DEL", "seat")}
    assert initial_files < get_input_files(table.read())
    assert count_rows(warehouse.open("portal_members").read()) == count_rows(
        table.read()
    )


def test_invalid_branch_files_and_lines_are_quarantined_with_rejection_reason(
    spark, warehouse
):
    header = "name,id,tier_code,enrollment_date,flight_date"
    contents = [
        (
            "AUS",
            f'\ufeff{header}\r\nIla Voss,1,GLD,1052022,\r\n\r\n"Oren,2,GLD,1052022,\r\nZoe,3',
        ),
        ("USA", header),
        ("NZL", header),
        ("AUS", f"{header},id"),
        ("AUS", ""),
    ]
    files = [
        dict(file_id=n, country=country, file_text=text, **stamps())
        for n, (country, text) in enumerate(contents)
    ]
    member_load.stage_branch_files(
        warehouse, frame(spark, schemas.MEMBER_CSV_FILES, files), POLICY
    )
    assert index_by_key(
        warehouse.branch_members.read(), "member_id", "member_name", "line_no"
    ) == {"1": ("Ila Voss", 2)}
    assert index_by_key(
        warehouse.unreadable.read(),
        "rejection_reason",
        "source_id",
        "part_no",
        "raw_text",
    ) == {
        "broken_quotes": (0, 4, '"Oren,2,GLD,1052022,'),
        "wrong_field_count": (0, 5, "Zoe,3"),
        "missing_column": (1, None, header),
        "unknown_layout": (2, None, header),
        "repeated_column": (3, None, f"{header},id"),
        "empty_file": (4, None, ""),
    }


def test_invalid_portal_payloads_are_quarantined_unchanged(spark, warehouse):
    payloads = [json.dumps({"member_id": 4075}), '{"member_id": "cut', "[]"]
    records = [
        dict(record_id=n, raw_record=text, **stamps())
        for n, text in enumerate(payloads)
    ]
    parsed_df = member_load.parse_landed(
        warehouse, frame(spark, schemas.MEMBER_LANDING, records * 2)
    )
    assert count_rows(parsed_df, "member_id") == {"4075": 1}
    rejection_reasons = index_by_key(
        warehouse.unreadable.read(), "raw_text", "rejection_reason"
    )
    assert rejection_reasons == {payloads[1]: "malformed", "[]": "wrong_shape"}


def test_rollback_matches_rebuild_without_the_batch(spark, warehouse):
    initial_df = member_dim(spark, member("stored"))
    warehouse.adopt_members(initial_df)
    bad_batch = [
        formal(member_id, day=3, country="IND")
        for member_id in ("stored", "earlier", "only", "later")
    ]
    stage(warehouse, formal("earlier"), *bad_batch, formal("later", day=4))
    member_load.merge_history(warehouse, POLICY, RUN_TS)

    repairs_df = maintenance.rollback_batch(
        warehouse, "20220803", POLICY, initial_df, RUN_TS
    )
    assert index_by_key(repairs_df, "member_id", "repair") == {
        "stored": "reverted",
        "earlier": "reverted",
        "only": "removed",
    }
    assert sorted(count_rows(warehouse.staged_members.read(), "batch_id")) == [
        "20220802",
        "20220804",
    ]
    after_rollback = count_rows(warehouse.members.read())
    warehouse.adopt_members(initial_df)
    member_load.merge_history(warehouse, POLICY, RUN_TS)
    assert after_rollback == count_rows(warehouse.members.read())


def test_rollback_preserves_regional_rows_and_members_from_initial_load(
    spark, tmp_path, warehouse
):
    initial_df = member_dim(spark, member("1"))
    warehouse.adopt_members(initial_df)
    run_member_job(
        spark,
        write_member_csv(tmp_path, AUS, "1,Oren Pike,GLD,1052022,"),
        "AUS",
        POLICY,
        warehouse.root,
    )
    stage(warehouse, formal("1", day=15, country="IND"))
    member_load.merge_history(warehouse, POLICY, RUN_TS)
    with pytest.raises(ValueError, match="opening dimension"):
        maintenance.rollback_batch(warehouse, "20220815", POLICY)
    assert count_rows(warehouse.members.read(), "country") == {"IND": 1}

    maintenance.rollback_batch(warehouse, "20220815", POLICY, initial_df)
    assert count_rows(warehouse.members.read(), "country") == {"USA": 1}
    assert count_rows(warehouse.staged_members.read(), "layout") == {"AUS": 1}


def test_quarantine_replay_matches_corrected_feed_and_is_idempotent(spark, warehouse):
    overrides = dict(tier_code="gold", flight_date_raw="20220801")
    missing_name_row = formal("2", member_name="", **overrides)
    rows = (
        formal("1", tier_code="SLV"),
        formal("1", **overrides),
        formal("1", tier_code="GOLD"),
        missing_name_row,
    )
    member_load.merge_batches(warehouse, stage(warehouse, *rows), POLICY, RUN_TS)
    payload = index_by_key(warehouse.member_rejects.read(), "record_id", "raw_payload")[
        4
    ]
    outcomes_df = member_load.replay_quarantine(
        warehouse, {"GOLD": "GLD"}, POLICY, RUN_TS
    )
    assert index_by_key(outcomes_df, "record_id", "outcome") == {
        2: "current",
        3: "superseded",
        4: "rejected",
    }
    assert count_rows(
        warehouse.member_rejects.read(), "rejection_reason", "raw_payload"
    ) == {("name_missing", payload): 1}

    tables = warehouse.members, warehouse.member_rejects, warehouse.staged_members
    latest_runs = [table.newest_run() for table in tables]
    member_load.replay_quarantine(warehouse, {"GOLD": "GLD"}, POLICY)
    assert [table.newest_run() for table in tables] == latest_runs
    member_load.merge_history(warehouse, POLICY, RUN_TS)
    assert count_rows(warehouse.members.read(), "record_id", "tier_code") == {
        (2, "GLD"): 1
    }


def test_country_views_reflect_merged_changes(spark, warehouse):
    warehouse.adopt_members(member_dim(spark, member("1")))
    warehouse.create_country_views()
    member_load.merge_batches(
        Warehouse(spark, warehouse.root),
        stage(warehouse, formal("1", country="IND")),
        POLICY,
    )
    assert (
        count_rows(spark.table("table_india"), "member_id") == {"1": 1}
        and spark.table("table_usa").isEmpty()
    )


def test_refresh_retains_all_members_and_leaves_none_outdated(spark, warehouse):
    october_policy = replace(POLICY, as_of=date(2022, 10, 1))
    members_df = dimension.adopt(
        member_dim(spark, member("1"), member("2", flight_date=date(2022, 9, 1)))
    )
    assert count_rows(
        maintenance.refresh_members(warehouse, members_df, october_policy)
    ) == {("1", 32, 32, False, True): 1}
    assert count_rows(warehouse.members.read()) == count_rows(
        staging.with_age_and_staleness(members_df, october_policy)
    )
    assert dimension.find_outdated_members(
        warehouse.members.read(), october_policy
    ).isEmpty()


def test_country_tables_sync_with_dimension_and_applying_changes_is_idempotent(
    spark, warehouse
):
    table = warehouse.country_targets
    unchanged_row = member("idle", country=" usa")
    country_targets.route_members(
        warehouse,
        member_dim(
            spark, member("mover", country="NZL"), member("riser"), unchanged_row
        ),
    )
    unrouted_files = get_input_files(table.read(target_code=["UNROUTED"]))

    updated_df = member_dim(
        spark, member("mover"), member("riser", tier_code="GLD"), unchanged_row
    )
    changes_df = country_targets.sync_targets(warehouse, updated_df)
    actual = index_by_key(changes_df, "change_type", "target_code", "member_id")
    assert actual == {
        "delete": ("NZL", "mover"),
        "insert": ("USA", "mover"),
        "update": ("USA", "riser"),
    }
    country_targets.apply_target_changes(warehouse, changes_df)
    assert count_rows(table.read(), *updated_df.columns) == count_rows(updated_df)
    assert sorted(count_rows(table.files(), "target_code")) == ["UNROUTED", "USA"]
    assert get_input_files(table.read(target_code=["UNROUTED"])) == unrouted_files
