"""Check physical plans for scalability: shuffle counts, partial aggregation, pruning and predicate pushdown."""

import re

import pytest

from tests.rows import member, member_dim
from wingledger.operators import dimension
from wingledger.queries.catalog import all_queries


@pytest.fixture
def plan_of(spark, datasets, capsys, no_broadcast):
    def explain(name: str) -> str:
        all_queries()[name](spark, datasets["sf0.001"]).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("eligible_members", 0),
        ("flatten_redemption_feed", 0),
        ("flatten_json_payloads", 0),
        ("audit_unreadable_dates", 0),
        ("audit_unreadable_redemption_values", 0),
        ("latest_valid_members", 1),
        ("latest_member_records", 1),
        ("dedupe_txns", 1),
        ("pending_redemption_aging", 1),
        ("member_history", 2),
        ("redemptions_enriched", 2),
        ("publish_country_redemptions", 0),
    ],
)
def test_queries_run_in_jvm_with_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Cartesian|Broadcast", plan)


@pytest.mark.parametrize("name", ["latest_valid_members", "dedupe_txns"])
def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of, name):
    assert "partial_max" in plan_of(name)


def test_top_redeemers_uses_partial_window_group_limit(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_redeemers")


def test_eligible_members_parses_enrollment_date_once(plan_of):
    assert plan_of("eligible_members").count("RLIKE(enrollment_date_raw") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<member_id:string,miles_redeemed:bigint>" in plan_of(
        "miles_by_country_tier"
    )
    assert "LessThan(miles_redeemed,0)" in plan_of("audit_negative_miles")


def test_schema_drift_query_does_not_shuffle_raw_payloads(plan_of):
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput.*", plan_of("landed_schema_drift"), re.MULTILINE
    )
    assert exchanges and not any("raw_record" in exchange for exchange in exchanges)


def test_country_view_uses_partition_pruning(spark, warehouse, capsys):
    warehouse.adopt_members(member_dim(spark, member("1"), member("2", country="IND")))
    dimension.create_country_views(warehouse.members.read())
    spark.table("table_india").explain("formatted")
    assert re.search(
        r"PartitionFilters: .*target_code#\d+\W* = IND", capsys.readouterr().out
    )
