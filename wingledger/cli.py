"""Command-line entry points for the jobs. The master and all Spark settings are left to ``spark-submit``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingledger.models import cancellations
from wingledger.operators import audits, staging, transactions
from wingledger.plans import (
    country_targets,
    maintenance,
    member_load,
    pending,
    redemption_load,
    training,
)
from wingledger.plans.daily_load import run_daily_load
from wingledger.plans.member_job import (
    ALL,
    MemberJobResult,
    run_member_job,
    run_regional_day,
)
from wingledger.plans.publication import publish_countries
from wingledger.plans.redemption_job import run_redemption_job
from wingledger.plans.warehouse import Warehouse
from wingledger.plans.warehouse_batch import run_warehouse_batch
from wingledger.policy import WARNINGS, Policy
from wingledger.queries.catalog import all_queries
from wingledger.sources.dataset import read_table
from wingledger.sources.files import read_whole_files
from wingledger.sources.layouts import FORMAL, REGIONAL_LAYOUTS
from wingledger.sources.tables import Table
from wingledger.streaming.catalog import STREAMS
from wingledger.streaming.inbox import Inbox

_OPTIONS = {
    "--input": dict(required=True, help="a file or a folder of files"),
    "--output": dict(required=True, help="the folder to write to"),
    "--data": dict(required=True, help="a folder with one Parquet table per feed"),
    "--warehouse": dict(required=True, help="the warehouse's folder"),
    "--table": dict(
        required=True, help="one table's folder, such as WAREHOUSE/members"
    ),
    "--country": dict(
        required=True, choices=[*(layout.country for layout in REGIONAL_LAYOUTS), ALL]
    ),
    "--as-of-date": dict(
        required=True,
        type=date.fromisoformat,
        help="the day on which ages and staleness are judged",
    ),
    "--enforce": dict(
        action="append",
        default=[],
        choices=WARNINGS,
        help="reject rows for this warning too",
    ),
    "--batch": dict(action="append", help="a batch to load; by default all"),
    "--multi-line": dict(
        action="store_true", help="records may span lines; such files cannot be split"
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wingledger").setLevel(logging.INFO)
    args.run(
        SparkSession.builder.appName(f"wingledger {args.command}").getOrCreate(), args
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wingledger", description="Load and check a loyalty programme's feeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    policy_options = ("--as-of-date", "--enforce")
    members_parser = add_command(
        "members", _members, "--input", "--country", *policy_options, "--multi-line"
    )
    members_parser.add_argument(
        "--output", help="the folder to write to; without one the result is only shown"
    )
    day_parser = add_command(
        "members-day",
        _members_day,
        "--input",
        "--output",
        *policy_options,
        "--multi-line",
    )
    day_parser.add_argument(
        "--batch", help="the batch of these files; by default the as-of day"
    )
    redemptions_parser = add_command(
        "redemptions", _redemptions, "--input", "--output", "--multi-line"
    )
    redemptions_parser.add_argument(
        "--batch", help="the batch of these files; by default a name for the input path"
    )
    add_command("adopt", _adopt, "--data", "--warehouse")
    load_options = ("--data", "--warehouse", *policy_options, "--batch")
    add_command("warehouse", _warehouse, *load_options)
    add_command("merge-members", _merge_members, *load_options)
    add_command("merge-transactions", _merge_transactions, *load_options)
    add_command("reload-files", _reload_files, *load_options)
    add_command(
        "branch-files", _branch_files, "--input", "--warehouse", *policy_options
    )
    daily_load_parser = add_command(
        "daily-load", _daily_load, "--data", "--warehouse", *policy_options
    )
    daily_load_parser.add_argument(
        "--max-batches", type=int, help="stop after this many batches"
    )
    stream_parser = add_command("stream", _stream, "--warehouse", *policy_options)
    stream_parser.add_argument(
        "name", choices=STREAMS, metavar="NAME", help="one of: %(choices)s"
    )
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="a folder with one subfolder of arriving files per feed",
    )
    stream_parser.add_argument(
        "--as-sent",
        action="store_true",
        help="the files are CSV and JSON, not stamped Parquet",
    )
    stream_parser.add_argument(
        "--every",
        help='keep running, and look for files at this interval, such as "1 minute"',
    )
    stream_parser.add_argument(
        "--max-bytes",
        type=int,
        default=64 * 2**30,
        help="the most input for one micro-batch",
    )
    add_command("fold", _fold, "--warehouse", "--as-of-date")
    replay_parser = add_command(
        "replay-quarantine", _replay_quarantine, "--warehouse", *policy_options
    )
    replay_parser.add_argument(
        "--tier",
        nargs=2,
        action="append",
        default=[],
        metavar=("WRONG", "RIGHT"),
        help="a correction",
    )
    add_command("publish", _publish, "--warehouse")
    add_command("sync-countries", _sync_countries, "--warehouse")
    add_command(
        "release-orphans", _release_orphans, "--data", "--warehouse", *policy_options
    )
    train_parser = add_command("train", _train, "--warehouse", "--as-of-date")
    train_parser.add_argument(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        help="the first feed date to test on",
    )
    add_command("forecast", _forecast, "--warehouse")
    withdraw_parser = add_command("withdraw", _withdraw, "--warehouse", *policy_options)
    withdraw_parser.add_argument("--batch", required=True, help="the batch to back out")
    withdraw_parser.add_argument(
        "--data", help="the folder that the dimension was adopted from, to fall back on"
    )
    add_command("refresh", _refresh, "--warehouse", "--as-of-date")
    compact_parser = add_command("compact", _compact, "--table")
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=maintenance.DEFAULT_FILE_BYTES,
        help="the target file size",
    )
    add_command("unused", _unused, "--table")
    add_command("export", _export, "--table", "--output")
    query_parser = add_command("query", _query, "--data", *policy_options)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    sql_parser = add_command("sql", _sql, "--warehouse")
    sql_parser.add_argument(
        "statement", help='such as "SELECT count(*) FROM table_india"'
    )
    for command_parser in (
        query_parser,
        sql_parser,
        add_command("reconcile", _reconcile, "--warehouse"),
    ):
        command_parser.add_argument(
            "--output", help="a new folder for the result; without one it is only shown"
        )
    return parser


def _build_policy(args: Namespace) -> Policy:
    return Policy(args.as_of_date, enforced_warnings=args.enforce)


def _read_batches(spark: SparkSession, args: Namespace, feed_name: str) -> DataFrame:
    df = read_table(spark, args.data, feed_name)
    return df.filter(F.col("batch_id").isin(args.batch)) if args.batch else df


def _members(spark: SparkSession, args: Namespace) -> None:
    """Load regional member CSV files and keep each member's latest valid record."""
    _show_result(
        run_member_job(
            spark,
            args.input,
            args.country,
            _build_policy(args),
            args.output,
            multi_line=args.multi_line,
        )
    )


def _members_day(spark: SparkSession, args: Namespace) -> None:
    """Merge one day's regional CSV files into the country target tables."""
    policy = _build_policy(args)
    batch_id = args.batch or policy.batch_id
    _show_result(
        run_regional_day(
            spark, args.input, batch_id, policy, args.output, multi_line=args.multi_line
        )
    )
    Warehouse(spark, args.output).regional_runs.read(batch_id=[batch_id]).show()


def _show_result(result: MemberJobResult) -> None:
    for df in (result.current, result.rejected, result.unreadable):
        df.show()
    if result.location:
        print(result.location)


def _redemptions(spark: SparkSession, args: Namespace) -> None:
    """Flatten JSON redemption files and write the transactions partitioned by feed date."""
    result = run_redemption_job(
        spark, args.input, args.output, args.multi_line, args.batch
    )
    result.transactions.show()
    print(result.location)


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a warehouse from the member_dim and redemption_fact tables."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.adopt_members(read_table(spark, args.data, "member_dim"))
    warehouse.adopt_redemptions(read_table(spark, args.data, "redemption_fact"))


def _warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load member_feed_formal and redemption_feed into the warehouse, then audit and report."""
    feeds = (
        read_table(spark, args.data, name)
        for name in ("member_feed_formal", "redemption_feed")
    )
    for result_df in run_warehouse_batch(
        Warehouse(spark, args.warehouse), *feeds, _build_policy(args), args.batch
    ):
        result_df.show(truncate=False)


def _merge_members(spark: SparkSession, args: Namespace) -> None:
    """Stage batches of member_feed_formal and merge them into the dimension without reading older batches."""
    warehouse = Warehouse(spark, args.warehouse)
    policy = _build_policy(args)
    staged = member_load.stage_members(
        warehouse, {FORMAL: _read_batches(spark, args, "member_feed_formal")}, policy
    )
    member_load.merge_batches(warehouse, staged, policy)


def _merge_transactions(spark: SparkSession, args: Namespace) -> None:
    """Merge valid transactions from redemption_feed into the transaction table and quarantine the rest."""
    warehouse = Warehouse(spark, args.warehouse)
    feed_df = _read_batches(spark, args, "redemption_feed")
    redemption_load.load_validated(
        warehouse, feed_df, warehouse.members.read(), _build_policy(args)
    )


def _reload_files(spark: SparkSession, args: Namespace) -> None:
    """Stage redelivered member_feed_formal files, replacing their earlier deliveries."""
    feed_df = _read_batches(spark, args, "member_feed_formal")
    member_load.stage_deliveries(
        Warehouse(spark, args.warehouse), feed_df, FORMAL, _build_policy(args)
    )


def _branch_files(spark: SparkSession, args: Namespace) -> None:
    """Stage CSV files from partition directories such as country=USA, validating each file's header."""
    policy = _build_policy(args)
    files_df = read_whole_files(spark, args.input, policy.batch_id)
    member_load.stage_branch_files(Warehouse(spark, args.warehouse), files_df, policy)


def _daily_load(spark: SparkSession, args: Namespace) -> None:
    """Load the member_landing and redemption_json_lines batches not yet recorded in the ledger."""
    warehouse = Warehouse(spark, args.warehouse)
    feeds = (
        read_table(spark, args.data, name)
        for name in ("member_landing", "redemption_json_lines")
    )
    loaded_batch_ids = run_daily_load(
        warehouse, *feeds, _build_policy(args), args.max_batches
    )
    warehouse.ledger.read(batch_id=loaded_batch_ids).orderBy("batch_id").show()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream unprocessed files from an inbox. With --every, keep polling for new files."""
    inbox = Inbox(spark, args.inbox, args.as_sent, maxBytesPerTrigger=args.max_bytes)
    STREAMS[args.name](
        Warehouse(spark, args.warehouse), inbox, _build_policy(args), args.every
    ).awaitTermination()


def _fold(spark: SparkSession, args: Namespace) -> None:
    """Merge pending changes from stopped streams into the regional targets and the transaction table."""
    warehouse = Warehouse(spark, args.warehouse)
    pending.compact_members(warehouse, Policy(args.as_of_date))
    pending.compact_transactions(warehouse)


def _replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Correct the tiers of quarantined central records and merge those that now pass validation."""
    replayed_df = member_load.replay_quarantine(
        Warehouse(spark, args.warehouse), dict(args.tier), _build_policy(args)
    )
    replayed_df.groupBy("outcome").count().show()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each country's members and transactions to a new plain Parquet directory and print its path."""
    warehouse = Warehouse(spark, args.warehouse)
    print(
        publish_countries(
            warehouse, transactions.latest_reports(warehouse.redemptions.read())
        ).location
    )


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """List the members whose records differ between the regional targets and the dimension."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        audits.source_differences(
            pending.current_members(warehouse), warehouse.members.read()
        ),
        args.output,
    )


def _sync_countries(spark: SparkSession, args: Namespace) -> None:
    """Sync the physical country tables with the dimension."""
    warehouse = Warehouse(spark, args.warehouse)
    changes_df = country_targets.sync_targets(warehouse, warehouse.members.read())
    changes_df.groupBy("target_code", "change_type").count().show()


def _release_orphans(spark: SparkSession, args: Namespace) -> None:
    """Release orphan records in the initial redemption_fact whose member has since been staged."""
    warehouse = Warehouse(spark, args.warehouse)
    if warehouse.orphans.newest_run() is None:
        source_dfs = (
            read_table(spark, args.data, name)
            for name in ("redemption_fact", "member_dim")
        )
        redemption_load.write_orphans(warehouse, *source_dfs)
    redemption_load.release_orphans(
        warehouse,
        staging.valid_members(warehouse.central_history(), _build_policy(args)),
    )
    warehouse.orphans.read().groupBy("outcome").count().show()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the staleness and cancellation models on warehouse data, and show their metrics."""
    warehouse = Warehouse(spark, args.warehouse)
    members_df = warehouse.members.read()
    fact_df = warehouse.redemptions.read()
    training.train_staleness(
        warehouse, members_df, fact_df, Policy(args.as_of_date)
    ).quality.show()
    training.train_cancellations(
        warehouse, transactions.latest_reports(fact_df), members_df, args.cutoff
    ).quality.show()


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast how many of each partner's pending miles will be refunded, using the saved cancellation model."""
    warehouse = Warehouse(spark, args.warehouse)
    model = training.load_model(warehouse, training.CANCELLATIONS)
    latest_df = transactions.latest_reports(warehouse.redemptions.read())
    forecast_df = cancellations.expected_cancelled_miles(
        model, latest_df, warehouse.members.read()
    )
    forecast_df.orderBy(F.desc("expected_returned_miles")).show()


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back a bad member batch from staging and repair the dimension."""
    initial_dim_df = read_table(spark, args.data, "member_dim") if args.data else None
    repairs_df = maintenance.rollback_batch(
        Warehouse(spark, args.warehouse),
        args.batch,
        _build_policy(args),
        initial_dim_df,
    )
    repairs_df.groupBy("repair").count().show()


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute every member's age and staleness for a new as-of date."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.refresh_members(
        warehouse, warehouse.members.read(), Policy(args.as_of_date)
    ).show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files into fewer, larger ones."""
    table = Table.open(spark, args.table)
    maintenance.compact(table, args.file_bytes)
    maintenance.partition_sizes(table).show()


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List a table's directories superseded by later runs. They can be deleted while no job is running."""
    for row in (
        maintenance.superseded_folders(Table.open(spark, args.table))
        .orderBy("folder")
        .toLocalIterator()
    ):
        print(row.folder)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a table's current rows to a new directory as plain partitioned Parquet for other tools."""
    table = Table.open(spark, args.table)
    table.read().write.partitionBy(*table.partition_by).parquet(args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data directory."""
    query = all_queries()[args.name]
    options = (
        {"policy": _build_policy(args)}
        if "policy" in inspect.signature(query).parameters
        else {}
    )
    _write_or_show(query(spark, args.data, **options), args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL against the warehouse's tables (including pending changes) and country views."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create_views()
    pending.current_members(warehouse).createOrReplaceTempView("regional_members")
    pending.current_transactions(warehouse).createOrReplaceTempView("transactions")
    _write_or_show(spark.sql(args.statement), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
