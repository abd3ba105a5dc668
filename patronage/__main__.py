"""Command-line interface. Run ``python -m patronage --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.dates import Period
from patronage.operators.quality.constraints import (
    get_applicable_constraints,
    audit_constraints,
)
from patronage.operators.star.screening import DEFAULT_POLICY, LoadPolicy
from patronage.plans import dashboard, increments, loads, marts, receipts, recovery
from patronage.plans.queries import (
    customers,
    lifetime,
    quality,
    sales,
    segments,
    star,
    warehouse,
)
from patronage.plans.refresh import PHASES, refresh
from patronage.runtime import start_session
from patronage.sources.database import Database
from patronage.sources.tables import ParquetFolder
from patronage.sources.text_dump import TextDump
from patronage.sources.warehouse import Warehouse

SOURCE_KINDS = {"parquet": ParquetFolder, "text": TextDump, "jdbc": Database}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if a phase fails or a constraint is violated."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    spark = start_session(options.master)
    return 0 if options.command(spark, options) else 1


def _refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rebuild the warehouse, optionally running only the selected phases."""
    source = options.source and SOURCE_KINDS[options.kind](spark, options.source)
    report = refresh(
        spark, options.target, source, options.phases, _build_load_policy(options)
    )
    report.frame(spark).show()
    return report.ok


def _reload(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Reload selected star schema tables from staging, truncating the tables that reference them."""
    target = Warehouse(spark, options.target)
    written = loads.load_tables(
        target.staging, target, options.tables, _build_load_policy(options)
    )
    for table in options.tables:
        print(table, written[table])
    return True


def _recover(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Remove staging rows that fail the quality gate, then reload and build the marts."""
    result = recovery.recover(spark, options.target, _build_load_policy(options))
    print("withdrawn", result.withdrawn)
    result.report.frame(spark).show()
    return result.report.ok


def _merge(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Merge batches of source tables, in order, into staging, the star schema and the quarantine."""
    for source in options.source:
        batch = SOURCE_KINDS[options.kind](spark, source)
        target = Warehouse(spark, options.target)
        for table, changes_df in increments.merge_delivery(
            batch, target, _build_load_policy(options)
        ).items():
            print(table, dict(changes_df.groupBy("change_type").count().collect()))
    return True


def _sql(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a SQL query on the stored tables."""
    return _output_result(
        Warehouse(spark, options.target).catalog.sql(
            options.statement, options.parameters
        ),
        options,
    )


def _sale(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Look up sales by ID, including their line items and returns."""
    return _output_result(
        receipts.find_sales(Warehouse(spark, options.target).star, options.ids), options
    )


def _rescore(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rebuild the lifetime value mart using the most recently fitted models."""
    target = Warehouse(spark, options.target)
    marts.rescore_lifetime_mart(
        target, marts.read_customer_base(target), *marts.read_models(target)
    )
    return True


def _audit(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Check the key, not-null and foreign key constraints of the stored tables."""
    tables = Warehouse(spark, options.target).tables
    failed_checks = (
        audit_constraints(tables, get_applicable_constraints(tables))
        .filter("NOT passed")
        .collect()
    )
    for row in failed_checks:
        print(
            f"{row.table_name}.{row.column_name} breaks {row.rule} {row.violations} time(s)"
        )
    return not failed_checks


def _publish(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Publish the dashboard datasets and reconcile their margins."""
    target = Warehouse(spark, options.target)
    dashboard.publish_from_warehouse(target, options.projection)
    dashboard.reconcile_margins(target.reports).show()
    return True


def _query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a named query directly on a directory of Parquet source tables."""
    return _output_result(
        _discover_queries()[options.name](spark, options.folder), options
    )


def _output_result(df: DataFrame, options: argparse.Namespace) -> bool:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)
    return True


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (warehouse, star, quality, lifetime, segments, sales, customers)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_load_policy(options: argparse.Namespace) -> LoadPolicy:
    return (
        LoadPolicy(calendar=Period(*options.calendar))
        if options.calendar
        else DEFAULT_POLICY
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "patronage", description="Customer-value analytics for retail transactions."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (
        _refresh,
        _reload,
        _recover,
        _merge,
        _rescore,
        _audit,
        _publish,
        _sql,
        _sale,
        _query,
    ):
        parsers[command] = subparsers.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        parsers[command].set_defaults(command=command)
        if command is not _query:
            parsers[command].add_argument("target", help="root folder of the warehouse")
    parsers[_refresh].add_argument("--source", help="a folder or a JDBC URL")
    parsers[_merge].add_argument(
        "--source", nargs="+", required=True, help="folders or JDBC URLs"
    )
    for command in (_refresh, _merge):
        parsers[command].add_argument(
            "--kind", choices=SOURCE_KINDS, default="parquet", help="what the source is"
        )
    for command in (_refresh, _reload, _recover, _merge):
        parsers[command].add_argument(
            "--calendar", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
        )
    parsers[_refresh].add_argument(
        "--phases", nargs="+", choices=PHASES, default=PHASES
    )
    parsers[_reload].add_argument(
        "tables", nargs="+", choices=[*loads.DIMENSIONS, *loads.FACTS]
    )
    parsers[_sql].add_argument(
        "statement", help="Spark SQL, in which :name stands for a parameter"
    )
    parsers[_sql].add_argument(
        "--parameters", type=json.loads, help="a JSON object of names and values"
    )
    parsers[_sale].add_argument("ids", nargs="+", type=int)
    parsers[_publish].add_argument(
        "--projection", choices=("umap", "pca"), default="umap", help="of the scatter"
    )
    parsers[_query].add_argument(
        "name",
        choices=_discover_queries(),
        metavar="name",
        help=", ".join(_discover_queries()),
    )
    parsers[_query].add_argument("folder")
    for command in (_sql, _sale, _query):
        parsers[command].add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
    return parser


if __name__ == "__main__":
    sys.exit(main())
