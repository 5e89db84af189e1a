"""The report stage: export the three standard reports as dated CSV."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill import rules, schemas
from tallymill.functions.money import mean_amount, sum_or_zero
from tallymill.plans.folders import Folders
from tallymill.reports import summaries
from tallymill.runtime.parallel import run_in_parallel
from tallymill.runtime.scratch import materialize
from tallymill.sources import line_numbers
from tallymill.sources.csv_tables import read_csv, write_csv
from tallymill.sources.warehouse import get_fact_table

log = logging.getLogger(__name__)

CATEGORY_REPORT = "transaction_summary"
MERCHANT_REPORT = "merchant_performance"
RISK_REPORT = "risk_flagging"

# Report name -> (subject column, transaction count expression, volume column).
_EXPORT_INDEX_COLUMNS = {
    CATEGORY_REPORT: ("category", "transaction_count", "total_volume"),
    MERCHANT_REPORT: ("merchant", "transaction_count", "total_volume"),
    RISK_REPORT: ("transaction_id", "1L", "amount"),
}


@dataclass(frozen=True)
class Reports:
    """DataFrames that read each export, keyed by report name, and the executive summary metrics."""

    exports: dict[str, DataFrame]
    headline: dict


def run_reports(
    spark: SparkSession,
    folders: Folders,
    run_date: date | None = None,
    top_n: int = rules.TOP_MERCHANTS,
) -> Reports:
    """Overwrite ``<report>_<run date>`` for each report. ``run_date`` defaults to today.

    All reports read the same table snapshot, even during a concurrent load. A large report is
    split into files whose names sort in report order. Executive summary metrics are collected
    from the reports as they are written, so there is no top merchant if ``top_n`` is 0.
    """
    fact = get_fact_table(spark, folders.warehouse).existing().read()
    reports = {
        CATEGORY_REPORT: summaries.summarize_categories(fact),
        MERCHANT_REPORT: summaries.get_top_merchants(
            summaries.summarize_merchants(fact), top_n
        ),
        RISK_REPORT: summaries.get_flagged_transactions(fact),
    }
    report_date = run_date or date.today()
    paths = {
        name: f"{folders.reports}/{name}_{report_date.isoformat()}" for name in reports
    }
    observations = {name: Observation() for name in reports}
    observed = (
        df.observe(observations[name], *_executive_summary_aggs(name))
        for name, df in reports.items()
    )
    run_in_parallel(
        spark,
        *(partial(write_csv, *export) for export in zip(observed, paths.values())),
    )
    metrics = {
        metric: value
        for obs in observations.values()
        for metric, value in obs.get.items()
    }
    log.info("exported reports to %s: %s", folders.reports, metrics)
    exports = {
        name: read_csv(spark, paths[name], df.schema) for name, df in reports.items()
    }
    return Reports(exports, metrics)


def build_export_index(reports: Reports) -> DataFrame:
    """Return the report name, line number, subject, count and volume of each exported row."""
    scans = []
    for name, (subject_col, count_expr, volume_col) in _EXPORT_INDEX_COLUMNS.items():
        export = reports.exports[name]
        line = F.struct(
            F.col(subject_col).alias("subject"),
            F.expr(count_expr).alias("transaction_count"),
            F.col(volume_col).cast(schemas.MONEY_TOTAL).alias("total_volume"),
        )
        lines = line_numbers.with_scan_order(line_numbers.with_file_block(export))
        scans.append(
            lines.withColumns({"report": F.lit(name), "line": line}).drop(
                *export.columns
            )
        )
    all_lines = materialize(reduce(DataFrame.unionByName, scans))
    blocks = line_numbers.summarize_blocks(all_lines, "report")
    numbered = line_numbers.number_lines(all_lines.drop("report"), blocks, ["report"])
    return numbered.select("report", "line_no", "line.*")


def _executive_summary_aggs(report_name: str) -> list[Column]:
    """Return the executive summary aggregations to compute over the given report."""
    if report_name == RISK_REPORT:
        return [F.count("*").alias("flagged_count")]
    if report_name == MERCHANT_REPORT:
        top_merchant = F.min(F.struct(-F.col("total_volume"), "merchant"))["merchant"]
        return [
            top_merchant.alias("top_merchant"),
            F.max("total_volume").alias("top_merchant_volume"),
        ]
    count = F.coalesce(F.sum("transaction_count"), F.lit(0))
    volume = sum_or_zero("total_volume")
    mean = mean_amount(volume, F.greatest(count, F.lit(1))).alias("avg_transaction")
    return [count.alias("transaction_count"), volume.alias("total_volume"), mean]
