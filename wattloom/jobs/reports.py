"""Report output. Statistics are rounded for readability; the underlying data is never rounded."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround

from wattloom.concurrency import run_concurrently
from wattloom.storage.workspace import store_table


def round_statistics(report: DataFrame, decimals: int = 2) -> DataFrame:
    """Round every double column using half-even rounding."""
    double_columns = [name for name, dtype in report.dtypes if dtype == "double"]
    return report.withColumns({name: bround(name, decimals) for name in double_columns})


def write_reports(reports: Mapping[str, DataFrame], folder: str) -> None:
    """Round the reports and write them concurrently, each to a table of the same name."""
    writes = [
        partial(store_table, round_statistics(report), folder, name)
        for name, report in reports.items()
    ]
    run_concurrently(next(iter(reports.values())).sparkSession, *writes)
