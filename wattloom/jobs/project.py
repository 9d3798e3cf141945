"""File pipeline that turns raw downloads into reports and clean CSV datasets."""

import logging
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, when, xxhash64

from wattloom.analytics.balance import (
    SUPPLY_AND_DEMAND,
    pair_by_local_time,
    self_sufficiency,
    slot_total_aggs,
)
from wattloom.analytics.overview import mean_rates
from wattloom.concurrency import run_concurrently
from wattloom.conventions import (
    FOLDER_SERIES,
    LOCAL_ZONE,
    METER_STEP,
    PRICE,
    PRICE_STEP,
    SPILL_OVER_MONTHS,
)
from wattloom.functions.clock import to_micros, year_and_month
from wattloom.functions.measures import alias_columns
from wattloom.jobs.reports import write_reports
from wattloom.operators.audit import (
    count_stages,
    flag_latest_readings,
    with_file_counts,
)
from wattloom.operators.cleaning import clean_spans_from_flagged
from wattloom.operators.presence import rank_by_gaps
from wattloom.operators.prices import latest_prices, monthly_prices
from wattloom.operators.profile import quality_report
from wattloom.operators.readings import parse_readings
from wattloom.sources.clean_files import CleanFiles
from wattloom.sources.raw_files import (
    RawFiles,
    list_files,
    build_path_filter,
    scan_lines,
)
from wattloom.sources.specs import DEFAULT_SPECS, DatasetSpec
from wattloom.sources.tables import write_table
from wattloom.storage.folders import Folder, Journal
from wattloom.storage.workspace import materialize, store_table
from wattloom.streaming.downloads import IngestedFiles

_log = logging.getLogger(__name__)

STAGES = ("quality", "meters", "prices")


class Project:
    """Pipeline jobs for one read-only raw directory and one output directory.

    Each subfolder of ``raw_dir`` is one area, identified in all results by its relative path in
    ``folder_id``. A spec that matches no file raises an error, or warns for ``optional_series``.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        output_dir: str,
        specs: Sequence[DatasetSpec] = DEFAULT_SPECS,
        excluded_months: Collection[int] = SPILL_OVER_MONTHS,
        optional_series: Collection[str] = (),
    ):
        self._spark = spark
        self._raw_dir = raw_dir
        self._output_dir = output_dir
        self._specs = sorted(specs, key=lambda spec: spec.series)
        self._meter_specs = [spec for spec in self._specs if spec.series != PRICE]
        self._excluded_months = sorted(excluded_months)
        self._optional_series = optional_series
        self._reports_dir = f"{output_dir}/reports"
        self._clean = CleanFiles(spark, f"{output_dir}/clean")

    def _raw_files(self, specs: Sequence[DatasetSpec]) -> RawFiles:
        files = RawFiles(
            scan_lines(self._spark, self._raw_dir).filter(build_path_filter(specs)),
            specs,
        )
        files.check_patterns(self._optional_series)
        return files

    def hidden_files(self) -> DataFrame:
        """List the raw files that Spark skips because their file or folder name is hidden."""
        hidden_df = list_files(self._spark, self._raw_dir).filter("is_hidden")
        return hidden_df.select("folder_id", "file_name")

    def validate(self) -> DataFrame:
        """Validate each file's name, header and row format, and write the rejected files report."""
        files = RawFiles(scan_lines(self._spark, self._raw_dir), self._specs)
        validation_df = materialize(
            files.validation(list_files(self._spark, self._raw_dir))
        )
        store_table(
            validation_df.filter(col("status") != "ok"),
            self._reports_dir,
            "rejected_files",
        )
        return validation_df

    def load(self) -> DataFrame:
        """Write every data line as a typed row with its source file and row number."""
        parsed_df = parse_readings(self._raw_files(self._specs).readings()).select(
            "folder_id",
            "file_name",
            col("line_no").alias("row_no"),
            "series",
            "ts_utc",
            "value",
        )
        return store_table(parsed_df, self._output_dir, "typed_readings")

    def watch(self, every: str | None = None) -> DataFrame:
        """Ingest the files added since the last run and return all latest values.

        If ``every`` sets a trigger interval, such as ``"1 minute"``, the stream runs until stopped.
        """
        table = IngestedFiles(self._spark, f"{self._output_dir}/ingested", self._specs)
        lines_df = scan_lines(self._spark, self._raw_dir, as_stream=True)
        table.start(lines_df, every).awaitTermination()
        return table.read()

    def import_tables(self) -> DataFrame:
        """Import the raw folders as input tables for the named queries; return the areas table.

        Each folder becomes an area with its own price zone. Its ID is the folder name if that is a
        plain integer, and a hash of the name otherwise.
        """
        folder_name = col("folder_id")
        numeric_id = col("folder_id").try_cast("long")
        area_id = when(numeric_id.cast("string") == folder_name, numeric_id).otherwise(
            xxhash64(folder_name)
        )
        id_columns = {"area_id": area_id, "zone_id": area_id}
        files = self._raw_files(self._specs)
        raw_df = files.readings().withColumns(id_columns)
        downloads_df = files.downloads().withColumns(id_columns)
        areas_df = downloads_df.select(
            "area_id",
            folder_name.alias("area_name"),
            "zone_id",
            lit(LOCAL_ZONE).alias("time_zone"),
        ).distinct()
        is_price = col("series") == PRICE
        tables = {
            "meter_readings": raw_df.filter(~is_price),
            "meter_files": downloads_df.filter(~is_price),
            "price_readings": raw_df.filter(is_price),
        }
        write = partial(write_table, self._output_dir)
        run_concurrently(
            self._spark, *[partial(write, *table) for table in tables.items()]
        )
        return store_table(areas_df, self._output_dir, "grid_areas.parquet")

    def check_quality(self) -> DataFrame:
        """Profile every dataset and check every file for gaps. Writes both reports."""
        return self._write_quality(self._raw_files(self._specs))

    def gap_ranking(self) -> DataFrame:
        """Rank files by missing intervals, using the results of the last quality check."""
        return rank_by_gaps(self._spark.read.parquet(f"{self._reports_dir}/file_gaps"))

    def clean_meters(self) -> DataFrame:
        """Write the clean meter datasets and the cleaning report; return the written rows."""
        self._write_meters(self._raw_files(self._meter_specs))
        return self._clean.read_meter_series(self._meter_specs).drop("written_order")

    def cleaning_report(self) -> DataFrame:
        """Read the per-stage counts from the last meter cleaning run."""
        return self._spark.read.parquet(f"{self._reports_dir}/cleaning")

    def clean_prices(self) -> DataFrame:
        """Write each folder's monthly mean prices; return the written rows."""
        self._write_prices(
            self._raw_files([s for s in self._specs if s.series == PRICE])
        )
        return self._clean.read_monthly_prices()

    def clean(self) -> None:
        """Clean meter and price data from a single scan of the raw files."""
        files = self._raw_files(self._specs)
        run_concurrently(
            self._spark,
            partial(self._write_meters, files),
            partial(self._write_prices, files),
        )

    def _write_quality(self, files: RawFiles) -> DataFrame:
        is_price = col("series") == PRICE
        step_micros = when(is_price, to_micros(PRICE_STEP)).otherwise(
            to_micros(METER_STEP)
        )
        report_df, gaps_df = quality_report(
            materialize(files.readings()), FOLDER_SERIES, step_micros
        )
        sign_counts = {
            name: when(is_price, col(name)) for name in ("negative_count", "zero_count")
        }
        report_df = report_df.withColumns(sign_counts)
        write_reports({"quality": report_df, "file_gaps": gaps_df}, self._reports_dir)
        return report_df

    def _write_meters(self, files: RawFiles) -> None:
        series = col("series")
        readings_df = files.readings().filter(series != PRICE)
        flagged_df = materialize(flag_latest_readings(readings_df, FOLDER_SERIES))

        def write_report() -> None:
            stage_counts_df = count_stages(flagged_df, FOLDER_SERIES)
            report_df = with_file_counts(
                stage_counts_df, files.file_counts(), FOLDER_SERIES
            )
            write_reports({"cleaning": report_df}, self._reports_dir)

        def write_dataset(spec: DatasetSpec) -> None:
            spans_df = clean_spans_from_flagged(
                flagged_df.filter(series == spec.series), FOLDER_SERIES
            )
            self._clean.write_meter_series(spans_df, spec)

        write_actions = [partial(write_dataset, spec) for spec in self._meter_specs]
        run_concurrently(self._spark, *write_actions, write_report)

    def _write_prices(self, files: RawFiles) -> None:
        prices_df = latest_prices(
            files.readings().filter(col("series") == PRICE), ["folder_id"]
        )
        monthly_df = monthly_prices(prices_df, ["folder_id"], self._excluded_months)
        self._clean.write_monthly_prices(monthly_df)

    def monthly_dashboard(self) -> DataFrame:
        """Join monthly self-sufficiency with prices, using only the clean CSV datasets."""
        specs = [spec for spec in self._specs if spec.series in SUPPLY_AND_DEMAND]
        paired_df = pair_by_local_time(
            self._clean.read_meter_series(specs), owner="folder_id"
        )
        join_keys = ["folder_id", "year", "month"]
        return (
            paired_df.groupBy("folder_id", *year_and_month("ts_local"))
            .agg(*slot_total_aggs())
            .select(
                *join_keys,
                "slots",
                *mean_rates(),
                *alias_columns(self_sufficiency_pct=self_sufficiency()),
            )
            .join(self._clean.read_monthly_prices(), join_keys, "left")
        )

    def run_stages(self, stages: Sequence[str] = STAGES) -> list[str]:
        """Run the pending stages in order and return their names.

        A stage is marked finished only after all its output is committed. That status is
        invalidated when a raw file or a setting changes, or when the output is no longer complete.
        """
        stage_writers = {
            "quality": self._write_quality,
            "meters": self._write_meters,
            "prices": self._write_prices,
        }
        journal = Journal(self._spark, f"{self._output_dir}/_progress")
        last_version, progress = journal.latest()
        fingerprint = self._fingerprint()
        recorded = progress["finished"] if progress.get("inputs") == fingerprint else []
        finished = [stage for stage in recorded if self._is_complete(stage)]
        pending = [stage for stage in stages if stage not in finished]
        if not pending:
            return []

        files = self._raw_files(self._specs)
        journal.record(last_version + 1, {"inputs": fingerprint, "finished": finished})
        for version, stage in enumerate(pending, start=last_version + 2):
            _log.info("Running stage %s", stage)
            stage_writers[stage](files)
            finished.append(stage)
            journal.record(version, {"inputs": fingerprint, "finished": finished})
        return pending

    def refresh(self) -> DataFrame:
        """Refresh all outputs, resuming any interrupted run, then write and return a manifest."""
        self.run_stages()
        return store_table(self._manifest(), self._output_dir, "manifest")

    def _fingerprint(self) -> str:
        files_df = self._spark.read.load(
            self._raw_dir, "binaryFile", recursiveFileLookup=True
        )
        settings = lit(repr((self._specs, self._excluded_months)))
        digest = bit_xor(xxhash64("path", "length", "modificationTime", settings))
        return str(files_df.agg(digest).first()[0])

    def _is_complete(self, stage: str) -> bool:
        output_paths = {
            "quality": [
                f"{self._reports_dir}/quality",
                f"{self._reports_dir}/file_gaps",
            ],
            "meters": [
                f"{self._reports_dir}/cleaning",
                *[self._clean.path(spec.series) for spec in self._meter_specs],
            ],
            "prices": [self._clean.path(PRICE)],
        }
        return all(
            Folder(self._spark, path).exists("_SUCCESS") for path in output_paths[stage]
        )

    def _manifest(self) -> DataFrame:
        """Join each dataset's input counts from the quality report with its output statistics."""
        keys = list(FOLDER_SERIES)
        meters_df = self._clean.read_meter_series(self._meter_specs)
        prices_df = self._clean.read_monthly_prices().withColumn("series", lit(PRICE))
        year_month = col("year") * 100 + col("month")
        output_stats_df = (
            meters_df.unionByName(prices_df, allowMissingColumns=True)
            .groupBy(keys)
            .agg(
                *alias_columns(
                    rows_written=count("*"),
                    first_month=F.min(year_month),
                    last_month=F.max(year_month),
                )
            )
        )
        input_stats_df = self._spark.read.parquet(
            f"{self._reports_dir}/quality"
        ).select(*keys, "files", col("row_count").alias("raw_rows"))
        return input_stats_df.join(output_stats_df, keys, "left").fillna(
            {"rows_written": 0}
        )
