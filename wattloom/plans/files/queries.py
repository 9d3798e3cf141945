"""CSV file pipeline, run on the raw folders archived in ``extract_lines``."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.concurrency import run_concurrently
from wattloom.conventions import WIND
from wattloom.functions.frames import content_digest
from wattloom.jobs.project import Project
from wattloom.plans.dashboard.queries import publish_dashboard_tables
from wattloom.sources.raw_files import write_raw_files
from wattloom.sources.specs import specs_from_table
from wattloom.sources.tables import read_table
from wattloom.storage.folders import Folder
from wattloom.storage.workspace import resolve_output_folder, new_scratch_folder


def _restore_raw_files(lines: DataFrame, output_dir: str | None) -> str:
    """Write the archived lines as raw files and return their folder path.

    If ``output_dir`` is set, the files are cached there and reused while the archive is unchanged,
    so saved progress remains valid on the next call.
    """
    spark = lines.sparkSession
    if output_dir is None:
        write_raw_files(lines, raw_dir := new_scratch_folder(spark))
        return raw_dir
    cache_folder = Folder(spark, f"{output_dir}/restored")
    digest = content_digest(lines)
    if not cache_folder.exists(digest):
        staging_name = f"draft-{uuid.uuid4().hex}"
        write_raw_files(lines, f"{cache_folder.path}/{staging_name}")
        cache_folder.rename(staging_name, digest)
    return f"{cache_folder.path}/{digest}"


def _restore_project(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Project:
    """Restore the raw files and build a project from them. Only the wind dataset is optional."""
    raw_dir, specs = run_concurrently(
        spark,
        lambda: _restore_raw_files(
            read_table(spark, data_dir, "extract_lines"), output_dir
        ),
        lambda: specs_from_table(read_table(spark, data_dir, "dataset_specs")),
    )
    return Project(
        spark,
        raw_dir,
        resolve_output_folder(spark, output_dir),
        specs,
        optional_series=[WIND],
    )


def _with_numeric_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("folder_id", col("folder_id").cast("long"))


def validate_csv_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each raw file's status and line structure, and write the list of rejected files.

    A misnamed file or a saved error page loads as zero rows, so this detects such files before
    loading. An invalid file does not stop validation of the others.
    """
    return _with_numeric_ids(_restore_project(spark, data_dir, output_dir).validate())


def load_csv_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all raw CSV files and write them as one typed table with row-level lineage.

    File patterns, delimiters and column names come from ``dataset_specs``. Columns are resolved by
    name in each file, since their order varies between downloads.
    """
    return _with_numeric_ids(_restore_project(spark, data_dir, output_dir).load())


def quality_check_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each raw dataset, and write the rounded profile and a per-file gap report."""
    return _with_numeric_ids(
        _restore_project(spark, data_dir, output_dir).check_quality()
    )


def extract_gap_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all raw files by missing intervals to prioritise re-downloads."""
    project = _restore_project(spark, data_dir, output_dir)
    project.check_quality()
    return _with_numeric_ids(project.gap_ranking())


def clean_meter_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one clean ten-column CSV dataset per folder and meter series, and read them back.

    The files hold timezone-naive local timestamps in UTC order, ready for a dashboard tool, and
    overwrite any previous output. The counters for each cleaning stage are written alongside them.
    """
    return _with_numeric_ids(
        _restore_project(spark, data_dir, output_dir).clean_meters()
    )


def clean_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one monthly price CSV per folder and read them back."""
    return _with_numeric_ids(
        _restore_project(spark, data_dir, output_dir).clean_prices()
    )


def dashboard_from_clean_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly self-sufficiency and price from the clean files, as a dashboard would.

    The clean files are written first. They have no UTC timestamps, so local times that repeat at
    the autumn DST transition are matched by row order.
    """
    project = _restore_project(spark, data_dir, output_dir)
    project.clean()
    return _with_numeric_ids(project.monthly_dashboard())


def dashboard_from_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the raw CSV folders as areas and publish their ten dashboard datasets."""
    import_dir = new_scratch_folder(spark)
    _restore_project(spark, data_dir, import_dir).import_tables()
    return publish_dashboard_tables(spark, import_dir, output_dir)


def refresh_all_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Execute the quality, meter and price stages across two runs and return the manifest.

    The first run stops after writing the meter output. The second determines the remaining stages
    from saved progress alone.
    """
    project = _restore_project(spark, data_dir, output_dir)
    project.run_stages(["quality", "meters"])
    return _with_numeric_ids(project.refresh())
