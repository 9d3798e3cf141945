"""File name patterns and CSV layouts of the raw datasets."""

import json
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame

from wattloom.conventions import CONSUMPTION, PRICE, PRODUCTION
from wattloom.functions.delimited import regex_literal


@dataclass(frozen=True)
class DatasetSpec:
    """A dataset's file pattern, delimiter, source time and value columns, and output column name."""

    series: str
    file_pattern: str
    field_sep: str
    time_column: str
    value_column: str
    output_column: str

    @property
    def name_regex(self) -> str:
        """``file_pattern`` as a case-sensitive regular expression; ``*`` is the only wildcard."""
        return (
            r"(?s)\A"
            + ".*".join(map(regex_literal, self.file_pattern.split("*")))
            + r"\z"
        )


# File names and headers of the yearly national downloads for Finland.
DEFAULT_SPECS = (
    DatasetSpec(
        series=CONSUMPTION,
        file_pattern="electricity-consumption-124_*.csv",
        field_sep=";",
        time_column="startTime",
        value_column="Electricity consumption in Finland",
        output_column="consumption_mwh_h",
    ),
    DatasetSpec(
        series=PRODUCTION,
        file_pattern="electricity-production-74_*.csv",
        field_sep=";",
        time_column="startTime",
        value_column="Electricity production in Finland",
        output_column="production_mwh_h",
    ),
    DatasetSpec(
        series=PRICE,
        file_pattern="electricity-prices-hourly-*.csv",
        field_sep=",",
        time_column="hour",
        value_column="price",
        output_column="avg_price_eur_mwh",
    ),
)


def specs_from_table(config_df: DataFrame) -> list[DatasetSpec]:
    """Read a small configuration table whose columns are the fields of ``DatasetSpec``."""
    return [DatasetSpec(**row.asDict()) for row in config_df.collect()]


def specs_from_json(path: str) -> list[DatasetSpec]:
    """Read a local JSON file that holds a list of objects with the fields of ``DatasetSpec``."""
    return [
        DatasetSpec(**fields) for fields in json.loads(Path(path).read_text("utf-8"))
    ]
