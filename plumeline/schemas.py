"""Input table schemas and the column groups shared by all jobs."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STATION_DAY = ["station_id", "date"]
CITY_DAY = ["city", "date"]

READING_MEASURES = ["aqi", "co2_ppm"]
POLLUTANTS = ["pm25", "pm10", "o3"]
READING_COLUMNS = [*STATION_DAY, *READING_MEASURES, *POLLUTANTS]
WEATHER_MEASURES = ["temp_c", "humidity", "precip_mm"]

UNKNOWN_CITY = "Unknown"

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a table is missing a required column or has an ambiguous one."""


class UnreadableSourceError(ValueError):
    """Raised when a source exists but its content does not match the expected format."""


def struct_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark resolves extra columns such as `pm2.5` literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise a `SchemaError` listing any required columns that are missing from `columns`."""
    columns = list(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise SchemaError(
            f"{source_name} lacks the required columns {missing}; it has {columns}"
        )


@dataclass(frozen=True)
class Table:
    """An input table definition.

    `optional` columns may be absent. `loose` columns may be stored as strings or already typed,
    because their sources do not enforce a type.
    """

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()
    loose: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        """The primary key column, which also defines row order."""
        return self.schema.names[0]

    @property
    def required(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.optional]


def _readings_table(name: str, id_column: str) -> Table:
    schema = struct_of(
        **{id_column: LONG},
        station_id=TEXT,
        date=TEXT,
        aqi=TEXT,
        co2_ppm=TEXT,
        pm25=DOUBLE,
        pm10=DOUBLE,
        o3=DOUBLE,
        loaded_at=TIMESTAMP,
    )
    return Table(
        name, schema, (*POLLUTANTS, "loaded_at"), loose=("date", *READING_MEASURES)
    )


AIR_QUALITY = _readings_table("air_quality", "reading_id")

AIR_QUALITY_UPDATES = _readings_table("air_quality_updates", "update_id")

WEATHER = Table(
    "weather",
    struct_of(
        weather_id=LONG,
        station_id=TEXT,
        date=DATE,
        city=TEXT,
        lat=DOUBLE,
        lon=DOUBLE,
        temp_c=DOUBLE,
        temp_f=DOUBLE,
        humidity=DOUBLE,
        precip_mm=DOUBLE,
        loaded_at=TIMESTAMP,
    ),
    optional=("lat", "lon", "temp_f", "humidity", "precip_mm", "loaded_at"),
    loose=("date",),
)

API_RESPONSES = Table(
    "api_responses",
    struct_of(
        response_id=LONG,
        request_id=LONG,
        attempt=INT,
        date_from=DATE,
        date_to=DATE,
        fetched_at=TIMESTAMP,
        status=INT,
        body=TEXT,
    ),
)

STATIONS = Table(
    "stations", struct_of(station_id=TEXT, name=TEXT, city=TEXT, lat=DOUBLE, lon=DOUBLE)
)

RENEWABLE_SHARES = Table(
    "renewable_shares",
    struct_of(line_no=LONG, city=TEXT, renewable_share=TEXT),
    loose=("renewable_share",),
)

RUN_REQUESTS = Table(
    "run_requests",
    struct_of(
        run_id=LONG, run_date=DATE, start_date=TEXT, end_date=TEXT, station_list=TEXT
    ),
)

DATABASE_FILES = Table(
    "database_files", struct_of(file_id=LONG, file_name=TEXT, content=BinaryType())
)
