"""Join typed readings, weather and renewable shares into one row per station and day.

Logically, each reading joins to every weather row for its station-day and every share line for that
row's city. Nulls are imputed with medians over the full join result, which is then deduplicated to
the first row per station-day. That join is quadratic in the duplicates per key, so it is never
materialized: each side is deduplicated first, and its row counts are used to weight the medians.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from plumeline.concurrency import run_concurrently
from plumeline.events import log_event
from plumeline.functions.parsing import city_or_unknown
from plumeline.functions.units import to_fahrenheit
from plumeline.operators.buckets import (
    Buckets,
    choose_bucket_count,
    allow_subset_key_bucket_joins,
)
from plumeline.operators.dedup import keep_first
from plumeline.operators.joins import Lookup, count_and_detect_hot_keys
from plumeline.operators.medians import collect_medians, fill_nulls, unpivot_measures
from plumeline.operators.numbering import with_row_ids
from plumeline.operators.stacking import union_by_name
from plumeline.plans.kpis import SPAN, date_span_id
from plumeline.schemas import (
    STATION_DAY,
    WEATHER_MEASURES,
    SchemaError,
    quoted,
    require_columns,
)
from plumeline.sources.cleaning import has_key
from plumeline.workspace import Workspace, checkpoint, checkpoint_with_metric

# Struct equality treats null fields as equal, so this key matches null stations and dates. A
# null-safe comparison would too, but would shuffle both sides a second time. A number derived from
# the key comes first because it sorts faster.
_JOIN_KEY = ["_key_order", "_key"]

# Bucketing column for large tables: a non-null hash of the station id.
_SHARD = "_shard"
_SHARDS = 2**16


def weather_order_columns(weather: DataFrame) -> list[str]:
    """Return the ordering columns for weather rows, whether stored or fetched from the service."""
    return (
        ["response_id", "position"]
        if "response_id" in weather.columns
        else ["weather_id"]
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the first reading per station-day, dropping rows missing a station or date."""
    return keep_first(readings.where(has_key()), STATION_DAY, ["reading_id"])


def deduplicate_weather(weather: DataFrame) -> DataFrame:
    """Keep the first weather row per station-day, dropping rows missing a station or date."""
    return keep_first(
        weather.where(has_key()), STATION_DAY, weather_order_columns(weather)
    )


def deduplicate_shares(shares: DataFrame) -> DataFrame:
    """Keep each city's first line in the share file, with its line count in `share_lines`."""
    valid_shares = shares.where(F.col("city").isNotNull())
    return keep_first(valid_shares, ["city"], ["line_no"], count_as="share_lines")


def join_station_days(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join each station-day's first reading to its first weather row.

    The join is null-safe on station and date, and a missing city becomes 'Unknown'. `reading_rows`
    and `weather_rows` are the station-day's row counts on each side before deduplication.
    """
    readings, weather = _prepare_join_inputs(readings, weather)
    deduped_weather = keep_first(
        _with_join_key(weather),
        _JOIN_KEY,
        weather_order_columns(weather),
        count_as="weather_rows",
    )
    return _join_to_readings(readings, deduped_weather)


def with_fahrenheit(df: DataFrame) -> DataFrame:
    """Derive `temp_f` from `temp_c`, unless the column already exists."""
    require_columns(df.columns, ["temp_c"], "the table to convert to Fahrenheit")
    if "temp_f" in df.columns:
        return df
    columns = [quoted(name) for name in df.columns]
    insert_at = df.columns.index("temp_c") + 1
    fahrenheit = to_fahrenheit(F.col("temp_c")).alias("temp_f")
    return df.select(*columns[:insert_at], fahrenheit, *columns[insert_at:])


def pairing_count() -> Column:
    """Return how many rows of the full join result a row of `JoinedDays.pairings` represents."""
    return F.col("reading_rows") * F.coalesce("share_lines", F.lit(1))


class JoinedDays:
    """The staged `rows` of `join_station_days`, plus the values of duplicate weather rows.

    Weather is shuffled once: a single aggregation picks each station-day's first row and collects
    its duplicates. Hot keys, detected by a key scan, have too many rows to collect, so they are
    deduplicated with map-side aggregation and their values are counted without a full shuffle.

    Large tables use a bucketed join by station instead of a shuffle. Their `rows` are bucketed by
    city and `SPAN` for the KPIs, and keep the `SPAN` column only if those buckets are balanced.
    """

    def __init__(self, readings: DataFrame, weather: DataFrame, workspace: Workspace):
        readings, self._weather = _prepare_join_inputs(readings, weather)
        self._order = weather_order_columns(weather)
        self._values = ["city", *_weather_measure_columns(weather)]
        self.weather_rows, self._is_hot = count_and_detect_hot_keys(
            weather, STATION_DAY, self._order
        )
        if choose_bucket_count(readings.sparkSession, self.weather_rows):
            self.reading_rows = readings.count()
            self._staged = self._join_in_buckets(readings, workspace)
        else:
            observation = Observation()
            joined = _join_to_readings(
                readings, self._first_with_repeats(self._weather)
            )
            observed = joined.observe(observation, F.sum("reading_rows").alias("rows"))
            self._staged = workspace.stage(observed, "station-days")
            self.reading_rows = observation.get["rows"] or 0
        self.rows = self._staged.drop("_repeats")

    def pairings(self, city_shares: Lookup) -> DataFrame:
        """Return the city, measures and join multiplicity of every weather row that has readings.

        `reading_rows` counts the matching readings and `share_lines` the city's share lines.
        Readings without weather appear with null measures.
        """
        value_columns = self._values
        non_hot_days = self._staged
        hot_dfs = []
        if self._is_hot is not None:
            non_hot_days = non_hot_days.where(
                ~self._is_hot | (F.col("weather_rows") == 0)
            )
            hot_dfs.append(checkpoint(self._hot_pairings()))
        exploded_values = F.inline(
            F.coalesce("_repeats", F.array(F.struct(*value_columns)))
        )
        paired = union_by_name(
            non_hot_days.select(*STATION_DAY, "reading_rows", exploded_values), *hot_dfs
        )
        with_city = paired.withColumn("city", city_or_unknown("city"))
        with_shares = city_shares.attach(
            with_city, spread_by=[*STATION_DAY, *value_columns]
        )
        return with_shares.select(*value_columns, "reading_rows", "share_lines")

    def _join_in_buckets(self, readings: DataFrame, workspace: Workspace) -> DataFrame:
        spark = readings.sparkSession
        row_count = max(self.reading_rows, self.weather_rows)
        num_buckets = choose_bucket_count(spark, row_count, for_join=True)

        def bucket_by_station(df: DataFrame) -> DataFrame:
            sharded = df.withColumn(
                _SHARD, F.pmod(F.hash("station_id"), F.lit(_SHARDS))
            )
            return Buckets(
                sharded, [_SHARD], STATION_DAY, row_count, num_buckets, workspace
            ).balanced()

        left, right = run_concurrently(
            spark,
            readings=lambda: bucket_by_station(readings),
            weather=lambda: bucket_by_station(self._weather),
        ).values()
        joined = _join_to_readings(left, self._first_with_repeats(right)).drop(_SHARD)
        with_span = joined.withColumn(SPAN, date_span_id())
        bucket_keys = ["city", SPAN]
        sort_columns = ["city", *STATION_DAY]
        with allow_subset_key_bucket_joins(spark):
            city_buckets = Buckets(
                with_span,
                bucket_keys,
                sort_columns,
                row_count,
                choose_bucket_count(spark, row_count),
                workspace,
            )
        return (
            city_buckets.rows
            if city_buckets.are_even()
            else city_buckets.unbucketed().drop(SPAN)
        )

    def _first_with_repeats(self, weather: DataFrame) -> DataFrame:
        join_keys = _join_key_columns(weather)
        is_hot = F.lit(False) if self._is_hot is None else self._is_hot
        sort_key = (
            F.struct(*self._order) if len(self._order) > 1 else F.col(self._order[0])
        )
        payload = F.struct(*map(quoted, self._weather.drop(*STATION_DAY).columns))
        grouped = _with_join_key(weather.withColumn("_hot", is_hot)).groupBy(*join_keys)
        aggregated = grouped.agg(
            F.count("*").alias("weather_rows"),
            F.collect_list(F.when(~F.col("_hot"), payload)).alias("_all"),
            F.min_by(payload, F.when(F.col("_hot"), sort_key)).alias("_first"),
        )
        sort_keys = F.arrays_zip(*[f"_all.{name}" for name in self._order])
        first_row = F.get(
            "_all",
            (F.array_position(sort_keys, F.array_min(sort_keys)) - 1).cast("int"),
        )
        first_row = (
            first_row if self._is_hot is None else F.coalesce("_first", first_row)
        )
        values = F.transform(
            "_all", lambda row: F.struct(*[row[n].alias(n) for n in self._values])
        )
        duplicates = F.when(F.size("_all") > 1, values).alias("_repeats")
        deduped = aggregated.select(
            *join_keys, "weather_rows", duplicates, F.inline(F.array(first_row))
        )
        payload_columns = self._weather.drop(*STATION_DAY).columns
        return deduped.select(
            *join_keys, *map(quoted, payload_columns), "weather_rows", "_repeats"
        )

    def _hot_pairings(self) -> DataFrame:
        # Safe to broadcast: there are at most `MAX_SALTED_KEYS` hot station-days.
        hot_days = _with_join_key(
            self._staged.where(self._is_hot).select(*STATION_DAY, "reading_rows")
        )
        paired = _with_join_key(self._weather.where(self._is_hot)).join(
            F.broadcast(hot_days), _JOIN_KEY
        )
        return paired.groupBy(*self._values).agg(
            F.sum("reading_rows").alias("reading_rows")
        )


@dataclass(frozen=True)
class Enrichment:
    """The enriched `rows`, and `rows_read`, the per-source counts collected during enrichment."""

    rows: DataFrame
    rows_read: dict[str, int]


def enrich(
    readings: DataFrame,
    weather: DataFrame,
    shares: DataFrame,
    include_fahrenheit: bool = True,
    workspace: Workspace | None = None,
    for_kpis: bool = False,
) -> DataFrame:
    """Join three typed tables into one row per station-day, imputing nulls with medians.

    `temp_c`, `humidity`, `precip_mm` and `renewable_share` are imputed if present; all other
    columns pass through. A table without its id column is assigned ids in its current row order.
    The joined rows are staged in `workspace`, since the medians must be computed before imputing.
    With `for_kpis`, the result may also include `SPAN`, which lets `Kpis` avoid a shuffle.
    """
    workspace = workspace or Workspace(readings.sparkSession)
    return enrich_and_count(
        readings, weather, shares, include_fahrenheit, workspace, for_kpis
    ).rows


def enrich_and_count(
    readings: DataFrame,
    weather: DataFrame,
    shares: DataFrame,
    include_fahrenheit: bool,
    workspace: Workspace,
    for_kpis: bool = False,
) -> Enrichment:
    """Like `enrich`, but also return the row count of each input table."""
    require_columns(shares.columns, ["city", "renewable_share"], "the share table")
    readings = with_row_ids(readings, "reading_id")
    weather = with_row_ids(weather, weather_order_columns(weather)[0])
    shares = with_row_ids(shares, "line_no")
    for input_df in _prepare_join_inputs(readings, weather):
        _require_no_column_collisions(input_df, shares, ["city"])

    def read_shares() -> tuple[DataFrame, int, Lookup]:
        share_lines, count = checkpoint_with_metric(shares)
        return share_lines, count, Lookup(deduplicate_shares(share_lines), ["city"])

    joined_days, (share_lines, line_count, city_shares) = run_concurrently(
        readings.sparkSession,
        days=lambda: JoinedDays(readings, weather, workspace),
        shares=read_shares,
    ).values()
    medians = _paired_medians(joined_days.pairings(city_shares), share_lines)
    log_event("medians_computed", **medians)
    enriched = fill_nulls(
        city_shares.attach(joined_days.rows, spread_by=["reading_id"]), medians
    )
    if include_fahrenheit and "temp_c" in enriched.columns:
        enriched = with_fahrenheit(enriched)
    helper_columns = {
        "reading_rows",
        "weather_rows",
        "share_lines",
        "line_no",
        *weather_order_columns(weather),
    }
    if not for_kpis:
        helper_columns.add(SPAN)
    leading_columns = [name for name in readings.columns if name in enriched.columns]
    output_columns = [
        quoted(n)
        for n in dict.fromkeys([*leading_columns, *enriched.columns])
        if n not in helper_columns
    ]
    row_counts = {
        "air_quality": joined_days.reading_rows,
        "weather": joined_days.weather_rows,
    }
    return Enrichment(
        enriched.select(*output_columns), {**row_counts, "renewable_shares": line_count}
    )


def with_station_meta(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `city`, `lat` and `lon` from the station registry, plus a `registered` flag."""
    registry = stations.select(
        "station_id", F.lit(True).alias("registered"), "city", "lat", "lon"
    )
    joined = Lookup(registry, ["station_id"]).attach(readings, spread_by=["reading_id"])
    return joined.withColumns(
        {"registered": F.col("registered").isNotNull(), "city": city_or_unknown("city")}
    )


def _prepare_join_inputs(
    readings: DataFrame, weather: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate both inputs' columns for the join and drop `loaded_at`."""
    required = [*weather_order_columns(weather), *STATION_DAY, "city"]
    require_columns(
        readings.columns, ["reading_id", *STATION_DAY], "the readings table"
    )
    require_columns(weather.columns, required, "the weather table")
    readings = readings.drop("loaded_at")
    weather = weather.drop("loaded_at")
    _require_no_column_collisions(readings, weather, STATION_DAY)
    return readings, weather


def _join_to_readings(readings: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Left join the first reading per station-day to `weather_days`, which has the join key."""
    join_keys = _join_key_columns(readings)
    deduped_readings = keep_first(
        _with_join_key(readings), join_keys, ["reading_id"], count_as="reading_rows"
    )
    derived_columns = {
        "station_id": F.col("_key.station_id"),
        "date": F.col("_key.date"),
        "city": city_or_unknown("city"),
        "weather_rows": F.coalesce("weather_rows", F.lit(0)),
    }
    weather_columns = weather_days.drop(*join_keys, "weather_rows").columns
    joined = deduped_readings.join(weather_days, join_keys, "left").withColumns(
        derived_columns
    )
    output_columns = [
        *readings.columns,
        *weather_columns,
        "reading_rows",
        "weather_rows",
    ]
    return joined.select(*map(quoted, output_columns))


def _paired_medians(pairings: DataFrame, shares: DataFrame) -> dict[str, float]:
    city_weights = pairings.groupBy("city").agg(
        F.sum("reading_rows").alias("city_rows")
    )
    long_df = unpivot_measures(
        shares.join(city_weights, "city"), ["renewable_share"], F.col("city_rows")
    )
    if measures := _weather_measure_columns(pairings):
        long_df = long_df.unionByName(
            unpivot_measures(pairings, measures, pairing_count())
        )
    return collect_medians(long_df)


def _weather_measure_columns(df: DataFrame) -> list[str]:
    return [name for name in WEATHER_MEASURES if name in df.columns]


def _join_key_columns(df: DataFrame) -> list[str]:
    return [*_JOIN_KEY, _SHARD] if _SHARD in df.columns else _JOIN_KEY


def _with_join_key(df: DataFrame) -> DataFrame:
    # A station's dates get adjacent sort keys, so the sorted rows compress well.
    sort_key = F.shiftright(F.xxhash64("station_id"), 1) + F.coalesce(
        F.unix_date("date"), F.lit(0)
    )
    key_columns = dict(zip(_JOIN_KEY, [sort_key, F.struct(*STATION_DAY)]))
    return df.withColumns(key_columns).drop(*STATION_DAY)


def _require_no_column_collisions(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> None:
    collisions = [
        name for name in left.columns if name in right.columns and name not in join_keys
    ]
    if collisions:
        raise SchemaError(
            f"both sides of the join on {list(join_keys)} have the columns {collisions}"
        )
