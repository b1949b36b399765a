"""Small input tables covering common data quality issues and edge cases.

All values, including the invalid values and malformed JSON, are synthetic.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta

CITIES = [
    "North",
    "north ",
    "",
    "Unknown",
    'Quay, "Old"\nTown',
    " Ærø",
    "#1",
    "NULL",
    "😀",
    "ｚ",
]
STATION_IDS = [
    "A",
    "a",
    " A",
    "",
    " ",
    "B,C",
    "Ö",
    *[f"S{number}" for number in range(9)],
]
DAYS = [date(2024, 2, 12) + timedelta(days=offset) for offset in range(52)]

_INVALID_NUMBERS = [None, "", " ", "NaN", "Infinity"]
_MALFORMED_NUMBERS = ["12d", "1,200", "1e999", "7\n", "\t7", "0x1F", "."]
_EDGE_CASE_NUMBERS = [" 50 ", "+100", "1.5e2", "-0", "-999", "9999", ".5", "150."]
_INVALID_DATES = [
    None,
    "",
    "n/a",
    "2024-02-30",
    "2024-3-5",
    " 2024-03-05",
    "0000-01-01",
    "2024-03",
]
_EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, -999.0, 0.0, 0.25, 1.75]
_DATE_SUFFIXES = ["", "", "T23:30:00-06:00", " 00:00:00", "junk"]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "air_quality": _readings(rng, "reading_id", 1400),
        "air_quality_updates": _with_duplicates(rng, _readings(rng, "update_id", 30)),
        "weather": _weather(rng),
        "api_responses": _with_duplicates(rng, _generate_responses(rng)),
        "stations": _stations(rng),
        "renewable_shares": _shares(rng),
        "run_requests": _generate_requests(rng),
    }


def _maybe_replace(
    rng: random.Random, value: object, replacements: list, rate: float = 0.12
) -> object:
    return rng.choice(replacements) if rng.random() < rate else value


def _ids(rng: random.Random, count: int) -> list[int]:
    """Generate unique, unordered IDs of both signs, too large to distinguish as doubles."""
    return [
        rng.choice([-1, 1]) * (2**62 + offset)
        for offset in rng.sample(range(5 * count), count)
    ]


def _random_arrival_time(rng: random.Random, day: date) -> datetime:
    delay = timedelta(
        days=_maybe_replace(rng, 1, [-2, 0, 9, 25]), minutes=rng.randrange(24 * 60)
    )
    return datetime.combine(day, time()) + delay


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 4)


def _readings(rng: random.Random, id_column: str, count: int) -> list[dict]:
    rows = []
    for row_id in _ids(rng, count):
        station = _maybe_replace(
            rng, rng.choice(STATION_IDS), [None, "S0", "S0"], rate=0.2
        )
        day = rng.choice(DAYS)
        co2 = 415 if station == "S0" else rng.randrange(3800, 4600) / 10
        numeric_edge_cases = _INVALID_NUMBERS + _MALFORMED_NUMBERS + _EDGE_CASE_NUMBERS
        rows.append(
            {
                id_column: row_id,
                "station_id": station,
                "date": _maybe_replace(
                    rng, f"{day}{rng.choice(_DATE_SUFFIXES)}", _INVALID_DATES, 0.06
                ),
                "aqi": _maybe_replace(
                    rng, str(rng.randrange(0, 210, 10)), numeric_edge_cases
                ),
                "co2_ppm": _maybe_replace(rng, str(co2), numeric_edge_cases),
                "pm25": _maybe_replace(rng, rng.uniform(1, 90), _EDGE_CASE_DOUBLES),
                "pm10": _maybe_replace(rng, rng.uniform(1, 90), _EDGE_CASE_DOUBLES),
                "o3": _maybe_replace(rng, rng.uniform(1, 90), _EDGE_CASE_DOUBLES),
                "loaded_at": _random_arrival_time(rng, day),
            }
        )
    return rows


def _weather(rng: random.Random) -> list[dict]:
    city_by_station = dict(zip(STATION_IDS, CITIES + ["North"] * len(STATION_IDS)))
    reported_days = DAYS[:20] + DAYS[22:]
    rows = []
    for row_id in _ids(rng, 1300):
        station = rng.choice([*STATION_IDS[:-1], "W", None])
        day = rng.choice(reported_days)
        celsius = rng.randrange(-2000, 3500) / 100
        rows.append(
            {
                "weather_id": row_id,
                "station_id": station,
                "date": _maybe_replace(rng, day, [None], rate=0.03),
                "city": _maybe_replace(
                    rng, city_by_station.get(station), [None, *CITIES]
                ),
                "lat": _maybe_replace(rng, 45.0, [90.0, 91.0, *_EDGE_CASE_DOUBLES]),
                "lon": _maybe_replace(rng, 9.0, [-180.0, 181.0, *_EDGE_CASE_DOUBLES]),
                "temp_c": _maybe_replace(rng, celsius, _EDGE_CASE_DOUBLES),
                "temp_f": _maybe_replace(
                    rng, round(celsius * 9 / 5 + 32, 1), _EDGE_CASE_DOUBLES
                ),
                "humidity": _maybe_replace(
                    rng, float(rng.randrange(20, 104)), _EDGE_CASE_DOUBLES
                ),
                "precip_mm": _maybe_replace(rng, rng.uniform(0, 9), _EDGE_CASE_DOUBLES),
                "loaded_at": _random_arrival_time(rng, day),
            }
        )
    # This timestamp falls in a DST gap in the test session's time zone.
    rows[0]["loaded_at"] = datetime(2024, 3, 10, 2, 30)
    return rows


def _generate_record(rng: random.Random) -> object:
    invalid_values = [None, "", 0, 7, True, [1], {"value": 1}]
    numeric_edge_cases = [*invalid_values, " 12.5 ", "1e2", "12d", "NaN", 1e-7]
    timestamp = _maybe_replace(
        rng,
        f"{rng.choice(DAYS)}T23:30:00-06:00",
        [*invalid_values, "2024-02-30", "soon"],
    )
    fields = {
        "location": _maybe_replace(
            rng, rng.choice(STATION_IDS), invalid_values, rate=0.3
        ),
        "station_id": _maybe_replace(rng, rng.choice(STATION_IDS), invalid_values),
        "city": _maybe_replace(rng, rng.choice(CITIES), invalid_values, rate=0.3),
        "place": _maybe_replace(rng, rng.choice(CITIES), invalid_values),
        "coordinates": _maybe_replace(
            rng,
            {"latitude": _maybe_replace(rng, 4.5, numeric_edge_cases)},
            invalid_values,
        ),
        "date": _maybe_replace(
            rng, {"utc": timestamp}, ["2024-03-05", *invalid_values]
        ),
        "temperature": _maybe_replace(
            rng, rng.randrange(-2000, 3500) / 100, numeric_edge_cases
        ),
        "Temperature": 99,
        "humidity": _maybe_replace(rng, rng.randrange(100), numeric_edge_cases),
        "precipitation": _maybe_replace(rng, rng.random(), numeric_edge_cases),
    }
    record = {name: value for name, value in fields.items() if rng.random() < 0.9}
    return _maybe_replace(rng, record, [None, 3, [record], json.dumps(record), {}])


def _generate_responses(rng: random.Random) -> list[dict]:
    invalid_bodies = [
        None,
        "",
        "<html>",
        "null",
        "[]",
        "[1, 2]",
        '{"results": 3}',
        '[{"a": 1',
        "[{}] []",
    ]
    rows = []
    for row_id in _ids(rng, 80):
        records = [_generate_record(rng) for _ in range(rng.randrange(1, 30))]
        payload = rng.choice([records, {"results": records}])
        body = json.dumps(payload, indent=rng.choice([None, 1]))
        start_date = rng.choice(DAYS)
        rows.append(
            {
                "response_id": row_id,
                "request_id": rng.randrange(60),
                "attempt": rng.randrange(1, 4),
                "date_from": start_date,
                "date_to": start_date + timedelta(days=9),
                "fetched_at": _random_arrival_time(rng, start_date),
                "status": _maybe_replace(rng, 200, [None, 204, 500], rate=0.2),
                "body": _maybe_replace(rng, body, invalid_bodies, rate=0.3),
            }
        )
    return rows


def _stations(rng: random.Random) -> list[dict]:
    rows = []
    for station in [*STATION_IDS[1:], *[f"silent{number}" for number in range(25)]]:
        # Place stations a few dozen metres apart, across the antimeridian or around the pole.
        near_antimeridian = rng.uniform(0, 0.001), rng.choice([-1, 1]) * rng.uniform(
            179.998, 180
        )
        near_pole = rng.uniform(89.9995, 90), rng.uniform(-180, 180)
        edge_cases = [
            near_pole,
            near_pole,
            (0.05, 180.0),
            (None, 1.0),
            (math.nan, 1.0),
            (999.0, 999.0),
        ]
        lat, lon = _maybe_replace(rng, near_antimeridian, edge_cases, rate=0.4)
        name = rng.choice([None, "Depot\n7"])
        city = rng.choice([None, *CITIES])
        rows.append(
            {"station_id": station, "name": name, "city": city, "lat": lat, "lon": lon}
        )
    return rows


def _shares(rng: random.Random) -> list[dict]:
    edge_cases = [
        None,
        "",
        "47%",
        "0,47",
        "NaN",
        "-0.1",
        "47",
        " 0.5 ",
        "1",
        "0",
        "2.5e-1",
    ]
    return [
        {
            "line_no": line_no,
            "city": rng.choice([None, " ", "NORTH", "ærø", "city", *CITIES[:-1]]),
            "renewable_share": _maybe_replace(
                rng, str(rng.randrange(100) / 100), edge_cases, rate=0.4
            ),
        }
        for line_no in _ids(rng, 30)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    edge_case_bounds = [
        None,
        "",
        " ",
        "today",
        "2024-02-30",
        "2024-03-01T00:00",
        "2023-12-25",
        "2024-04-20",
    ]
    station_ids = [
        "A",
        " a\t",
        "\u00a0S1\u3000",
        "S2\n",
        "S2",
        "",
        "\u2003",
        "no such",
        "Ö",
        "S0",
    ]
    return [
        {
            "run_id": run_id,
            "run_date": rng.choice(DAYS),
            "start_date": _maybe_replace(
                rng, str(rng.choice(DAYS[:35])), edge_case_bounds, rate=0.3
            ),
            "end_date": _maybe_replace(
                rng, str(rng.choice(DAYS[15:])), edge_case_bounds, rate=0.3
            ),
            "station_list": _maybe_replace(
                rng, ",".join(rng.choices(station_ids, k=4)), [None, "", " , "]
            ),
        }
        for run_id in _ids(rng, 40)
    ]
