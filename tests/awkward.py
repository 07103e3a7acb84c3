"""Small synthetic test tables covering ties, boundary values and malformed input.

Values are sampled from short lists with a fixed seed, so that ties and exact boundary values are common.
"""

import json
import random
from itertools import count

from airshed import schemas
from tests.support import at, make_landing_record

NAN = float("nan")

# Name, latitude and longitude. Covers neighbours across the antimeridian and the pole, duplicate and null coordinates.
CITIES = [
    ("Åsby", 50.0, 10.0),
    ("Åsby", 50.0, 10.0),
    ("åsby ", 50.3, 10.2),
    ('Port "Nord", Old\\Town', 50.7, 10.2),
    (" Dateline East", -0.5, 179.9),
    ("Dateline West", -0.4, -179.9),
    ("#Pole", 89.9, 0.0),
    ("\U0001f30d Pole", 89.9, 180.0),
    ("Ａ Nowhere", None, None),
]
NAMES = [name for name, _, _ in CITIES]
COUNTRIES = [("XA", "Aldrovia"), ("XB", "Brenmarch"), ("XC", "Elsewhere"), (None, None)]
ZONES = [
    "Europe/Berlin",
    "Asia/Kathmandu",
    "America/St_Johns",
    "europe/berlin",
    "+02:00",
    "",
    None,
]

INVALID_MINUTE_TIMESTAMPS = [
    None,
    "",
    "2026-02-30T10:00",
    "2026-06-01T24:00",
    "2026-06-01 10:00",
    "2026-06-01t10:00",
    "2026-6-01T10:00",
    "2026-06-01T10:00:00",
    " 2026-06-01T10:00",
    "2026-06-01T10:00\n",
]
INVALID_SECOND_TIMESTAMPS = [
    None,
    "n/a",
    "2026-06-01T10:00:60Z",
    "2026-06-01T10:00:00",
    "2026-06-01T10:00:00+00:00",
]
INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "[{}]",
    '"text"',
    "<html>",
    '{"current": {',
    "{} {}",
    "{}]",
    "{'a': 1}",
    "{}x",
]
MEASURE_VALUES = [
    0.0,
    1.005,
    2.675,
    5.0,
    15.0,
    15.0,
    15.05,
    0.1 + 0.2,
    22.25,
    40.0,
    -2.5,
    123456.789,
    None,
]
AQI_VALUES = [-1, 20, 21, 40, 60, 61, 61, 80, 100, 101, None]
TEMPERATURES = [-0.005, 0.0, 9.995, 10.0, 10.0, 20.0, 30.0]


def _format_minute_timestamp(timestamp) -> str:
    return f"{timestamp:%Y-%m-%dT%H:%M}"


def _format_second_timestamp(timestamp) -> str:
    return f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"


class EdgeCaseTables:
    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, alternatives: list, probability: float = 0.1):
        return (
            self.pick(alternatives) if self.random.random() < probability else default
        )

    def all(self) -> dict[str, list[dict]]:
        return {
            "city_config": self.city_config(),
            "city_directory": self.city_directory(),
            "poll_responses": self.responses(self.current_body, polls=12),
            "archive_responses": self.responses(self.hourly_body, polls=4),
            "landing_lines": self.landing_lines(),
            "landing_records": self.landing_records(),
            "processed_readings": self.processed_readings(),
            "hourly_history": self.hourly_history(),
        }

    def city_facts(self, city_index: int) -> dict:
        city, latitude, longitude = CITIES[city_index]
        country, country_name = COUNTRIES[city_index % len(COUNTRIES)]
        population = (5000, 5000, 3 * 10**9, 0, None)[city_index % 5]
        values = (
            city,
            country,
            country_name,
            latitude,
            longitude,
            population,
            ZONES[city_index % len(ZONES)],
        )
        return dict(zip(schemas.CITY_FACTS.names, values))

    def city_config(self) -> list[dict]:
        entries = [
            self.city_facts(city_index) for city_index in (0, 1, 2, 3, 4, 5, 6, 8, 0)
        ]
        entries += [
            self.city_facts(1) | {"country": "XZ", "latitude": 1.0},
            {"city": "DATELINE WEST"},
            {},
            {},
        ]
        return [
            entry | {"entry_no": 70_000 * i - 90_000} for i, entry in enumerate(entries)
        ]

    def city_directory(self) -> list[dict]:
        lines = [self.city_facts(city_index) for city_index in (0, 0, 1, 3, 4, 5, 7, 8)]
        lines += [
            self.city_facts(1) | {"country_name": "Other Name"},
            self.city_facts(4)
            | {"country": "XZ", "country_name": "", "timezone": "", "population": None},
            {"city": "Far South", "latitude": -90.0, "longitude": 12.0},
            {"city": "Two\nLines", "latitude": 50.0, "longitude": 10.0},
            {"latitude": -0.45, "longitude": -179.99},
            {},
        ]
        return [
            line | {"line_no": 100 - 3 * i} for i, line in enumerate(reversed(lines))
        ]

    def observation(self):
        """Return an observation time near one of two midnights, and its ingestion time, which is usually later."""
        observed_at = at(
            "2026-05-31T22:00",
            days=self.pick([0, 0, 1]),
            minutes=15 * self.random.randrange(20),
        )
        delay_s = self.pick([0, 1, 900, 901, 3600, 3601, -600, 9 * 3600])
        return observed_at, at(observed_at.isoformat(), seconds=delay_s)

    def live_values(self, invalid_values: list) -> dict:
        values = {
            name: self.pick(MEASURE_VALUES)
            for name in ("wind_speed_10m", "pm10", "pm2_5", "ozone")
        }
        values |= {
            name: self.pick(AQI_VALUES)
            for name in ("relative_humidity_2m", "weather_code", "european_aqi")
        }
        values["temperature_2m"] = self.pick(TEMPERATURES)
        for name in ("temperature_2m", "pm2_5") if invalid_values else ():
            values[name] = self.mostly(values[name], invalid_values)
        return values

    def record(self, invalid_values: list) -> dict:
        city_attrs = self.city_facts(self.pick([0, 0, 0, *range(len(CITIES))]))
        observed_at, ingested_at = self.observation()
        record = make_landing_record(
            self.mostly(city_attrs["city"], [None, ""]),
            self.mostly(
                _format_minute_timestamp(observed_at), INVALID_MINUTE_TIMESTAMPS
            ),
            self.mostly(
                _format_second_timestamp(ingested_at), INVALID_SECOND_TIMESTAMPS
            ),
            country=self.mostly(city_attrs["country"], ["xa", None]),
            latitude=city_attrs["latitude"],
            **self.live_values(invalid_values),
        )
        record["air_quality"]["time"] = self.mostly(
            _format_minute_timestamp(observed_at.replace(minute=0)),
            INVALID_MINUTE_TIMESTAMPS,
            0.5,
        )
        record["air_quality"]["european_aqi"] = self.mostly(
            self.pick(AQI_VALUES), [2**31, -(2**31) - 1], 0.03
        )
        return record | self.mostly({}, [{"weather": None}, {"air_quality": None}])

    def landing_records(self) -> list[dict]:
        records = [self.record([None, NAN]) for _ in range(900)]
        return [*records, *records[:50], {}]

    def landing_lines(self) -> list[dict]:
        records = [
            self.record([None, "n/a", "12.5", "NaN", True, [1.0], {"a": 1}])
            for _ in range(200)
        ]
        texts = [
            json.dumps(record, ensure_ascii=self.pick([True, False]))
            for record in records
        ]
        valid_json = json.dumps(
            make_landing_record("Only Here", "2026-06-01T00:00", None)
        )
        texts += [
            f"[{valid_json}]",
            f"{valid_json} x",
            valid_json * 2,
            valid_json[:-1],
            valid_json.replace("city", "City"),
            "\t ",
        ]
        texts += [
            f"\t{valid_json.replace('Only', 'Padded')} ",
            '{"city": "A", "weather": 5}',
            *INVALID_JSON_OBJECTS,
        ]
        return [
            {"line_id": i, "file_name": "polls.json", "line_text": text}
            for i, text in enumerate(texts)
        ]

    def processed_readings(self) -> list[dict]:
        rows = []
        for _ in range(600):
            observed_at, ingested_at = self.observation()
            city_attrs = self.city_facts(self.pick([0, 0, 0, *range(len(CITIES))]))
            reading_attrs = {
                "country": self.mostly(city_attrs["country"], ["XZ", None]),
                "observed_at": self.mostly(
                    observed_at,
                    [at("2026-03-08T10:30:07"), at("1969-12-31T23:59:59")],
                    0.02,
                ),
                "ingested_at": self.mostly(ingested_at, [None]),
                "aqi_category": self.mostly(
                    "Fair", ["good", "Very Poor", "", None], 0.3
                ),
            }
            rows.append(city_attrs | self.live_values([]) | reading_attrs)
        return rows + rows[:40]

    def current_body(self, field_names) -> dict:
        values = self.live_values([None, "n/a", "12.5", True]) | {
            "time": _format_minute_timestamp(self.observation()[0])
        }
        values["european_aqi"] = self.mostly(
            values["european_aqi"], [20.5, 2**31, "61"]
        )
        current = {
            name: values[name]
            for name in (*field_names, "time")
            if self.random.random() > 0.05
        }
        return self.mostly(
            {"current": current},
            [{}, {"current": None}, {"current": [1]}, {"current": {}}],
        )

    def hourly_body(self, _field_names) -> dict:
        start = self.pick(["2026-05-31T20:00", "2026-05-31T23:00", "2025-12-01T00:00"])
        hours = 10
        times = [
            self.mostly(
                _format_minute_timestamp(at(start, hours=step)),
                [start, *INVALID_MINUTE_TIMESTAMPS[:5]],
                0.25,
            )
            for step in range(hours)
        ]
        hourly = {"time": self.mostly(times, [None, [], "soon"], 0.05)}
        for name in schemas.HOURLY_MEASURES.names:
            edge_cases = [
                "12.5",
                "-1e1",
                "NaN",
                "Infinity",
                "n/a",
                "",
                "1d",
                "0x1p3",
                True,
                [1],
                20.5,
                21.5,
            ]
            values = [
                self.mostly(self.pick(MEASURE_VALUES), edge_cases, 0.3)
                for _ in range(self.mostly(hours, [0, 3, 14]))
            ]
            hourly[name] = self.mostly(values, [None, 7, {"a": [1]}])
        return self.mostly({"hourly": hourly}, [{}, {"hourly": []}])

    def responses(self, make_body, polls: int) -> list[dict]:
        rows, ids = [], count(1)
        for poll in range(polls):
            ingested_at = (
                _format_second_timestamp(at("2026-05-31T23:40", minutes=5 * poll))
                if poll
                else "unreadable"
            )
            for city in [*NAMES, None]:
                for endpoint in ("weather", "air_quality", "pollen"):
                    for _ in range(
                        self.mostly(int(endpoint != "pollen"), [0, 2, 2], 0.2)
                    ):
                        body = json.dumps(make_body(schemas.LIVE_MEASURES.names))
                        metadata = (
                            next(ids),
                            city,
                            endpoint,
                            self.mostly(200, [None, 399, 400, 503]),
                        )
                        row = (
                            *metadata,
                            self.mostly(
                                body, [None, f"{body}}}", *INVALID_JSON_OBJECTS]
                            ),
                            ingested_at,
                        )
                        rows.append(dict(zip(schemas.RESPONSE.names, row)))
        self.random.shuffle(rows)
        return rows

    def hourly_history(self) -> list[dict]:
        # The time ranges cover the start and end of winter, a DST transition, a 30-day bucket boundary and
        # the start of the live readings.
        starts = [
            "2025-10-25T00:00",
            "2025-11-29T12:00",
            "2025-12-06T00:00",
            "2026-02-27T00:00",
            "2026-05-30T00:00",
        ]
        rows = []
        for city_index in range(len(CITIES)):
            values = dict.fromkeys(schemas.HOURLY_MEASURES.names) | {
                "temperature_2m": 10.0
            }
            for observed_at in (
                at(start, hours=step) for start in starts for step in range(96)
            ):
                for field in schemas.HOURLY_MEASURES:
                    choices = (
                        AQI_VALUES
                        if field.dataType == schemas.LONG
                        else [*MEASURE_VALUES[:-2], 30.0, 35.0, None]
                    )
                    choices = (
                        TEMPERATURES if field.name == "temperature_2m" else choices
                    )
                    values[field.name] = self.mostly(values[field.name], choices, 0.3)
                row = (
                    self.city_facts(city_index) | values | {"observed_at": observed_at}
                )
                row |= self.mostly(
                    {}, [{name: None} for name in schemas.CITY_FACTS.names[1:]], 0.05
                )
                if city_index == 6:
                    row |= {"european_aqi": None, "precipitation": 0.0}
                if self.random.random() > 0.06:
                    rows.append(row)
        return rows
