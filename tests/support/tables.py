"""Small input tables for tests. All data is synthetic, including the deliberately malformed documents."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sirenway.sources import schemas
from sirenway.sources.schemas import InputSchema

NAN = float("nan")
INPUT_SCHEMAS = (
    schemas.INCIDENTS,
    schemas.TRAFFIC,
    schemas.WEATHER,
    schemas.ROADS,
    schemas.ROAD_FILES,
    schemas.STATIONS,
)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_line_string(*positions: tuple) -> dict:
    return {
        "type": "LineString",
        "coordinates": [[float(coord) for coord in position] for position in positions],
    }


def feature(
    segment_id: int | None,
    geometry: dict | None,
    county: str = "DAVIDSON",
    name: str = "Main",
) -> dict:
    properties = {"XDSegID": segment_id, "County": county, "FRC": 3, "RoadName": name}
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def make_feature_collection_json(*features: dict | None, **json_options) -> str:
    return json.dumps(
        {"type": "FeatureCollection", "features": features}, **json_options
    )


def make_arrow_table(schema: InputSchema, rows: list[tuple]) -> pa.Table:
    """Build a table from rows in schema order. Omitted trailing columns are null, but `received_at` has a default."""
    records = [
        {"received_at": utc_timestamp("2017-01-01")} | dict(zip(schema.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.struct))


def make_dataframe(
    spark: SparkSession, schema: InputSchema, rows: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema.struct)


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write every input table to `folder` as Parquet; unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for schema in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(schema.name, [])),
            folder / f"{schema.name}.parquet",
        )
    return str(folder)


def append_input_file(folder: Path, table: pa.Table) -> None:
    """Write a new Parquet file to `folder` to simulate incoming data."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate small, dense tables with frequent ties, boundary timestamps, duplicates, nulls and NaNs."""
    rng = random.Random(seed)
    segment_ids = [*range(1, 41), 2**33]
    start_times = [
        utc_timestamp(day) + timedelta(hours=22)
        for day in ("2016-12-21", "2017-01-11", "2017-01-14", "2017-01-15")
    ]

    def maybe_missing(value: object, *other_missing_values: object) -> object:
        return (
            rng.choice([None, *other_missing_values]) if rng.random() < 0.08 else value
        )

    def random_event_time() -> datetime | None:
        jitter_sec = rng.choice(
            [0, 0, 0, 0, -1, 1, 0.8, -0.000001, 0.000001, 120, 120.000001, 60]
        )
        return maybe_missing(
            rng.choice(start_times)
            + timedelta(seconds=300 * rng.randrange(48) + jitter_sec)
        )

    def random_received_at() -> datetime:
        return utc_timestamp("2017-01-15") + timedelta(days=rng.randint(-2, 2))

    def random_segment_id() -> int | None:
        return maybe_missing(
            rng.choice([1, 1, 2, 3, rng.choice(segment_ids), rng.choice(segment_ids)]),
            999,
        )

    def random_vertex() -> tuple:
        return (
            -86.6 + rng.randrange(6) / 500,
            36.0 + rng.randrange(6) / 500,
            *rng.choice([(), (), (120,)]),
        )

    def random_geometry() -> dict | None:
        edge_cases = [
            None,
            make_line_string(),
            make_line_string(random_vertex()),
            {
                "type": "MultiPoint",
                "coordinates": make_line_string(random_vertex())["coordinates"],
            },
        ]
        start = random_vertex()
        valid_lines = [
            make_line_string(start, random_vertex()),
            make_line_string(start, random_vertex(), random_vertex()),
            make_line_string(start, random_vertex(), start),
        ]
        return rng.choice(
            edge_cases
            if rng.random() < 0.15
            else [*valid_lines, valid_lines[0], make_line_string(start, start)]
        )

    def random_lat_lon() -> tuple:
        lon, lat = random_vertex()[:2]
        edge_cases = [
            (None, lon),
            (lat, NAN),
            (0.0, 0.0),
            (91.0, lon),
            (0.0, 179.9999),
            (0.0, -179.9999),
            (90.0, 12.0),
        ]
        jittered = (lat + rng.gauss(0, 0.0003), lon + rng.gauss(0, 0.0003))
        return rng.choice(
            edge_cases
            if rng.random() < 0.1
            else [jittered, jittered, jittered, (lat, lon)]
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    def random_measurement(*values: float) -> float | None:
        return maybe_missing(float(rng.choice(values)), NAN)

    counties = ["DAVIDSON"] * 6 + ["WILSON", "Davidson", "DAVIDSON ", None]
    road_names = ["Main", 'The "Old" Pike', "Back\\slash", "Peña Road", None]
    weather_labels = ["Clear Sky"] * 4 + [
        "Light rain",
        "Snow",
        "Mix snow/rain",
        "clear sky",
        "Clear Sky ",
        "",
        None,
    ]
    response_times = [60, 299.5, 300, 300.000001, 480, 481, 600, 900, 7200, 0, -30]
    station_ids = [
        "KBNA",
        "KBNA",
        "KJWN",
        "KJWN",
        "XQAL",
        "XQBR",
        "kbna",
        "KJWN ",
        None,
    ]

    def random_feature() -> dict | None:
        point = {"type": "Point", "coordinates": [1, 2]}
        multi_line = {"type": "MultiLineString", "coordinates": [[[1, 2]]]}
        geometry = rng.choice(
            [random_geometry(), random_geometry(), random_geometry(), point, multi_line]
        )
        full_feature = feature(
            maybe_missing(rng.randrange(1, 50)),
            geometry,
            rng.choice(counties),
            rng.choice(road_names),
        )
        return maybe_missing(
            full_feature, full_feature | {"properties": None}, {"type": "Feature"}
        )

    def random_geojson() -> str | None:
        features = [random_feature() for _ in range(rng.randrange(6))]
        text = make_feature_collection_json(
            *features, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        malformed = [
            None,
            "",
            text[:-9],
            text + " trailing",
            f"[{text}]",
            '{"error": 503}',
            text + "," + text,
        ]
        return rng.choice(malformed) if rng.random() < 0.3 else text

    def random_weather_row() -> tuple:
        measurements = (
            random_measurement(-2, 0, 9),
            random_measurement(0, 0, 0, 0, 0.25, 4),
            random_measurement(1, 3, 12),
            random_measurement(2, 16),
        )
        return (
            rng.choice(station_ids),
            random_event_time(),
            rng.choice(weather_labels),
            *measurements,
            random_received_at(),
        )

    def random_traffic_row() -> tuple:
        return (
            random_segment_id(),
            random_event_time(),
            random_measurement(0, -1, 10, 25, 50, 50, 50.5, 60),
            random_measurement(0, 0.25, 0.5, 0.75),
            random_received_at(),
        )

    def random_road_row(segment_id: int) -> tuple:
        if segment_id <= 3:
            return (
                segment_id,
                "DAVIDSON",
                segment_id,
                road_names[segment_id],
                make_line_string(random_vertex(), random_vertex(), random_vertex()),
            )
        return (
            segment_id,
            rng.choice(counties),
            maybe_missing(rng.randint(2, 5)),
            rng.choice(road_names),
            random_geometry(),
        )

    return {
        "incidents": [
            (
                incident_id,
                random_segment_id(),
                random_event_time(),
                random_measurement(*response_times),
                *random_lat_lon(),
                random_received_at(),
            )
            for incident_id in rng.sample(range(-50, 5000), 700)
        ],
        "traffic": add_duplicates([random_traffic_row() for _ in range(3000)]),
        "weather": add_duplicates([random_weather_row() for _ in range(90)]),
        "roads": [random_road_row(segment_id) for segment_id in segment_ids],
        "road_files": [
            (file_id, random_geojson(), random_received_at()) for file_id in range(40)
        ],
        "stations": [
            ("KBNA", "Field", 36.0, -86.7),
            ("KJWN", "Twin", 36.0, -86.7),
            ("XQAL", "Near", 36.01, -86.59),
            ("XQBR", "Unplaced", 0.0, 0.0),
        ],
    }
