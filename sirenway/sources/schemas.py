"""Input schema definitions and validation."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    raise_error,
    rint,
    timestamp_seconds,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sirenway.functions.numeric import nan_to_null


class SchemaError(ValueError):
    """An input is missing a required column, or a column's type is incompatible with the declared type."""


@dataclass(frozen=True)
class InputSchema:
    """The expected columns of an input. Jobs that need an `optional` column make it mandatory with `requiring`.

    `aliases` holds (column name, accepted alternative name) pairs.
    """

    name: str
    columns: dict[str, DataType]
    optional: frozenset[str] = frozenset()
    aliases: tuple[tuple[str, str], ...] = ()

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    def requiring(self, *columns: str) -> "InputSchema":
        return replace(self, optional=self.optional - set(columns))

    def not_requiring(self, *columns: str) -> "InputSchema":
        return replace(self, optional=self.optional | set(columns))

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate, rename and cast the declared columns, and pass all other columns through.

        Names match case-insensitively, and a type is accepted if it casts losslessly. Timestamps without a time
        zone are treated as UTC. IDs may be integer-valued doubles, which is how pandas stores IDs with nulls.
        """
        for name, alias in self.aliases:
            if name not in map(str.lower, df.columns):
                df = df.withColumnRenamed(alias, name)
        actual_types = {field.name.lower(): field.dataType for field in df.schema}
        errors = []
        for name, declared_type in self.columns.items():
            if name not in actual_types and name not in self.optional:
                errors.append(
                    f"required column '{name}' ({declared_type.simpleString()}) is missing"
                )
            elif name in actual_types and not _is_convertible(
                actual_types[name], declared_type
            ):
                errors.append(
                    f"column '{name}' is {actual_types[name].simpleString()}, expected {declared_type.simpleString()}"
                )
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")

        for field in df.schema:
            name = field.name.lower()
            declared_type = self.columns.get(name)
            if declared_type is None or (field.name, field.dataType) == (
                name,
                declared_type,
            ):
                continue
            df = df.withColumn(
                name,
                _cast_to_declared_type(col(field.name), field.dataType, declared_type),
            )
        return df


_CONVERTIBLE_TYPES = {
    IntegerType(): (ByteType, ShortType),
    LongType(): (ByteType, ShortType, IntegerType, DoubleType),
    DoubleType(): (NumericType,),
    TimestampType(): (TimestampNTZType,),
}


def _is_convertible(actual_type: DataType, declared_type: DataType) -> bool:
    is_same_type = actual_type.simpleString() == declared_type.simpleString()
    return is_same_type or isinstance(
        actual_type, _CONVERTIBLE_TYPES.get(declared_type, ())
    )


def _cast_to_declared_type(
    column: Column, actual_type: DataType, declared_type: DataType
) -> Column:
    if isinstance(actual_type, TimestampNTZType):
        since_epoch = column - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return timestamp_seconds(since_epoch.cast("decimal(20, 6)"))
    if isinstance(actual_type, DoubleType) and isinstance(declared_type, LongType):
        value = nan_to_null(column)
        error = raise_error(
            concat(lit("An id is not a whole number: "), value.cast("string"))
        )
        return when(value != rint(value), error).otherwise(value.cast(declared_type))
    return column.cast(declared_type)


POSITIONS = ArrayType(ArrayType(DoubleType()))
GEOMETRY = StructType().add("type", StringType()).add("coordinates", POSITIONS)
WEATHER_MEASURES = ("temp_c", "precip_mm", "wind_mps", "vis_km")

INCIDENTS = InputSchema(
    "incidents",
    {
        "incident_id": LongType(),
        "xdsegid": LongType(),
        "time_utc": TimestampType(),
        "response_time_sec": DoubleType(),
        "latitude": DoubleType(),
        "longitude": DoubleType(),
        "received_at": TimestampType(),
    },
    optional=frozenset({"latitude", "longitude", "received_at"}),
)
TRAFFIC = InputSchema(
    "traffic",
    {
        "xd_id": LongType(),
        "measurement_tstamp": TimestampType(),
        "speed": DoubleType(),
        "congestion": DoubleType(),
        "received_at": TimestampType(),
    },
    optional=frozenset({"received_at"}),
    aliases=(("xd_id", "xdsegid"),),
)
WEATHER = InputSchema(
    "weather",
    {
        "station_id": StringType(),
        "timestamp_utc": TimestampType(),
        "description": StringType(),
        **dict.fromkeys(WEATHER_MEASURES, DoubleType()),
        "received_at": TimestampType(),
    },
    optional=frozenset({*WEATHER_MEASURES, "received_at"}),
)
ROADS = InputSchema(
    "roads",
    {
        "xdsegid": LongType(),
        "county": StringType(),
        "frc": IntegerType(),
        "road_name": StringType(),
        "geometry": GEOMETRY,
    },
)
ROAD_FILES = InputSchema(
    "road_files",
    {"file_id": LongType(), "body": StringType(), "received_at": TimestampType()},
)
STATIONS = InputSchema(
    "stations",
    {
        "station_id": StringType(),
        "station_name": StringType(),
        "latitude": DoubleType(),
        "longitude": DoubleType(),
    },
    optional=frozenset({"station_name"}),
)
