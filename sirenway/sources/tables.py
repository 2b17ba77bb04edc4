"""Read input tables from a folder that stores each as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sirenway.sources import schemas
from sirenway.sources.parquet import scan_parquet


@dataclass(frozen=True)
class Tables:
    """Schema-validated input readers. `required_cols` names the optional columns that the caller requires."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def incidents(self, *required_cols: str) -> DataFrame:
        return self._read(schemas.INCIDENTS.requiring(*required_cols))

    def traffic(self, *required_cols: str) -> DataFrame:
        return self._read(schemas.TRAFFIC.requiring(*required_cols))

    def weather(self, *required_cols: str) -> DataFrame:
        return self._read(schemas.WEATHER.requiring(*required_cols))

    def roads(self) -> DataFrame:
        return self._read(schemas.ROADS)

    def road_files(self) -> DataFrame:
        return self._read(schemas.ROAD_FILES)

    def stations(self) -> DataFrame:
        return self._read(schemas.STATIONS)

    def _read(self, schema: schemas.InputSchema) -> DataFrame:
        return scan_parquet(self.spark, self.path(schema.name), schema)
