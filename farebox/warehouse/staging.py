"""Staging layer: standardise column names and types, and drop rows without a vendor or dispatching base.

Amounts are cast to decimals and codes to integers.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from farebox.functions.casts import code_sql, money_sql
from farebox.schemas import (
    BIGINT,
    GREEN,
    INT,
    MONEY,
    STRING,
    TIMESTAMP_NTZ,
    YELLOW,
    Service,
)

CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

# Column names and types for staged taxi trips, in output order.
TRIP_COLUMNS = {
    "vendor_id": BIGINT,
    "rate_code_id": BIGINT,
    "pickup_location_id": BIGINT,
    "dropoff_location_id": BIGINT,
    "pickup_datetime": TIMESTAMP_NTZ,
    "dropoff_datetime": TIMESTAMP_NTZ,
    "store_and_fwd_flag": STRING,
    "passenger_count": INT,
    "trip_distance": MONEY,
    "trip_type": INT,
    **dict.fromkeys(CHARGE_COLUMNS, MONEY),
    "payment_type": BIGINT,
}

# Maps staged ID columns to their raw names, which are the same for all services.
RAW_ID_NAMES = {
    "vendor_id": "vendorid",
    "rate_code_id": "ratecodeid",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
}

# Yellow cabs are always street-hailed (trip type 1) and charge no e-hail fee; their files omit both columns.
YELLOW_CONSTANTS = {"trip_type": "1", "ehail_fee": money_sql("0")}


@dataclass(frozen=True)
class StagingSpec:
    """Staging rules for a raw table: drop rows where ``required`` is null and cast ``columns`` to the given types.

    ``renamed`` maps staged column names to raw names where they differ. Amounts and string-typed ``codes``
    become null if they cannot be parsed. All other casts are strict and fail the job on invalid input.
    """

    required: str
    columns: Mapping[str, DataType]
    renamed: Mapping[str, str]
    codes: Collection[str] = ()

    def source(self, name: str) -> str:
        """Return the raw column name for a staged column."""
        return self.renamed.get(name, name)

    def expressions(self) -> list[str]:
        """Return the SQL select expressions for the staged columns."""
        return [f"{self._cast(name)} AS {name}" for name in self.columns]

    def admit(self, raw_df: DataFrame) -> DataFrame:
        """Filter out raw rows where the required column is null."""
        return raw_df.filter(f"{self.required} IS NOT NULL")

    def apply(self, raw_df: DataFrame) -> DataFrame:
        """Filter, rename and cast raw rows to the staged schema."""
        return self.admit(raw_df).selectExpr(*self.expressions())

    def query(self, raw_table: str) -> str:
        """Return the SQL equivalent of ``apply``, for use as a view definition."""
        return f"SELECT {', '.join(self.expressions())} FROM {raw_table} WHERE {self.required} IS NOT NULL"

    def with_amounts(self, names: Collection[str]) -> StagingSpec:
        """Return a copy of this spec with additional amount columns."""
        return replace(self, columns={**self.columns, **dict.fromkeys(names, MONEY)})

    def only(self, names: Collection[str]) -> StagingSpec:
        """Return a copy of this spec restricted to the given columns."""
        return replace(
            self,
            columns={
                name: data_type
                for name, data_type in self.columns.items()
                if name in names
            },
        )

    def _cast(self, name: str) -> str:
        source_col = self.source(name)
        data_type = self.columns[name]
        if name in self.codes:
            return code_sql(source_col)
        return (
            money_sql(source_col)
            if data_type == MONEY
            else f"cast({source_col} AS {data_type.simpleString()})"
        )


def _build_taxi_staging_spec(
    service: Service, lacks: Collection[str] = ()
) -> StagingSpec:
    columns = {
        name: data_type for name, data_type in TRIP_COLUMNS.items() if name not in lacks
    }
    raw_timestamp_names = {
        "pickup_datetime": service.pickup,
        "dropoff_datetime": service.dropoff,
    }
    return StagingSpec("vendorid", columns, RAW_ID_NAMES | raw_timestamp_names)


STAGING_SPECS = {
    GREEN: _build_taxi_staging_spec(GREEN),
    YELLOW: _build_taxi_staging_spec(YELLOW, lacks=YELLOW_CONSTANTS),
}

FHV_STAGING_SPEC = StagingSpec(
    required="dispatching_base_num",
    columns={
        "dispatching_base_num": STRING,
        "pickup_location_id": BIGINT,
        "dropoff_location_id": BIGINT,
        "sr_flag": BIGINT,
        "affiliated_base_number": STRING,
        "pickup_datetime": TIMESTAMP_NTZ,
        "dropoff_datetime": TIMESTAMP_NTZ,
    },
    renamed=RAW_ID_NAMES,
    codes=("pickup_location_id", "dropoff_location_id", "sr_flag"),
)


def find_unparseable_codes(raw_df: DataFrame, spec: StagingSpec) -> DataFrame:
    """Return the values in each raw code column that staging converts to null, with their ``failing_rows`` count."""
    codes = spec.admit(raw_df).unpivot(
        [], [*map(spec.source, spec.codes)], "column_name", "raw_value"
    )
    unparseable_codes = codes.filter(
        f"raw_value IS NOT NULL AND {code_sql('raw_value')} IS NULL"
    )
    return unparseable_codes.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("failing_rows")
    )
