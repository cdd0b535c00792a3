"""Warehouse table definitions: schemas, keys and constraints.

    dim_countries <-- fact_immigration --> dim_ports <-- dim_airports      (0 or 1 per port)
                       | arrdate, depdate            <-- dim_demographics  (1 per port and race)
                       v
                    dim_time

Dimensions are insert-only and contain only members referenced by arrivals. Arrivals have no
natural key: identical fact rows represent different travellers.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, StructType

from landfall import schemas
from landfall.functions.dates import date_to_sas_day, sas_date, year_month
from landfall.plans import lake
from landfall.schemas import BIGINT, DECIMAL_18_2, INT, TEMPERATURE, TEXT, schema_of
from landfall.sources.tables import ForeignKey, Partition, TableSpec

# Maximum lengths of the model's string columns, and the default for columns not listed.
MAX_LENGTHS = {
    "country_code": 3,
    "port_code": 3,
    "gender": 10,
    "port_state": 50,
    "race": 100,
    "travel_mode": 100,
    "visa_category": 100,
    "visa_type": 100,
}
DEFAULT_MAX_LENGTH = 256


def _build_table_spec(name: str, schema: StructType, **spec_kwargs) -> TableSpec:
    string_cols = [field.name for field in schema if field.dataType == TEXT]
    max_lengths = {
        column: MAX_LENGTHS.get(column, DEFAULT_MAX_LENGTH) for column in string_cols
    }
    return TableSpec(name, schema, max_lengths=max_lengths, **spec_kwargs)


DIM_COUNTRIES = _build_table_spec(
    "dim_countries",
    schema_of(
        country_id=BIGINT,
        country_code=TEXT,
        country=TEXT,
        average_temperature=TEMPERATURE,
    ),
    primary_key="country_id",
    unique=(("country_code",), ("country",)),
    required=("country_code", "country"),
)

DIM_PORTS = _build_table_spec(
    "dim_ports",
    schema_of(
        port_id=BIGINT,
        port_code=TEXT,
        port_city=TEXT,
        port_state=TEXT,
        average_temperature=TEMPERATURE,
    ),
    primary_key="port_id",
    unique=(("port_code",),),
)

DIM_AIRPORTS = _build_table_spec(
    "dim_airports",
    schema_of(
        airport_id=BIGINT,
        port_id=BIGINT,
        airport_type=TEXT,
        airport_name=TEXT,
        elevation_ft=INT,
        municipality=TEXT,
        gps_code=TEXT,
        iata_code=TEXT,
        local_code=TEXT,
        coordinates=TEXT,
    ),
    primary_key="airport_id",
    unique=(("port_id",),),
    foreign_keys=(ForeignKey("port_id", "dim_ports"),),
)

DIM_DEMOGRAPHICS = _build_table_spec(
    "dim_demographics",
    schema_of(
        demographics_id=BIGINT,
        port_id=BIGINT,
        median_age=DECIMAL_18_2,
        male_population=INT,
        female_population=INT,
        total_population=BIGINT,
        number_of_veterans=INT,
        foreign_born=INT,
        avg_household_size=DECIMAL_18_2,
        race=TEXT,
        demo_count=INT,
    ),
    primary_key="demographics_id",
    unique=(("port_id", "race"),),
    foreign_keys=(ForeignKey("port_id", "dim_ports"),),
)

DIM_TIME = _build_table_spec(
    "dim_time",
    schema_of(
        sas_timestamp=INT,
        year=INT,
        month=INT,
        day=INT,
        week=INT,
        day_of_week=INT,
        quarter=INT,
    ),
    primary_key="sas_timestamp",
    required=("year", "month", "day", "week", "day_of_week", "quarter"),
)

# Partitioned by day so that a single day can be read or overwritten. The parent month partitions
# keep directory listings short as history grows.
FACT_IMMIGRATION = _build_table_spec(
    "fact_immigration",
    schema_of(
        immigration_id=BIGINT,
        country_id=BIGINT,
        port_id=BIGINT,
        age=INT,
        travel_mode=TEXT,
        visa_category=TEXT,
        visa_type=TEXT,
        gender=TEXT,
        birth_year=INT,
        arrdate=INT,
        depdate=INT,
    ),
    partition_by=("arrival_month", "arrdate"),
    generated={"arrival_month": lambda: year_month(sas_date(col("arrdate")))},
    primary_key="immigration_id",
    required=("arrdate",),
    foreign_keys=(
        ForeignKey("country_id", "dim_countries"),
        ForeignKey("port_id", "dim_ports"),
        ForeignKey("arrdate", "dim_time"),
        ForeignKey("depdate", "dim_time"),
    ),
)

STAGING_IMMIGRATION = TableSpec("staging_immigration", schemas.CLEAN_ARRIVALS)

# The same table plus each row's position in the lake, which the daily load uses to derive fact ids.
STAGING_IMMIGRATION_WITH_POSITION = TableSpec(
    STAGING_IMMIGRATION.name,
    schema_of(STAGING_IMMIGRATION.schema, source_file=BIGINT, source_row=BIGINT),
)

# The staging table for each static input.
STATIC_STAGING = {
    "countries": TableSpec("staging_countries", schemas.COUNTRIES),
    "ports": TableSpec("staging_ports", schemas.PORTS),
    "airports": TableSpec("staging_airports", schemas.AIRPORTS),
    "demographics": TableSpec("staging_demographics", schemas.DEMOGRAPHICS),
    "city_temperatures": TableSpec(
        "staging_city_temperatures", lake.CITY_SNAPSHOT.schema
    ),
    "country_temperatures": TableSpec(
        "staging_country_temperatures", lake.COUNTRY_SNAPSHOT.schema
    ),
}

REJECTED_ARRIVALS = TableSpec(
    "rejected_arrivals",
    schema_of(schemas.CLEAN_ARRIVALS, reason=TEXT),
    lake.DAY_PARTITION_COLUMNS,
)

# The fact id range reserved for each source file: `size` ids starting at `id_offset`.
FACT_ID_RANGES = TableSpec(
    "fact_id_ranges", schema_of(source_file=BIGINT, id_offset=BIGINT, size=BIGINT)
)

# The state of each lake partition at load time. The row with the highest `load_no` is current.
CHECKSUM_TYPE = DecimalType(38, 0)
LOADED_PARTITIONS = TableSpec(
    "loaded_partitions",
    schema_of(
        lake.PARTITION_SCHEMA,
        load_no=BIGINT,
        arrivals=BIGINT,
        matched=BIGINT,
        files=BIGINT,
        digest=CHECKSUM_TYPE,
        loadable_digest=CHECKSUM_TYPE,
    ),
)

# Lake partitions that a job has marked for modification but not yet loaded.
PENDING_PARTITIONS = TableSpec("announced_partitions", lake.PARTITION_SCHEMA)


def get_fact_partitions(days: Iterable[date]) -> list[Partition]:
    """Return the fact table partitions for the given dates."""
    return [(day.year * 100 + day.month, date_to_sas_day(day)) for day in days]
