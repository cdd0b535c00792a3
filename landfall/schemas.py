"""Explicit schemas for the inputs and lake tables. Jobs use these instead of schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
DECIMAL_18_2 = DecimalType(18, 2)
TEMPERATURE = DecimalType(16, 3)


def schema_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by one nullable field per keyword."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RAW_ARRIVALS = schema_of(
    admnum=BIGINT,
    i94yr=DOUBLE,
    i94mon=DOUBLE,
    i94cit=DOUBLE,
    i94res=DOUBLE,
    i94port=TEXT,
    arrdate=DOUBLE,
    i94mode=DOUBLE,
    i94addr=TEXT,
    depdate=DOUBLE,
    i94bir=DOUBLE,
    i94visa=DOUBLE,
    record_count=DOUBLE,
    dtadfile=TEXT,
    visapost=TEXT,
    occup=TEXT,
    entdepa=TEXT,
    entdepd=TEXT,
    entdepu=TEXT,
    matflag=TEXT,
    biryear=DOUBLE,
    dtaddto=TEXT,
    gender=TEXT,
    insnum=TEXT,
    airline=TEXT,
    fltno=TEXT,
    visatype=TEXT,
)

# The raw arrivals schema as stored in SAS files, where every numeric column is a double.
SAS_ARRIVALS = schema_of(
    **{field.name: TEXT if field.dataType == TEXT else DOUBLE for field in RAW_ARRIVALS}
)

CLEAN_ARRIVALS = schema_of(
    year=INT,
    month=INT,
    arrival_day=INT,
    age=INT,
    country_code=TEXT,
    port_code=TEXT,
    mode=TEXT,
    visa_category=TEXT,
    visatype=TEXT,
    gender=TEXT,
    birth_year=INT,
    arrdate=DOUBLE,
    arrival_date=DATE,
    depdate=DOUBLE,
    departure_date=DATE,
)

COUNTRIES = schema_of(country_code=TEXT, country=TEXT)

PORTS = schema_of(port_code=TEXT, city=TEXT, state=TEXT)

ADDRESS_STATES = schema_of(state_code=TEXT, state_name=TEXT)

AIRPORTS = schema_of(
    ident=TEXT,
    type=TEXT,
    name=TEXT,
    elevation_ft=INT,
    continent=TEXT,
    iso_country=TEXT,
    iso_region=TEXT,
    municipality=TEXT,
    gps_code=TEXT,
    iata_code=TEXT,
    local_code=TEXT,
    coordinates=TEXT,
)

DEMOGRAPHICS = schema_of(
    city=TEXT,
    state=TEXT,
    median_age=DECIMAL_18_2,
    male_population=INT,
    female_population=INT,
    total_population=BIGINT,
    number_of_veterans=INT,
    foreign_born=INT,
    avg_household_size=DECIMAL_18_2,
    state_code=TEXT,
    race=TEXT,
    demo_count=INT,
)

READING = schema_of(
    dt=DATE, average_temperature=DOUBLE, average_temperature_uncertainty=DOUBLE
)

CITY_TEMPERATURES = schema_of(
    READING, city=TEXT, country=TEXT, latitude=TEXT, longitude=TEXT
)

# Composite key that identifies a weather station.
STATION_KEY = ("city", "country", "latitude", "longitude")

COUNTRY_TEMPERATURES = schema_of(READING, country=TEXT)

FILE_CONTENTS = schema_of(file_name=TEXT, content=BINARY)

FILE_LINES = schema_of(file_name=TEXT, line_no=BIGINT, line_text=TEXT)
