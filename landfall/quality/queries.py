"""Predefined queries that run data quality checks and lookup reports on an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from landfall.defaults import RUN_DATE, FULL_YEAR
from landfall.functions.codes import code_text
from landfall.operators.merging import compare_versions
from landfall.operators.shaping import union_all
from landfall.periods import Period
from landfall.plans.cleaning import clean, latest_city_readings
from landfall.plans.model import STATIC_STAGING
from landfall.plans.sandbox import open_direct_load, create_scratch_warehouse
from landfall.plans.star import DerivedStarSchema
from landfall.quality import arrivals, checks, lookups, repairs
from landfall.quality.checks import ScalarCheck
from landfall.quality.constraints import audit_constraints
from landfall.runtime.scratch import materialize
from landfall.sources.inputs import Inputs

CANDIDATE_KEYS = (
    ("countries", ["country_code"]),
    ("countries", ["country"]),
    ("ports", ["port_code"]),
    ("airports", ["ident"]),
    ("demographics", ["city", "state_code", "race"]),
    ("raw_arrivals", ["admnum"]),
    ("city_temperatures", ["city", "country", "dt"]),
    ("country_temperatures", ["country", "dt"]),
)

# Foreign keys as (input table, column, lookup table, lookup column).
CODED_COLUMNS = (
    ("raw_arrivals", "i94cit", "countries", "country_code"),
    ("raw_arrivals", "i94res", "countries", "country_code"),
    ("raw_arrivals", "i94port", "ports", "port_code"),
    ("raw_arrivals", "i94addr", "address_states", "state_code"),
    ("ports", "state", "address_states", "state_code"),
    ("demographics", "state_code", "address_states", "state_code"),
)

SCALAR_CHECKS = (
    ScalarCheck(
        "arrivals_present", "SELECT count(*) FROM {arrivals}", lambda count: count != 0
    ),
    ScalarCheck(
        "run_date_present",
        "SELECT count(*) FROM {arrivals} WHERE arrival_date = :run_date",
        lambda count: count != 0,
    ),
    ScalarCheck(
        "ports_known",
        """
        SELECT coalesce(sum(arrivals), 0)
        FROM (SELECT port_code, count(*) AS arrivals FROM {arrivals} GROUP BY port_code)
        ANTI JOIN {ports} USING (port_code)
        """,
        lambda count: count == 0,
    ),
    ScalarCheck("no_result", "SELECT 1 FROM {arrivals} WHERE false", lambda _: True),
)


def _read_clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(Inputs(spark, data_dir).read("raw_arrivals"))


def check_scalar(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run four SQL checks. The last one demonstrates that a query returning no rows fails."""
    tables = {
        "arrivals": _read_clean_arrivals(spark, data_dir),
        "ports": Inputs(spark, data_dir).read("ports"),
    }
    results = checks.run_scalar_checks(
        spark, SCALAR_CHECKS, {"run_date": run_date}, tables
    )
    return results.drop("remark")


def check_not_empty(
    spark: SparkSession, data_dir: str, period: Period = FULL_YEAR
) -> DataFrame:
    """Count the rows in the lake partition for each run date."""
    return arrivals.check_not_empty(_read_clean_arrivals(spark, data_dir), period)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate values for each candidate key in the inputs."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        checks.check_unique(f"{table}({','.join(key)})", inputs.read(table), key)
        for table, key in CANDIDATE_KEYS
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input codes that are missing from their lookup tables."""
    inputs = Inputs(spark, data_dir)
    table_names = {
        name for table, _, parent, _ in CODED_COLUMNS for name in (table, parent)
    }
    tables = {name: inputs.read(name) for name in table_names}
    casts = {name: code_text(col(name)) for name in ("i94cit", "i94res")}
    keys = [column for table, column, *_ in CODED_COLUMNS if table == "raw_arrivals"]
    by_code = (
        tables["raw_arrivals"]
        .withColumns(casts)
        .groupingSets([[c] for c in keys], *keys)
    )
    tables_with_counts = {
        name: df.withColumn("count", lit(1)) for name, df in tables.items()
    }
    tables_with_counts["raw_arrivals"] = materialize(by_code.count())
    return union_all(
        checks.check_foreign_key(
            f"{table}.{column}",
            tables_with_counts[table],
            tables[parent],
            {column: key},
            "count",
        )
        for table, column, parent, key in CODED_COLUMNS
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the cleaned arrivals."""
    return checks.check_not_null(
        _read_clean_arrivals(spark, data_dir), arrivals.REQUIRED_COLUMNS
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned values that exceed a relational staging table's length or range limits."""
    return checks.check_bounds(
        _read_clean_arrivals(spark, data_dir), arrivals.STAGING_BOUNDS
    )


def check_partition_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check lake partitions for rows with a mismatched or null arrival date."""
    return arrivals.check_partition_dates(_read_clean_arrivals(spark, data_dir))


def check_daily_volume(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    min_share: float = 0.5,
) -> DataFrame:
    """Compare each day's arrival count with the same weekday in the previous four weeks."""
    return arrivals.check_daily_volume(
        _read_clean_arrivals(spark, data_dir), period, min_share
    )


def check_record_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records with mutually inconsistent fields."""
    return arrivals.check_record_consistency(
        Inputs(spark, data_dir).read("raw_arrivals")
    )


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full model, then audit the stored tables against their declared constraints."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, *STATIC_STAGING)
    with open_direct_load(inputs, warehouse) as load:
        load.dimensions.load_all()
        load.store_facts()
    return audit_constraints(warehouse.model)


def lookup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, unchanged and changed records in the airport lookup update."""
    inputs = Inputs(spark, data_dir)
    return compare_versions(
        inputs.read("airports"), inputs.read("airport_updates"), ["ident"]
    )


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country and port codes that appear in arrivals but not in the lookups."""
    inputs = Inputs(spark, data_dir)
    lookup_tables = inputs.read("countries"), inputs.read("ports")
    return lookups.find_unknown_codes(
        _read_clean_arrivals(spark, data_dir), *lookup_tables
    )


def country_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country codes that share a name, with arrival counts. Only one code per name loads."""
    countries = Inputs(spark, data_dir).read("countries")
    return lookups.find_country_name_conflicts(
        _read_clean_arrivals(spark, data_dir), countries
    )


def recoverable_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected arrivals that each combination of repairs would recover."""
    inputs = Inputs(spark, data_dir)
    countries = inputs.read("countries")
    loaded_countries = DerivedStarSchema(inputs).countries
    cleaned = _read_clean_arrivals(spark, data_dir)
    return repairs.count_recoverable_rejects(
        cleaned, countries, loaded_countries, inputs.read("ports")
    )


def ambiguous_port_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ports whose city name matches conflicting latest temperature readings."""
    inputs = Inputs(spark, data_dir)
    latest_readings = latest_city_readings(inputs.read("city_temperatures"))
    return lookups.find_ambiguous_port_temperatures(
        inputs.read("ports"), latest_readings
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's coverage by temperature, airport and demographic data."""
    return lookups.enrichment_coverage(
        DerivedStarSchema(Inputs(spark, data_dir), reused=True)
    )


def suggest_city_matches(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the best fuzzy match for each port city missing from the temperature data."""
    inputs = Inputs(spark, data_dir)
    readings = inputs.read("city_temperatures")
    return lookups.suggest_city_matches(inputs.read("ports"), readings, max_distance)


def resolve_merged_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each port to its final successor after all mergers, with combined arrival counts."""
    ports = Inputs(spark, data_dir).read("ports")
    return lookups.resolve_merged_ports(ports, _read_clean_arrivals(spark, data_dir))


def link_airport_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records from the airport lookup and its update that describe the same airport."""
    inputs = Inputs(spark, data_dir)
    airports = inputs.read("airports").unionByName(inputs.read("airport_updates"))
    return lookups.link_airport_records(airports)
