"""Predefined queries that apply the generic operators to an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.functions.custom import make_arrow_udf
from landfall.operators import merging
from landfall.operators.ranking import rank_newest_first
from landfall.operators.sampling import stratified_sample, with_random_draws
from landfall.plans.cleaning import drop_null_temperatures
from landfall.runtime.scratch import create_scratch_dir, temporary_folder
from landfall.schemas import AIRPORTS, BIGINT, DATE, INT, STATION_KEY, TEXT, schema_of
from landfall.sources.inputs import Inputs
from landfall.sources.tables import Table, TableSpec

AIRPORT_DIRECTORY = TableSpec("airport_directory", schema_of(AIRPORTS, batch=INT))
AIRPORT_IDS = TableSpec(
    "airport_ids",
    schema_of(ident=TEXT, airport_id=BIGINT, batch=INT),
    primary_key="airport_id",
)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the airport directory, then its update twice, keeping each airport's first version."""
    inputs = Inputs(spark, data_dir)
    table = Table(
        spark, create_scratch_dir(spark, "merge"), AIRPORT_DIRECTORY
    ).create_if_missing()
    for batch, source in enumerate(
        ["airports", "airport_updates", "airport_updates"], start=1
    ):
        batch_df = inputs.read(source).withColumn("batch", lit(batch))
        merging.insert_if_absent(table, batch_df, ["ident"])
    return table.read()


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the airport directory's idents, then to new ones in its update."""
    inputs = Inputs(spark, data_dir)
    table = Table(
        spark, create_scratch_dir(spark, "ids"), AIRPORT_IDS
    ).create_if_missing()
    for batch, source in enumerate(["airports", "airport_updates"], start=1):
        idents = inputs.read(source).select("ident").dropna().distinct()
        new_rows = idents.join(table.read(), "ident", "left_anti").withColumn(
            "batch", lit(batch)
        )
        with temporary_folder(spark, "numbering") as scratch_dir:
            merging.append_with_ids(table, new_rows, ["ident"], scratch_dir)
    return table.read()


def window_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the non-null temperature readings within each station, newest first."""
    readings = drop_null_temperatures(Inputs(spark, data_dir).read("city_temperatures"))
    return rank_newest_first(
        readings.select(*STATION_KEY, "dt", "average_temperature"), STATION_KEY, "dt"
    )


def scalar_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's admitted-until date with a scalar Python UDF."""

    def parse_admitted_until(text: str | None) -> date | None:
        if text is None or len(text) != 8 or not (text.isascii() and text.isdigit()):
            return None
        try:
            return date(int(text[4:]), int(text[:2]), int(text[2:4]))
        except ValueError:
            return None

    parsed = make_arrow_udf(parse_admitted_until, DATE)("dtaddto").alias(
        "admitted_until"
    )
    return (
        Inputs(spark, data_dir).read("raw_arrivals").select("admnum", "dtaddto", parsed)
    )


def sample_arrivals_by_port(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a weighted random sample of raw arrivals, stratified so that every port appears."""
    raw_df = Inputs(spark, data_dir).read("raw_arrivals")
    columns = ["i94port", "admnum", "i94mon", "arrdate", "i94cit", "visatype"]
    df = with_random_draws(raw_df.select(*columns), seed, "draw")
    return stratified_sample(df, ["i94port"], "draw", one_in)
