"""Strict readers for text feeds.

Spark's built-in readers are permissive: they repair stray quotes, trim numbers and ignore content
after a JSON object. Malformed feeds must instead be rejected with the offending line. Each line is
therefore read as a row (`file_name`, `line_no`, `line_text`) and validated independently with
built-in expressions, so files of any size are processed in parallel. Multiline records are first
merged into a single row.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    format_string,
    from_json,
    get,
    get_json_object,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StructType,
)

from landfall.operators.joins import join_lookup
from landfall.runtime.scratch import materialize
from landfall.schemas import FILE_LINES, TEXT, schema_of

_LINES_IN_A_RUN = 65_536
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}


def read_lines(
    spark: SparkSession,
    path: str,
    pattern: str = "*",
    scratch_dir: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read numbered lines from the files under `path` whose names match the glob `pattern`.

    Large files are read in blocks by several tasks. Each line number is the line's position in its
    block plus the line counts of the file's preceding blocks, which avoids sorting the lines.
    """
    raw_df = spark.read.text(
        path, lineSep=line_end, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    indexed_df = raw_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    lines_df = materialize(indexed_df, scratch_dir)
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        count("*").alias("size"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = blocks_df.select(
        "file_name", "block", (last_line_no - col("last_place")).alias("shift")
    )
    joined_df = join_lookup(
        lines_df, materialize(offsets_df, scratch_dir), ["file_name", "block"]
    )
    return joined_df.withColumn("line_no", col("place") + col("shift")).select(
        *FILE_LINES.names
    )


def read_quoted_records(
    spark: SparkSession, path: str, pattern: str = "*", scratch_dir: str | None = None
) -> DataFrame:
    """Read like `read_lines`, but merge multiline records, preserving line breaks inside quotes.

    Each record takes the number of its first line. A line starts inside quotes if an odd number of
    quotes precede it in its file. Quotes are counted within chunks of lines and then across chunks,
    so large files are still processed in parallel. For an unterminated quote, the opening line is
    returned so that validation rejects it.
    """
    line = col("line_text")
    lines_df = read_lines(spark, path, pattern, scratch_dir, line_end="\n").withColumns(
        {
            "run": floor(col("line_no") / _LINES_IN_A_RUN),
            "turn": (octet_length(line) - octet_length(replace(line, lit('"')))) % 2,
        }
    )
    file_window = Window.partitionBy("file_name")
    chunk_window = Window.partitionBy("file_name", "run")
    chunks_df = lines_df.groupBy("file_name", "run").agg(F.sum("turn").alias("turns"))
    chunks_df = chunks_df.withColumns(
        {
            "earlier": F.sum("turns").over(file_window.orderBy("run")) - col("turns"),
            "all_turns": F.sum("turns").over(file_window),
        }
    )
    prior_quote_toggles = (
        col("earlier")
        + F.sum("turn").over(chunk_window.orderBy("line_no"))
        - col("turn")
    )
    lines_df = join_lookup(
        lines_df, materialize(chunks_df, scratch_dir), ["file_name", "run"]
    )
    lines_df = lines_df.withColumn("before", prior_quote_toggles)

    starts_in_quotes = col("before") % 2 == 1
    is_single_line = ~starts_in_quotes & (col("turn") == 0)
    is_unterminated = starts_in_quotes & (col("before") == col("all_turns"))
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    multiline_records = lines_df.filter(~is_single_line & ~is_unterminated).groupBy(
        "file_name", floor(col("before") / 2)
    )
    multiline_records = multiline_records.agg(
        F.min("line_no").alias("line_no"),
        array_join(sorted_lines, "\n").alias("line_text"),
    )
    records_df = (
        lines_df.filter(is_single_line)
        .select(*FILE_LINES.names)
        .union(multiline_records.select(*FILE_LINES.names))
    )
    return records_df.withColumn("line_text", regexp_replace(line, r"\r\z", ""))


def _prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into each filter that uses it."""
    return explode(array(expr))


def _select_bad_lines(lines_df: DataFrame, reason: Column) -> DataFrame:
    return lines_df.select(*FILE_LINES.names, reason.alias("reason")).dropna(
        subset=["reason"]
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def _get_literal_patterns(kind: DataType) -> tuple[str, str]:
    """Return two regexes for a type: its literal syntax, and a subset that is safe to cast."""
    match kind:
        case IntegerType():
            return "[+-]?[0-9]+", "[+-]?[0-9]{1,9}"
        case LongType():
            return "[+-]?[0-9]+", "[+-]?[0-9]{1,18}"
        case DecimalType(precision=precision, scale=scale) if precision - scale > 1:
            number_pattern = r"[+-]?[0-9]%s(?:\.[0-9]+)?"
            return (
                number_pattern % "+",
                number_pattern % f"{{1,{precision - scale - 1}}}",
            )
        case DoubleType():
            number_pattern = (
                r"NaN|[+-]?(?:Infinity|[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
            )
            return number_pattern, number_pattern
        case DateType():
            return (
                "[0-9]{4}-[0-9]{2}-[0-9]{2}",
                "[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9])",
            )
    raise ValueError(f"a delimited feed cannot hold {kind.simpleString()} values")


@dataclass(frozen=True)
class Delimited:
    """RFC 4180 line format, with fields mapped to the schema by position.

    An unquoted empty field is null and a quoted one is the empty string. Values are not trimmed.
    """

    delimiter: str = ","
    header: bool = True

    def __post_init__(self) -> None:
        if not re.fullmatch(r'[^\w".+-]', self.delimiter):
            raise ValueError(
                "the delimiter must be one character that no number or quote uses"
            )

    def is_record(self) -> Column:
        """Return a predicate that matches data lines, excluding any header."""
        return col("line_no") != 1 if self.header else lit(True)

    def bad_lines(self, lines_df: DataFrame, schema: StructType) -> DataFrame:
        """Return the invalid lines, each with a rejection `reason`.

        A single fast-path regex accepts most valid lines. Only the rest are checked field by field.
        """
        line = col("line_text")
        candidates_df = lines_df.filter(
            self.is_record() & ~line.rlike(self._plainly_good(schema))
        )
        # Splitting stops at the first misquoted field, so the rejoined fields differ from the line.
        reason = when(array_join("fields", self.delimiter) != line, "wrongly quoted")
        field_count_error = format_string(
            f"%d fields instead of {len(schema)}", size("fields")
        )
        reason = reason.when(size("fields") != len(schema), field_count_error)
        for index, field in enumerate(schema):
            if field.dataType != TEXT:
                value = _unquote(get("fields", index))
                pattern = _get_literal_patterns(field.dataType)[0]
                is_valid = (
                    value.rlike(rf"\A(?:{pattern})\z")
                    & value.try_cast(field.dataType).isNotNull()
                )
                type_error = f"{field.name} is no {field.dataType.simpleString()}"
                reason = reason.when(value.isNotNull() & ~is_valid, type_error)
        return _select_bad_lines(
            candidates_df.withColumn("fields", _prevent_inlining(self._fields(line))),
            reason,
        )

    def records(self, lines_df: DataFrame, schema: StructType) -> DataFrame:
        """Parse lines into typed records. The input must have passed `bad_lines` validation."""
        fields = self._fields(col("line_text")).alias("fields")
        typed_columns = [
            _unquote(get("fields", index)).cast(field.dataType).alias(field.name)
            for index, field in enumerate(schema)
        ]
        return lines_df.filter(self.is_record()).select(fields).select(*typed_columns)

    @property
    def _mark(self) -> str:
        return rf"\x{{{ord(self.delimiter):x}}}"

    @property
    def _any_field(self) -> str:
        return f'"(?:[^"]++|"")*+"|[^"{self._mark}]*+'

    def _fields(self, line: Column) -> Column:
        field_pattern = rf"\G{self._mark}({self._any_field})(?={self._mark}|\z)"
        return regexp_extract_all(concat(lit(self.delimiter), line), lit(field_pattern))

    def _plainly_good(self, schema: StructType) -> str:
        def build_field_pattern(kind: DataType) -> str:
            if kind == TEXT:
                return f"(?:{self._any_field})"
            safe_pattern = _get_literal_patterns(kind)[1]
            return f'(?:{safe_pattern}|"(?:{safe_pattern})"|)'

        return rf"\A{self._mark.join(build_field_pattern(field.dataType) for field in schema)}\z"


@dataclass(frozen=True)
class JsonLines:
    """JSON Lines format: one object per line, with keys mapped to the schema by exact name."""

    def is_record(self) -> Column:
        """Return a predicate that matches every line, since there is no header."""
        return lit(True)

    def bad_lines(self, lines_df: DataFrame, schema: StructType) -> DataFrame:
        """Return the invalid lines, each with a rejection `reason`."""
        line = col("line_text")
        # In the array [line, sentinel], the sentinel is second only if the line is a single value.
        sentinel = xxhash64(line).cast("string")
        second_element = get_json_object(
            concat(lit("["), line, lit(","), sentinel, lit("]")), "$[1]"
        )
        is_single_object = line.rlike(r"\A\s*\{") & second_element.eqNullSafe(sentinel)
        non_string_types = {
            field.name: field.dataType for field in schema if field.dataType != TEXT
        }
        corrupt_record = from_json(
            line, schema_of(**non_string_types, _misfit=TEXT), _STRICT_JSON_OPTIONS
        )["_misfit"]
        reason = when(~is_single_object, "not one complete JSON object")
        reason = reason.when(
            corrupt_record.isNotNull(),
            "a value is malformed or does not fit its column",
        )
        return _select_bad_lines(lines_df, reason)

    def records(self, lines_df: DataFrame, schema: StructType) -> DataFrame:
        """Parse lines into typed records. The input must have passed `bad_lines` validation."""
        # Quote bare numbers in string columns, or the parser would normalize 1.50 to '1.5'.
        string_keys = "|".join(
            re.escape(field.name) for field in schema if field.dataType == TEXT
        )
        bare_number_pattern = rf'([{{,]\s*"(?:{string_keys})"\s*:\s*)({_JSON_NUMBER})'
        line = regexp_replace("line_text", bare_number_pattern, '$1"$2"')
        return lines_df.select(
            inline(array(from_json(line, schema, _STRICT_JSON_OPTIONS)))
        )


LineFormat = Delimited | JsonLines
