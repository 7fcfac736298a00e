"""Read, validate and write the raw activity log: JSON Lines files with camelCase keys."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

from churnlab.sources.schemas import (
    EVENTS,
    REQUIRED_EVENT_COLUMNS,
    extended,
    build_schema,
)
from churnlab.sources.tables import create_file_stream_reader, read_table

# Validation statuses in order of precedence. Each line gets the first one that applies.
BLANK = "blank"
MALFORMED = "malformed"
MISTYPED = "mistyped"
INCOMPLETE = "incomplete"
ACCEPTED = "accepted"
VALIDATION_STATUSES = (BLANK, MALFORMED, MISTYPED, INCOMPLETE, ACCEPTED)

# Column that provides a surrogate key for logs without event ids.
LINE_NUMBER = "line_number"

_MARKER = "_churnlab_envelope"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "parse_error",
}

# Patterns for the rest of a JSON string after its opening quote, and for a JSON number.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"?'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Matches a decimal, exponent, negative zero, object or array under any key except ``length``.
# Spark reformats the numbers in such values when it coerces them to a string field.
_COERCIBLE_VALUE_PATTERN = r':(?<=["\s]:)(?<!"length":)\s*+(?:[\[{]|-0|-?\d++[.eE])'

# Matches the start of such a value after Spark has coerced it to a string.
_COERCED_VALUE_PATTERN = r'^(?:[\[{0-]|\d++[.eE]|"?-?Infinity)'


def to_json_key(column: str) -> str:
    """Convert a column name to its raw log key, e.g. ``user_agent`` to ``userAgent``."""
    head, *rest = column.split("_")
    return head + "".join(word.capitalize() for word in rest)


def read_lines(spark: SparkSession, path: str, number_lines: bool = False) -> DataFrame:
    """Read the files at ``path`` into one row of ``file_name`` and ``line`` per line.

    Set ``number_lines`` for logs without an ``eventId``. Each line then gets a unique number,
    increasing within its file, which :func:`parse_lines` uses as the ``event_id``. The numbers are
    stable across task retries and offset by a hash of the path, so batches in different folders
    do not collide. Redelivered events get new numbers and cannot be deduplicated.
    """
    lines = _select_lines_with_file_name(spark.read.text(path, lineSep="\n"))
    if number_lines:
        offset = F.shiftrightunsigned(F.xxhash64(F.lit(path)), 2)
        lines = lines.withColumn(LINE_NUMBER, offset + F.monotonically_increasing_id())
    return _repartition_for_parsing(lines)


def read_line_table(
    spark: SparkSession, data_dir: str, number_lines: bool = False
) -> DataFrame:
    """Read the ``log_lines`` table in ``data_dir``, with the same columns as :func:`read_lines`."""
    line_number_cols = [F.col("line_id").alias(LINE_NUMBER)] if number_lines else []
    lines = read_table(spark, data_dir, "log_lines").select(
        "file_name", "line", *line_number_cols
    )
    return _repartition_for_parsing(lines)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the files that arrive at ``path``, with the same columns as :func:`read_lines`."""
    return _select_lines_with_file_name(
        create_file_stream_reader(spark).text(path, lineSep="\n")
    )


def read_events(
    spark: SparkSession, path: str, number_lines: bool = False
) -> DataFrame:
    """Parse the files at ``path`` and return the events that pass validation."""
    return get_accepted_events(parse_lines(read_lines(spark, path, number_lines)))


def get_accepted_events(parsed_df: DataFrame) -> DataFrame:
    """Filter :func:`parse_lines` output to accepted rows and drop the raw line and its metadata."""
    accepted_df = parsed_df.filter(F.col("verdict") == ACCEPTED)
    return accepted_df.drop("file_name", "line", "verdict")


def write_events(events: DataFrame, path: str) -> None:
    """Write events in the raw log format. The path must not exist yet."""
    raw_df = events.select(
        *[F.col(name).alias(to_json_key(name)) for name in EVENTS.names]
    )
    raw_df.write.json(path, ignoreNullFields=False)


def require_accepted(parsed_df: DataFrame) -> None:
    """Raise ``ValueError`` if there are non-blank lines and all of them were rejected."""
    if not parsed_df.filter(F.col("verdict") == ACCEPTED).isEmpty():
        return
    rejected = dict(
        parsed_df.filter(F.col("verdict") != BLANK).groupBy("verdict").count().collect()
    )
    if rejected:
        raise ValueError(
            f"Every line was rejected: {rejected}. A log without eventId needs its lines numbered."
        )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into event columns and add its validation status as ``verdict``.

    Event columns are only reliable for accepted lines. Duplicate keys resolve to the last value.
    Non-string values in string fields become JSON text, with numbers in their original format.
    Lines containing only Unicode whitespace are blank. If the lines are numbered, the line number
    becomes the ``event_id`` and ``eventId`` is ignored like any unknown key.

    Nearly all lines parse directly with the declared schema; the rest fall back to
    :func:`tag_json_values`. Both parsers sit behind a single generator. Otherwise Spark would
    inline them into downstream filters, making the per-row code too large for the JVM to compile.
    """
    has_line_numbers = LINE_NUMBER in lines.columns
    names = [
        name for name in EVENTS.names if not (has_line_numbers and name == "event_id")
    ]
    schema = build_schema(
        **{to_json_key(name): EVENTS[name].dataType for name in names}
    )
    line, record = F.col("line"), F.col("_reading")

    parse_expr = F.coalesce(
        _parse_typed_line(line, schema), _parse_tagged_line(line, schema)
    )
    parsed_df = lines.withColumn("_reading", F.explode(F.array(parse_expr)))
    values = {name: record[to_json_key(name)] for name in names}
    events = parsed_df.withColumns({"event_id": F.col(LINE_NUMBER)} | values)
    null_checks = [F.col(name).isNull() for name in REQUIRED_EVENT_COLUMNS]
    status = (
        F.when(
            record.isNull(), F.when(line.rlike(r"(?U)\S"), MALFORMED).otherwise(BLANK)
        )
        .when(record[MISTYPED], MISTYPED)
        .when(reduce(or_, null_checks), INCOMPLETE)
        .otherwise(ACCEPTED)
    )
    return events.withColumn("verdict", status).drop("_reading", LINE_NUMBER)


def with_json_object(
    df: DataFrame, name: str, text: Column, object_type: DataType
) -> DataFrame:
    """Parse each ``line``'s ``text`` into column ``name``; null unless it is a single JSON object.

    The result passes through a generator so that downstream filters do not repeat the parsing.
    """
    return df.select(
        "*", F.explode(F.array(_parse_json_object(text, object_type))).alias(name)
    )


def tag_json_values(line: Column) -> Column:
    """Prefix JSON values with a type tag so they can be read losslessly as strings.

    Strings, including keys, are prefixed with a space. Numbers become strings prefixed with ``#``.
    Invalid JSON remains invalid.
    """
    with_string_tags = F.regexp_replace(line, f'"({_STRING_TAIL_PATTERN})', '" $1')
    next_number_pattern = (
        rf'\G((?:[^"\d-]++|"{_STRING_TAIL_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*:)'
    )
    return F.regexp_replace(with_string_tags, next_number_pattern, '$1"#$2"')


def infer_tagged_type(value: Column) -> Column:
    """Infer the Spark type name of a value from :func:`tag_json_values`, preserving nulls."""
    return (
        F.when(value.startswith(" "), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(decode_tagged_value(value, LongType()).isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )


def decode_tagged_value(value: Column, data_type: DataType) -> Column:
    """Decode a value from :func:`tag_json_values` as a string or a number.

    For numeric types, return null unless the original value was a JSON number of a compatible type.
    """
    content = F.substr(value, F.lit(2))
    if data_type == StringType():
        untagged = F.regexp_replace(
            value, f'"#([^"]*)"|(") ({_STRING_TAIL_PATTERN})', "$1$2$3"
        )
        return F.when(value.startswith(" ") | value.startswith("#"), content).otherwise(
            untagged
        )
    is_number = (
        value.rlike(r"^#-?\d+$") if data_type == LongType() else value.startswith("#")
    )
    return F.when(is_number, content.try_cast(data_type))


def _parse_typed_line(line: Column, schema: StructType) -> Column:
    """Parse a line directly with ``schema``; return null on a mismatch or possibly lossy coercion.

    Running a regex over the whole line is slow, so it only runs when a cheap precheck finds a
    string that Spark may have coerced, a zero that may have lost its sign, or an array that may
    have replaced the envelope's array.
    """

    def build_record(parsed: Column) -> Column:
        string_values = [parsed[f.name] for f in schema if f.dataType == StringType()]
        checks = [value.rlike(_COERCED_VALUE_PATTERN) for value in string_values]
        checks += [parsed["length"].eqNullSafe(0), line.contains("[")]
        is_coerced = F.when(
            reduce(or_, checks), line.rlike(_COERCIBLE_VALUE_PATTERN)
        ).otherwise(False)
        values = {key: parsed[key] for key in schema.names}
        return F.when(~is_coerced, _reading(values, F.lit(False)))

    return _apply_if_not_null(_parse_json_object(line, schema), build_record)


def _parse_tagged_line(line: Column, schema: StructType) -> Column:
    """Parse any JSON object, decoding values that match ``schema`` and flagging type mismatches."""
    string_schema = build_schema(**{f" {key}": StringType() for key in schema.names})

    def build_record(parsed: Column) -> Column:
        tagged = {key: parsed[f" {key}"] for key in schema.names}
        values = {
            f.name: decode_tagged_value(tagged[f.name], f.dataType) for f in schema
        }
        type_mismatches = [
            values[key].isNull() & tagged[key].isNotNull() for key in values
        ]
        return _reading(values, reduce(or_, type_mismatches))

    return _apply_if_not_null(
        _parse_json_object(tag_json_values(line), string_schema), build_record
    )


def _reading(values: Mapping[str, Column], mistyped: Column) -> Column:
    return F.struct(
        *[value.alias(key) for key, value in values.items()], mistyped.alias(MISTYPED)
    )


def _parse_json_object(text: Column, object_type: DataType) -> Column:
    """Parse a ``line``'s ``text``, returning null unless it is a single JSON object.

    Spark stops after the first JSON value and ignores trailing content. To detect it, the text is
    wrapped in an array and followed by a sentinel, which is the second element only if the text
    was a single value. The sentinel contains a hash of the line, so the input cannot spoof it.
    """
    if isinstance(object_type, StructType):
        object_type = extended(object_type, **{_MARKER: StringType()})
    line_hash = F.xxhash64("line").cast("string")
    envelope = F.concat(
        F.lit(f'{{"{_MARKER}":['),
        text,
        F.lit(f',{{"{_MARKER}":"'),
        line_hash,
        F.lit('"}]}'),
    )
    schema = build_schema(**{_MARKER: ArrayType(object_type)}, parse_error=StringType())

    def extract_payload(parsed: Column) -> Column:
        entries = parsed[_MARKER]
        is_valid = parsed["parse_error"].isNull() & (
            F.get(entries, 1)[_MARKER] == line_hash
        )
        return F.when(is_valid, F.get(entries, 0))

    return _apply_if_not_null(
        F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), extract_payload
    )


def _apply_if_not_null(value: Column, function: Callable[[Column], Column]) -> Column:
    """Apply ``function`` to ``value``, preserving nulls and evaluating ``value`` only once."""
    return F.transform(F.array(value), lambda x: F.when(x.isNotNull(), function(x)))[0]


def _select_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.select(F.col("_metadata.file_name"), F.col("value").alias("line"))


def _repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition if the input has fewer partitions than half the default parallelism.

    Parsing costs far more than reading, so the shuffle pays off for a few files but not for many.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < parallelism / 2
        else df
    )
