"""Parse raw export files, held as one row per text line, into typed incident rows.

Each file starts with a header line naming its columns; every other line is a record.  A record
is valid when, after dropping one trailing carriage return, it splits as CSV (comma separated,
double-quoted text, doubled quotes inside quotes) into exactly as many fields as the schema has
columns, and its integer, date and time fields parse.  Valid lines become typed rows; invalid
lines go to a quarantine with the first reason they fail.

Everything runs as Spark expressions: a regular expression checks the line's shape and extracts
its fields, each file's header (one small row per file) is joined to its lines to map fields to
column names, and ``try_`` casts check the types.  No schema is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

EXPORT_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("call_number", StringType()),
        StructField("incident_date", DateType()),
        StructField("alarm_dttm", TimestampNTZType()),
        StructField("address", StringType()),
        StructField("number_of_alarms", IntegerType()),
        StructField("battalion", StringType()),
        StructField("neighborhood_district", StringType()),
        StructField("city", StringType()),
        StructField("first_unit_on_scene", StringType()),
        StructField("estimated_property_loss", LongType()),
        StructField("estimated_contents_loss", LongType()),
        StructField("civilian_injuries", IntegerType()),
        StructField("fire_injuries", IntegerType()),
        StructField("point", StringType()),
    ]
    + [
        StructField(name, StringType())
        for name in (
            "primary_situation mutual_aid action_taken_primary action_taken_secondary action_taken_other "
            "detector_alerted_occupants property_use area_of_fire_origin ignition_cause "
            "ignition_factor_primary ignition_factor_secondary heat_source item_first_ignited "
            "human_factors_associated_with_ignition structure_type structure_status fire_spread "
            "detectors_present detector_type detector_operation detector_effectiveness "
            "detector_failure_reason automatic_extinguishing_system_present "
            "automatic_extinguishing_sytem_type automatic_extinguishing_sytem_perfomance "
            "automatic_extinguishing_sytem_failure_reason"
        ).split()
    ]
)
"""The declared schema of an export file's records (its 41 columns, in file order)."""

DATE_FORMAT = "yyyy/MM/dd"
TIME_FORMAT = "yyyy/MM/dd hh:mm:ss a"

# One CSV field: a quoted run (doubled quotes allowed inside) or a run without commas or quotes.
# Possessive quantifiers keep matching linear on long lines.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"]*+)'
_INTEGER = r"^-?[0-9]+\z"
FILE_DAY = r"_([0-9]{8})_[0-9]+\.[A-Za-z]+\z"


def _line_pattern(fields: int) -> str:
    return f"^{_FIELD}(?:,{_FIELD}){{{fields - 1}}}\\z"


def _without_cr(line: Column) -> Column:
    return F.when(line.endswith(F.lit("\r")), line.substr(F.lit(1), F.char_length(line) - 1)).otherwise(line)


def _fields(line: Column) -> Column:
    """The raw fields of a well-formed line, quotes still on; a leading comma makes every match
    consume a separator, so empty fields are never zero-length matches."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)


def _headers(lines: DataFrame, schema: StructType) -> DataFrame:
    """One row per file: its column names, and whether they can map a record (the right number of
    distinct names covering every schema column)."""
    names = F.transform(_fields(_without_cr(F.col("line"))), _text)
    return (
        lines.where(F.col("line_number") == 1)
        .select(F.col("file_name").alias("_file"), names.alias("_names"))
        .select(
            "_file",
            "_names",
            (
                (F.size("_names") == len(schema.fields))
                & (F.size(F.array_distinct("_names")) == len(schema.fields))
                & F.forall(F.array(*[F.lit(f.name) for f in schema.fields]), lambda c: F.array_contains("_names", c))
            ).alias("_usable"),
        )
    )


def parse_export_lines(lines: DataFrame, schema: StructType = EXPORT_SCHEMA) -> DataFrame:
    """Every data line (``line_number`` > 1) with its typed fields and ``reason``: null for a
    valid line, else the first failing check of 'field_count', 'bad_number', 'bad_date',
    'bad_timestamp'.  ``export_date`` comes from the file name's ``yyyyMMdd``;
    a file name without a real day makes its lines fail as 'bad_date'.

    Columns: the schema's columns, ``export_date``, ``file_name``, ``line_number``, ``line``,
    ``reason``.

    The work is split over stacked projections so that each expensive step runs once per line:
    extract the fields, key them by the file's header names, lay them out in schema order, then
    type and check them.
    """
    n = len(schema.fields)
    data = lines.where(F.col("line_number") > 1).withColumn("_line", _without_cr(F.col("line")))
    headers = _headers(lines, schema)
    joined = data.join(headers, data["file_name"] == headers["_file"], "left")
    keep = ["file_name", "line_number", "line"]
    shaped = F.coalesce(F.col("_usable"), F.lit(False)) & F.col("_line").rlike(_line_pattern(n))
    step1 = joined.select(*keep, shaped.alias("_ok"), "_names", F.transform(_fields(F.col("_line")), _text).alias("_t"))
    step2 = step1.select(*keep, "_ok", F.when(F.col("_ok"), F.map_from_arrays("_names", "_t")).alias("_m"))
    step3 = step2.select(*keep, "_ok", F.array(*[F.col("_m")[f.name] for f in schema.fields]).alias("_v"))

    def text(i: int) -> Column:
        return F.col("_v")[i]

    ints = [i for i, f in enumerate(schema.fields) if isinstance(f.dataType, (LongType, IntegerType))]
    dates = [i for i, f in enumerate(schema.fields) if isinstance(f.dataType, DateType)]
    times = [i for i, f in enumerate(schema.fields) if isinstance(f.dataType, TimestampNTZType)]

    def as_integer(i: int) -> Column:
        return F.when(text(i).rlike(_INTEGER), text(i).try_cast(schema.fields[i].dataType))

    def as_date(i: int) -> Column:
        return F.try_to_date(text(i), DATE_FORMAT)

    def as_time(i: int) -> Column:
        return _ntz_time(text(i))

    def any_bad(indexes: list[int], parse) -> Column:
        checks = [text(i).isNotNull() & parse(i).isNull() for i in indexes]
        out = checks[0]
        for c in checks[1:]:
            out = out | c
        return out

    export_date = F.try_to_date(F.nullif(F.regexp_extract(F.col("file_name"), FILE_DAY, 1), F.lit("")), "yyyyMMdd")
    reason = (
        F.when(~F.col("_ok"), F.lit("field_count"))
        .when(any_bad(ints, as_integer), F.lit("bad_number"))
        .when(export_date.isNull() | any_bad(dates, as_date), F.lit("bad_date"))
        .when(any_bad(times, as_time), F.lit("bad_timestamp"))
    )
    typed = []
    for i, field in enumerate(schema.fields):
        if i in ints:
            value = as_integer(i)
        elif i in dates:
            value = as_date(i)
        elif i in times:
            value = as_time(i)
        else:
            value = text(i)
        typed.append(value.cast(field.dataType).alias(field.name))
    out = step3.select(*typed, export_date.alias("export_date"), *keep, reason.alias("reason"))
    # The parsed rows pass through a one-element generator: a later filter on ``reason`` then
    # applies to the parsed columns instead of being pushed below and re-deriving the fields.
    return out.select(F.inline(F.array(F.struct(*[F.col(c) for c in out.columns]))))


def _text(raw: Column) -> Column:
    """A raw field as text: quoted fields lose their quotes and undouble inner quotes (a quoted
    empty field is the empty string); an unquoted empty field is null."""
    inner = F.replace(raw.substr(F.lit(2), F.char_length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(raw.startswith(F.lit('"')), inner).when(raw == F.lit(""), F.lit(None)).otherwise(raw)


def _ntz_time(text: Column) -> Column:
    """A 12-hour 'yyyy/MM/dd hh:mm:ss AM|PM' text as a timestamp without time zone; null when it
    is not a real time.  Built from its parts, so no time zone can shift it."""
    pattern = r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (AM|PM)\z"
    part = [F.regexp_extract(text, pattern, i) for i in range(1, 8)]
    hour12 = part[3].try_cast("int")
    real = (hour12 >= 1) & (hour12 <= 12) & (part[5].try_cast("int") < 60)
    hour24 = F.when(part[6] == "AM", hour12 % 12).otherwise(hour12 % 12 + 12)
    stamp = F.try_make_timestamp_ntz(
        part[0].try_cast("int"),
        part[1].try_cast("int"),
        part[2].try_cast("int"),
        hour24,
        part[4].try_cast("int"),
        part[5].try_cast("decimal(16,6)"),
    )
    return F.when(text.rlike(pattern) & real, stamp)


def valid_rows(parsed: DataFrame, schema: StructType = EXPORT_SCHEMA) -> DataFrame:
    """Typed rows of the valid lines: the schema's columns, export_date, file_name, line_number."""
    return parsed.where(F.col("reason").isNull()).select(*schema.fieldNames(), "export_date", "file_name", "line_number")


def quarantine(parsed: DataFrame) -> DataFrame:
    """The invalid lines, unchanged, with the first reason each fails."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason")
