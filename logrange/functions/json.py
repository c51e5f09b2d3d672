"""Strict JSON decoding of payloads against a caller's DDL schema.

Spark's ``from_json`` is lenient: it turns the number 5 into the string "5" and
reports nothing when a field does not fit. Decoding here goes through the VARIANT
type instead: the payload is parsed once (``try_parse_json``), each field's JSON
type is read with ``schema_of_variant``, and a field is typed only when its JSON
type fits the schema type. A field that does not fit becomes null and is reported,
while the other fields keep their values. Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrange.functions.bytes import is_valid_utf8

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Reasons a record is set aside, in the order they are tested.
REASON_INVALID_UTF8 = "invalid_utf8"
REASON_NOT_JSON = "not_json"
REASON_TYPE_MISMATCH = "type_mismatch"


def parse_schema(ddl: str) -> T.StructType:
    """A DDL string such as ``a BIGINT, b STRING`` as a StructType."""
    parsed = T.DataType.fromDDL(ddl)
    if not isinstance(parsed, T.StructType):
        raise ValueError(f"not a struct schema: {ddl!r}")
    return parsed


#: Stands after the payload while it is parsed, so that trailing text shows.
_END = "\u0003end of payload\u0003"


def parse_value(value: Column) -> Column:
    """The payload as a VARIANT, or null when it is not one JSON value.

    The parser ignores text after a value. So the payload is read as the first element
    of a list whose second and last is a marker: anything else in it breaks the list.
    Of a repeated field name the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    marker = F.to_json(F.array(F.lit(_END))).substr(2, 1000)
    parsed = F.try_parse_json(F.concat(F.lit("["), value.cast("string"), F.lit(","), marker))
    alone = (F.try_variant_get(parsed, "$[1]", "string") == _END) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(parsed, "$[0]", "variant"))


def is_object(variant: Column) -> Column:
    """True when the parsed payload is one JSON object.

    Reading the value as an empty struct succeeds only for an object and touches
    none of its fields, which is cheaper than building its schema string.
    """
    return F.coalesce(F.try_variant_get(variant, "$", "struct<>").isNotNull(), F.lit(False))


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field_variant(variant: Column, name: str) -> Column:
    """The top-level field as a VARIANT; SQL null when the field is missing."""
    return F.variant_get(variant, _path(name), "variant")


def json_kind(field: Column) -> Column:
    """JSON type of a VARIANT value: string, number, boolean, null, object or array."""
    s = F.schema_of_variant(field)
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s == "STRING", "string")
        .when(s == "VOID", "null")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("OBJECT<"), "object")
        .when(s.startswith("ARRAY<"), "array")
        .when(s.isin(*INTEGER_KINDS) | s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "number")
        .otherwise("other")
    )


def _kind_fits(kind: Column, cast: Column, dtype: T.DataType, field: Column) -> Column:
    """Whether the VARIANT ``field`` of JSON type ``kind`` (from ``schema_of_variant``) fits
    ``dtype``, elements and inner fields included; ``cast`` is the field already cast to
    ``dtype`` (null when the cast fails)."""
    if isinstance(dtype, T.StringType):
        return kind == "STRING"
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return (kind.isin(*INTEGER_KINDS) | kind.rlike(r"^DECIMAL\(\d+,0\)$")) & cast.isNotNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return (kind.isin(*INTEGER_KINDS) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")) & cast.isNotNull()
    if isinstance(dtype, T.BooleanType):
        return kind == "BOOLEAN"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return (kind == "STRING") & cast.isNotNull()
    if isinstance(dtype, T.ArrayType):
        elements = F.try_variant_get(field, "$", "array<variant>")
        return kind.startswith("ARRAY<") & F.forall(elements, lambda e: _inner_fits(e, dtype.elementType))
    if isinstance(dtype, T.StructType):
        fits = kind.startswith("OBJECT<")
        for inner in dtype.fields:
            fits = fits & _inner_fits(F.try_variant_get(field, _path(inner.name), "variant"), inner.dataType)
        return fits
    if isinstance(dtype, T.MapType):
        values = F.map_values(F.try_variant_get(field, "$", "map<string, variant>"))
        return kind.startswith("OBJECT<") & F.forall(values, lambda e: _inner_fits(e, dtype.valueType))
    return cast.isNotNull()


def _inner_fits(field: Column, dtype: T.DataType) -> Column:
    """Whether a value inside an array or object is missing, null or fits ``dtype``."""
    kind = F.schema_of_variant(field)
    fits = _kind_fits(kind, _typed(field, dtype), dtype, field)
    return F.coalesce((kind == "VOID") | fits, field.isNull())


def computed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add named ``columns`` so that later steps read them and never compute them again.

    Spark moves a filter below the projection that makes its columns and repeats their
    expressions there, once for each mention. It moves none below a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def _typed(field: Column, dtype: T.DataType) -> Column:
    """The field as ``dtype``, or null. A time that names no zone is read as UTC."""
    if not isinstance(dtype, T.TimestampType):
        return F.try_variant_get(field, "$", dtype.simpleString())
    text = F.try_variant_get(field, "$", "string")
    # Where a zone is named, a second one makes the text unreadable and the named one counts.
    endings = ("Z", "T00:00:00Z", "")
    read = F.coalesce(*[F.concat(text, F.lit(end)).try_cast("timestamp") for end in endings])
    return F.when(text.endswith("Z"), text.try_cast("timestamp")).otherwise(read)


def decode_payloads(
    df: DataFrame,
    schema: T.StructType,
    value: str = "value",
    counts: tuple[str, ...] = (),
    reason: str = "reason",
) -> DataFrame:
    """Add one typed column per schema field, ``<name>_count`` for array fields named in
    ``counts``, and ``reason`` (why the payload does not decode cleanly, or null).

    The payload is parsed once and each field is extracted, typed and cast once, in
    staged projections, so the per-row work is one parse plus one lookup per field, also
    where the result is filtered.
    A field is typed only when its JSON type fits the schema type, down to the elements
    of arrays and the fields of objects; otherwise it is null and the record's reason is
    ``type_mismatch``. Before that come
    ``invalid_utf8`` and ``not_json`` (not one JSON object), which null every field.
    Missing and extra fields are not reasons; a null payload has no reason.
    """
    base = df.columns
    names = [f.name for f in schema.fields]
    staged = df.withColumn("_v", parse_value(F.col(value)))
    staged = staged.select(
        "*",
        is_object(F.col("_v")).alias("_obj"),
        *[field_variant(F.col("_v"), n).alias(f"_f_{i}") for i, n in enumerate(names)],
    )
    staged = staged.select(
        "*",
        *[F.schema_of_variant(F.col(f"_f_{i}")).alias(f"_k_{i}") for i in range(len(names))],
        *[_typed(F.col(f"_f_{i}"), f.dataType).alias(f"_c_{i}") for i, f in enumerate(schema.fields)],
    )
    fits = {i: _kind_fits(F.col(f"_k_{i}"), F.col(f"_c_{i}"), f.dataType, F.col(f"_f_{i}")) for i, f in enumerate(schema.fields)}
    staged = staged.select("*", *[fit.alias(f"_fits_{i}") for i, fit in fits.items()])
    mismatch = F.lit(False)
    for i in range(len(names)):
        k = F.col(f"_k_{i}")
        mismatch = mismatch | (k.isNotNull() & (k != "VOID") & ~F.col(f"_fits_{i}"))
    made = [F.when(F.col("_obj") & F.col(f"_fits_{i}"), F.col(f"_c_{i}")).alias(n) for i, n in enumerate(names)]
    for n in counts:
        i = names.index(n)
        arr = F.try_variant_get(F.col(f"_f_{i}"), "$", "array<variant>")
        made.append(F.when(F.col("_obj") & F.col(f"_k_{i}").startswith("ARRAY<"), F.size(arr)).alias(f"{n}_count"))
    made = [c.alias(f"_m_{i}") for i, c in enumerate(made)]
    staged = computed_once(staged, F.col("_obj").alias("_is_object"), mismatch.alias("_mismatch"), *made)
    cols = [F.col(c) for c in base]
    cols += [F.col(f"_m_{i}").alias(n) for i, n in enumerate([*names, *(f"{n}_count" for n in counts)])]
    v = F.col(value)
    cols.append(
        F.when(v.isNull(), F.lit(None))
        .when(~is_valid_utf8(v), REASON_INVALID_UTF8)
        .when(~F.col("_is_object"), REASON_NOT_JSON)
        .when(F.col("_mismatch"), REASON_TYPE_MISMATCH)
        .alias(reason)
    )
    return staged.select(*cols)


def top_level_fields(value: Column) -> Column:
    """Map of top-level field name to VARIANT value of a JSON-object payload, else null.

    The payload is parsed once; reading the parsed value as a map fails, and gives
    null, for anything but an object.
    """
    return F.when(
        is_valid_utf8(value),
        F.try_variant_get(parse_value(value), "$", "map<string, variant>"),
    )
