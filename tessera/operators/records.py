"""Typing, validation and record shaping of raw rows.

Parsing is done with column expressions (split, trim, checked casts), so the
scan keeps its vectorised reader and no row is handed to Python.  Lines that
fail to parse are routed to a quarantine output with the reason, never
silently dropped: valid and quarantined rows together are the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import (
    INTEGER_PATTERN,
    jvm_split,
    jvm_trim,
    parse_decimal_text,
    parse_int_strict,
)


class InvalidRecords(ValueError):
    """Raised in strict mode when some input lines do not parse."""


def split_valid(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows on a reason column: null reason = valid.

    Both outputs come from one tagged plan; when the caller writes both, the
    tagged rows can be cached or written once and filtered twice.
    """
    tagged = df.withColumn("__reason", reason)
    valid = tagged.where(F.col("__reason").isNull()).drop("__reason")
    bad = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return valid, bad


def type_stock_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed order lines and quarantined ones with the first failing field.

    rownum and number must be 32-bit integers and price a plain decimal once
    surrounding control characters and spaces are trimmed; amount must be
    present.  Checks run in the order rownum, number, price, amount.
    """
    rownum = parse_int_strict("rownum")
    qty = parse_int_strict("number")
    price = parse_decimal_text("price")
    reason = (
        F.when(rownum.isNull(), F.lit("rownum"))
        .when(qty.isNull(), F.lit("number"))
        .when(price.isNull(), F.lit("price"))
        .when(F.col("amount").isNull(), F.lit("amount"))
    )
    valid, bad = split_valid(lines, reason)
    typed = valid.select(
        "ordernumber",
        rownum.alias("rownum_int"),
        "itemid",
        qty.alias("quantity"),
        price.alias("price_value"),
        "amount",
    )
    return typed, bad


def parse_delimited(
    lines: DataFrame,
    value: str,
    fields: list[tuple[str, str]],
    sep: str = ",",
    keep: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Lines to typed columns by position, with a quarantine for bad lines.

    ``fields`` lists (name, type) in file order; a line needs at least that
    many fields (JVM split, so trailing empty fields do not count).  String
    fields are taken exactly as written; numeric fields are trimmed of
    surrounding control characters and must parse completely.  Surplus
    fields are ignored.  ``keep`` names input columns carried along.
    """
    keep = keep or []
    parts = jvm_split(value, sep)
    exprs: list[Column] = []
    checks: list[Column] = [F.size(parts) < len(fields)]
    for i, (name, typ) in enumerate(fields):
        raw = F.get(parts, i)
        if typ == "string":
            exprs.append(raw.alias(name))
        elif typ in ("int", "integer"):
            v = parse_int_strict(raw)
            exprs.append(v.alias(name))
            checks.append(v.isNull())
        elif typ in ("bigint", "long"):
            t = jvm_trim(raw)
            v = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
            exprs.append(v.alias(name))
            checks.append(v.isNull())
        elif typ == "double":
            v = jvm_trim(raw).try_cast("double")
            exprs.append(v.alias(name))
            checks.append(v.isNull())
        else:
            raise ValueError(f"unsupported field type {typ}")
    bad_flag = checks[0]
    for c in checks[1:]:
        bad_flag = bad_flag | c
    reason = F.when(F.col(value).isNull() | F.coalesce(bad_flag, F.lit(True)), F.lit("malformed"))
    tagged = lines.select(*keep, value, reason.alias("__reason"), *exprs)
    valid = tagged.where(F.col("__reason").isNull()).select(*keep, *[n for n, _ in fields])
    bad = tagged.where(F.col("__reason").isNotNull()).select(*keep, value, F.col("__reason").alias("reason"))
    return valid, bad


def parse_roster(lines: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """'name, age' lines to (line_id, name, age); bad lines set aside.

    In strict mode any bad line fails the run, as the original program did.
    """
    valid, bad = parse_delimited(
        lines, "value", [("name", "string"), ("age", "int")], ",", keep=["line_id"]
    )
    if strict:
        first = bad.select("line_id", "value").limit(1).collect()
        if first:
            raise InvalidRecords(f"unparsable roster line {first[0]['line_id']}: {first[0]['value']!r}")
    return valid, bad.select("line_id", "value", "reason")


def pack_records(df: DataFrame, key: str, record: str = "record") -> DataFrame:
    """(key, record) where record is a struct of every other column."""
    others = [c for c in df.columns if c != key]
    return df.select(key, F.struct(*others).alias(record))


def unpack_records(df: DataFrame, record: str = "record") -> DataFrame:
    """Inverse of :func:`pack_records`: the struct's fields become columns."""
    return df.select(*[c for c in df.columns if c != record], f"{record}.*")


def json_codec(df: DataFrame, key: str, fields: list[str], json_col: str = "json") -> DataFrame:
    """Encode ``fields`` as one JSON object per row and decode it back.

    Null fields are left out of the text; decoding uses the declared types of
    the source columns, so the decoded values equal the source.
    """
    schema = T.StructType([df.schema[f] for f in fields])
    encoded = df.select(key, F.to_json(F.struct(*fields)).alias(json_col))
    decoded = encoded.select(key, json_col, F.from_json(json_col, schema).alias("__d"))
    return decoded.select(key, json_col, *[F.col(f"__d.{f}").alias(f) for f in fields])


def conform(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Bind columns to a record type by name, with up-casts.

    Fails when a field of the record type is missing from the input (Spark's
    ``DataFrame.to`` would fill it with nulls); other columns are dropped.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks record fields: {', '.join(missing)}")
    return df.to(schema)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, nullability, null and distinct counts.

    All counts come from a single aggregation pass; distinct counts are exact.
    """
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d{i}"))
    stats = df.agg(*aggs)
    meta = spark.createDataFrame(
        [
            (i, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)
        ],
        "position int, column_name string, data_type string, nullable boolean",
    )
    stacked = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("position"),
                        F.col(f"n{i}").cast("bigint").alias("num_nulls"),
                        F.col(f"d{i}").cast("bigint").alias("num_distinct"),
                    )
                    for i in range(len(df.columns))
                ]
            )
        ).alias("s")
    ).select("s.*")
    return meta.join(stacked, "position").orderBy("position")


_PY_TYPES = {
    str: T.StringType(),
    int: T.LongType(),
    float: T.DoubleType(),
    bool: T.BooleanType(),
    bytes: T.BinaryType(),
}


def record_schema(record_class) -> T.StructType:
    """A Spark schema from a dataclass's annotated fields, in declaration order.

    ``int`` maps to bigint, ``float`` to double; every field is nullable,
    as fields read from text may be missing.
    """
    import dataclasses
    import typing

    hints = typing.get_type_hints(record_class)
    fields = []
    for f in dataclasses.fields(record_class):
        t = hints[f.name]
        args = [a for a in typing.get_args(t) if a is not type(None)]
        base = args[0] if args else t
        if base not in _PY_TYPES:
            raise TypeError(f"field {f.name}: unsupported type {t!r}")
        fields.append(T.StructField(f.name, _PY_TYPES[base], True))
    return T.StructType(fields)


def parse_records(lines: DataFrame, value: str, record_class, sep: str = ",", keep: list[str] | None = None):
    """:func:`parse_delimited` with the field layout taken from a dataclass."""
    schema = record_schema(record_class)
    fields = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return parse_delimited(lines, value, fields, sep, keep)
