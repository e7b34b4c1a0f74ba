"""Headed comma-separated text without a declared schema: reading fields and finding their types.

A column's type is the narrowest that fits all its values, whatever their number. Each value
is turned into a set of types that it fits (a bit each), and one aggregate intersects the sets
of all columns, so a table is looked at once and no sample decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROKEN = "__broken_record"

WHOLE = r"\A-?(0|[1-9][0-9]*)\z"
NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TYPES = ("bigint", "double", "date")  # in order of preference; any text is a string


def spans_lines(spark: SparkSession, *paths: str) -> bool:
    """Whether some quoted field holds a line break.

    Its first line then has an odd number of quotes. Text without such fields can be cut
    anywhere between lines, so a large file is read by many tasks.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(list(paths)).where(quotes % 2 == 1).isEmpty()


def read_fields(spark: SparkSession, path: str, broken: bool = False) -> DataFrame:
    """All columns as text, named as in the header; empty fields are null, other text is unchanged.

    With ``broken``, the column ``BROKEN`` holds the whole record where it has more or fewer fields
    than the header, else null.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", spans_lines(spark, path))
    )
    names = reader.csv(path).columns
    layout = ", ".join(f"`_{i}` string" for i in range(len(names)))
    if broken:
        layout += f", `{BROKEN}` string"
        reader = reader.option("columnNameOfCorruptRecord", BROKEN)
    fields = reader.schema(layout).option("enforceSchema", True).csv(path)
    texts = [F.nullif(F.col(f"_{i}"), F.lit("")).alias(name) for i, name in enumerate(names)]
    return fields.select(*texts, *([BROKEN] if broken else []))


def _fits(text: Column) -> tuple[Column, ...]:
    finite = F.abs(text.try_cast("double")) < float("inf")
    return (
        text.rlike(WHOLE) & text.try_cast("bigint").isNotNull(),
        text.rlike(NUMBER) & finite,
        text.rlike(DAY) & text.try_cast("date").isNotNull(),
    )


def detect_types(fields: DataFrame) -> list[str]:
    """The type of each column: the first of ``TYPES`` that fits all its values, else ``string``.

    Numbers have no outer white space and no needless leading zero. A column without
    values is ``string``.
    """
    columns = fields.toDF(*[f"_{i}" for i in range(len(fields.columns))])
    bits = lambda c: sum((F.when(fit, 1 << i).otherwise(0) for i, fit in enumerate(_fits(c))), F.lit(0))
    sets = [F.bit_and(F.when(F.col(c).isNotNull(), bits(F.col(c)))).alias(c) for c in columns.columns]
    common = columns.agg(*sets).first() if sets else []
    return [next((kind for i, kind in enumerate(TYPES) if (found or 0) >> i & 1), "string") for found in common]


def read_detecting_types(spark: SparkSession, path: str) -> DataFrame:
    """The rows of headed text with each column in the type that its values have."""
    fields = read_fields(spark, path)
    types = detect_types(fields)
    names = fields.columns
    return fields.toDF(*[f"_{i}" for i in range(len(names))]).select(*[F.col(f"_{i}").cast(kind).alias(name) for i, (name, kind) in enumerate(zip(names, types))])
