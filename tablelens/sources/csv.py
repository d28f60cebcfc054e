"""CSV reading and writing.

Reading binds columns by header name, never by position. Empty unquoted fields are null,
quoted empty strings stay empty strings, and null tokens (``NA`` by default) become null
before any type is decided. Types come either from a declared schema (cast by name) or are
inferred in one distributed pass that checks, per column, whether every present value parses
as an integer, a long or a double. A value that doesn't fit its declared type never turns null
unnoticed: it stops the reading, or is counted by column.

Writing produces UTF-8 CSV with a header line and no row-number column: text with commas or
quotes is quoted and inner quotes are doubled, nulls are empty fields and empty strings are
written as ``""`` so the two stay apart. Edge spaces are kept on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelens.sources.tables import MissingColumnsError

NULL_TOKENS = ("NA",)

# Marks an unquoted empty field while parsing, so it reads as null while a quoted empty
# string ("") stays an empty string.
_EMPTY_FIELD = "\u0000"

# What counts as a number when types are inferred; a cast would also take codes such as 5D or 3F.
_NUMBER = r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)$"
_WHOLE = ("tinyint", "smallint", "int", "bigint")

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def _raw(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("inferSchema", "false")
        .option("multiLine", str(multiline).lower())
        .option("nullValue", _EMPTY_FIELD)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def _null_tokens(df: DataFrame, tokens: tuple[str, ...]) -> DataFrame:
    if not tokens:
        return df
    return df.select(*[F.when(~F.col(f"`{c}`").isin(*tokens), F.col(f"`{c}`")).alias(c) for c in df.columns])


def infer_types(df: DataFrame, expected: dict[str, str] | None = None) -> dict[str, str]:
    """SQL type per string column: int, bigint or double when every present value parses, else string.

    ``expected`` decides where the values leave the type open: in a column without values, for
    whole numbers that may be doubles, and for text that is all digits.
    One aggregation over the data counts, per column, the present values that fail each cast.
    """
    checks = []
    for i, c in enumerate(df.columns):
        x = F.col(f"`{c}`")
        present = x.isNotNull()
        checks += [
            F.count_if(present & F.expr(f"try_cast(`{c}` AS INT)").isNull()).alias(f"i{i}"),
            F.count_if(present & F.expr(f"try_cast(`{c}` AS BIGINT)").isNull()).alias(f"l{i}"),
            F.count_if(present & ~x.rlike(_NUMBER)).alias(f"d{i}"),
        ]
    row = df.agg(*checks).first()
    types = {}
    for i, c in enumerate(df.columns):
        fitting = [t for t, failed in (("int", row[f"i{i}"]), ("bigint", row[f"l{i}"]), ("double", row[f"d{i}"]), ("string", 0)) if failed == 0]
        wanted = (expected or {}).get(c)
        types[c] = wanted if wanted in fitting else fitting[0]
    return types


def _typed(name: str, kind: str) -> Column:
    """The text column as ``kind``, null if it doesn't fit. Whole numbers may be written as 70.0."""
    cast = F.col(f"`{name}`").try_cast(kind)
    if kind not in _WHOLE:
        return cast
    number = F.col(f"`{name}`").try_cast("decimal(38,10)")
    return F.coalesce(cast, F.when(number == F.floor(number), number.try_cast(kind)))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
    multiline: bool = False,
    table: str = "csv",
    expected: StructType | None = None,
    unreadable: Observation | None = None,
) -> DataFrame:
    """Read CSV files with a header row.

    With ``schema`` the columns are bound by name to it (failing on missing ones, naming them
    all) and cast. A value that doesn't fit stops the reading with an error that names its column.
    With ``unreadable`` it becomes null instead, and after the first action on the result the
    observation holds the number of such values by column.

    Without ``schema`` types are inferred; ``expected`` decides where the values leave them open.
    ``multiline`` allows line breaks inside quoted text, at the cost of reading each file in one task.
    """
    raw = _null_tokens(_raw(spark, path, multiline), null_tokens)
    if schema is None:
        types = infer_types(raw, {f.name: f.dataType.simpleString() for f in expected.fields} if expected else None)
        return raw.select(*[_typed(c, t).alias(c) for c, t in types.items()])
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise MissingColumnsError(table, missing)
    kinds = {f.name: f.dataType.simpleString() for f in schema.fields}
    lost = {c: F.col(f"`{c}`").isNotNull() & _typed(c, kind).isNull() for c, kind in kinds.items() if kind != "string"}
    if unreadable is not None and lost:
        raw = raw.observe(unreadable, *[F.count_if(bad).alias(c) for c, bad in lost.items()])
        lost = {}
    stop = lambda c, kind: F.raise_error(F.concat(F.lit(f"{table}: column {c} should be {kind}, but holds "), F.col(f"`{c}`"))).cast(kind)
    return raw.select(*[(F.when(lost[c], stop(c, kind)).otherwise(_typed(c, kind)) if c in lost else _typed(c, kind)).alias(c) for c, kind in kinds.items()])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as UTF-8 CSV files with a header line under the folder ``path``."""
    (
        df.write.mode(mode)
        .options(**_CSV_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
