"""Profile the columns of a table: rows, nulls, distinct values and characters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

#: Longer values are compared by their SHA-256, so the shuffle does not carry long texts.
_WHOLE_BYTES = 64


def _value(name: str, kind: DataType) -> F.Column:
    """The value as bytes that are equal exactly where the values are."""
    column = F.col(name)
    if isinstance(kind, (StructType, ArrayType, MapType)):
        column = F.to_json(F.struct(column), {"ignoreNullFields": "false"})
    elif kind.typeName() in ("double", "float"):
        column = column + 0.0  # Minus zero equals zero.
    text = column.cast("string")
    value = F.when(F.octet_length(text) <= _WHOLE_BYTES, F.concat(F.lit("="), text)).otherwise(F.sha2(text, 256))
    return F.when(F.col(name).isNotNull(), value)


def column_profile(table: DataFrame) -> DataFrame:
    """One row per top-level column: column_name, n_rows, n_nulls, n_distinct and n_chars.

    ``n_distinct`` counts different values other than null, lists and structs as a whole. ``n_chars`` adds up the
    characters of a text column and is null for other types. All columns share one scan and one shuffle, and equal
    values are added up before it. A table without rows still has its columns.
    """
    def chars(field):
        return F.length(field.name).cast("long") if isinstance(field.dataType, StringType) else F.lit(None).cast("long")

    # Names may hold dots, so columns are renamed by position first.
    fields = table.schema.fields
    plain = table.toDF(*[f"c{i}" for i in range(len(fields))])
    cells = plain.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), _value(f.name, f.dataType).alias("value"), chars(f).alias("chars"))
        for i, f in enumerate(plain.schema.fields)])).alias("c")).select("c.*")
    values = cells.groupBy("i", "value").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
    counts = values.groupBy("i").agg(F.sum("n").alias("n_rows"), F.sum(F.when(F.isnull("value"), F.col("n")).otherwise(0)).alias("n_nulls"),
                                     F.count("value").alias("n_distinct"), F.sum("chars").alias("n_chars"))
    names = table.sparkSession.createDataFrame([(i, f.name, isinstance(f.dataType, StringType)) for i, f in enumerate(fields)],
                                               "i int, column_name string, is_text boolean")
    return (names.join(counts, "i", "left").fillna(0, ["n_rows", "n_nulls", "n_distinct"])
            .select("column_name", "n_rows", "n_nulls", "n_distinct", F.when(F.col("is_text"), F.coalesce("n_chars", F.lit(0))).alias("n_chars")))
