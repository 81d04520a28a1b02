"""Enforce a declared schema by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmart.functions.cells import convert


def conform_to_schema(
    df: DataFrame, schema: StructType, *, allow_missing: bool = False
) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Values that cannot be cast become null.

    A missing column raises ``ValueError`` unless ``allow_missing`` is set, in which case it is filled with nulls.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    columns = []
    for field in schema:
        if source_types.get(field.name) == field.dataType:
            columns.append(field.name)
        elif field.name in source_types:
            columns.append(
                convert(
                    F.col(field.name), source_types[field.name], field.dataType
                ).alias(field.name)
            )
        elif allow_missing:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(
                f"Column {field.name} is missing; the rows have {', '.join(source_types)}."
            )
    return df.select(*columns)
