"""Cast columns to a declared schema.

``conform`` fails the job on a value that does not fit its declared type,
instead of letting it become NULL, whatever the session's ANSI setting;
``conform_or_null`` turns such values into NULL, for inputs that are
quarantined elsewhere. Columns not declared
are dropped; declared columns missing from the input are an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _check(df: DataFrame, schema: T.StructType) -> None:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the input: {missing}")


def _strict(name: str, data_type: T.DataType):
    value = F.col(name)
    converted = value.try_cast(data_type)
    message = F.concat(F.lit(f"value of {name} does not convert to {data_type.simpleString()}: "),
                       value.cast("string"))
    return F.when(value.isNotNull() & converted.isNull(), F.raise_error(message).cast(data_type)).otherwise(converted)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns and cast them; a value that does not convert fails the job."""
    _check(df, schema)
    return df.select(*[_strict(f.name, f.dataType).alias(f.name) for f in schema.fields])


def conform_or_null(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns; values that do not convert become NULL."""
    _check(df, schema)
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
