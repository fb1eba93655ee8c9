"""Small helpers on DataFrames that the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns that bear one of ``names`` in any letter case."""
    taken = {name.lower() for name in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def add_columns(df: DataFrame, text_col: str, ddl: str,
                compute: Callable[[list[str | None]], list]) -> DataFrame:
    """``df`` with the columns of ``ddl``, which ``compute`` makes from a batch of texts.

    ``compute`` returns one array per column. Columns of ``df`` with those names are replaced.
    """
    added = StructType.fromDDL(ddl)
    kept = without(df, *added.names)
    schema = StructType([*kept.schema.fields, *added.fields])
    at = kept.columns.index(text_col)
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = compute(batch.column(at).to_pylist())
            new = [pa.array(v, type=field.type) for v, field in zip(values, arrow, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *arrow.names])

    return kept.mapInArrow(run, schema)


def sample_by_hash(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most ``rows`` ids of ``df``, the same ones on each run, whatever the partitioning."""
    return (df.select(id_col).where(F.col(id_col).isNotNull())
            .orderBy(F.xxhash64(F.col(id_col).cast("string")), id_col).limit(rows))
