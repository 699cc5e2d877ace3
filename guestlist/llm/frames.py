"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from guestlist.llm.arrays import BATCH_BYTES, slice_text_batch

BROADCAST_BYTES_KEY = "spark.guestlist.broadcastBytes"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters such as dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def nest_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that ``temp_cols`` can be added without name collisions."""
    row_struct = F.struct(*map(column, df.columns)).alias("row")
    return df.select(
        row_struct, *(expr.alias(name) for name, expr in temp_cols.items())
    )


def unnest_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Select the fields of the ``row`` struct plus ``result_cols``, which replace any fields of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns
            | {name.lower(): expr.alias(name) for name, expr in result_cols.items()}
        ).values()
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast join side. This setting never affects results."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 << 20)))


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized ``df`` if its size is at most ``spark.guestlist.broadcastBytes``.

    Larger DataFrames use a sort-merge join, planned so that adaptive query execution can split skewed keys.
    """
    total_bytes = df.agg(F.sum(F.lit(row_bytes).cast("long"))).first()[0] or 0
    return (
        F.broadcast(df)
        if total_bytes <= get_broadcast_threshold(df.sparkSession)
        else df.hint("rebalance").hint("merge")
    )


def hash_sample(df: DataFrame, key_col: str, limit: int, total_rows: int) -> DataFrame:
    """Sample the ``limit`` rows with the lowest key hashes, independent of partitioning.

    Expects ``df`` to have ``total_rows`` rows with distinct keys.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(key_col), 1) / float(1 << 63)
    # Without the filter, every partition would send its local top-k rows to the single task that merges them.
    return (
        df.where(normalized_hash <= (2 * limit + 100) / max(total_rows, 1))
        .orderBy(normalized_hash, key_col)
        .limit(limit)
    )


def prepare_udf_text(spark: SparkSession, name: str) -> Column:
    """Return a column as valid UTF-8 for a Python UDF, and set a small Arrow batch size if the session has none."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    return F.make_valid_utf8(column(name).cast("string"))


def map_texts(
    docs: DataFrame,
    text_col: str,
    schema: str,
    batch_fn: Callable[[pa.Array], Iterable],
) -> DataFrame:
    """Add the columns in ``schema`` to ``docs``. ``batch_fn`` maps a batch of texts to one array per column.

    Only the text is sent to Python, and no shuffle is needed. Output columns replace input columns of the same name.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_text_batch(texts):
                values = zip(batch_fn(texts[batch_slice]), arrow_fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(v, field.type) for v, field in values],
                    fields=arrow_fields,
                )

    output_names = {name.lower() for name in output_schema.names}
    passthrough_cols = [
        column(name) for name in docs.columns if name.lower() not in output_names
    ]
    # Wrap the UDF in a generator so it runs once, regardless of how downstream filters and projections use its fields.
    return docs.select(
        *passthrough_cols,
        F.inline(
            F.array(process_batches(prepare_udf_text(docs.sparkSession, text_col)))
        )
    )
