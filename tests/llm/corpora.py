"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "words",
    "digest",
    "length",
    "node",
    "part",
    "spans",
    "Score",
    "odd.`name`",
)

LONG_TEXT = " ".join(f"w{i % 9973}x{i % 7}" for i in range(30_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "word",
    "ÉCOLE École\u00a0école \U0001f600 \0 end",
    "z" * 20_000,
    LONG_TEXT,
]
# The edge-case texts, plus a duplicate row, an id with two different texts, and a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    (1004, "word"),
    (1003, "another text"),
    (None, "without an id"),
]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame with three partitions from (id, text) pairs."""
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS` to ``df``, with its own name as a literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(
    rows: list, replaced: Iterable[str] = ()
) -> None:
    """Assert that the columns added by `with_conflicting_columns` are unchanged, except those in ``replaced``."""
    assert rows
    assert all(
        row[name] == name
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(replaced)
    )


def generate_text(
    rng: Random, num_words: int, syllables: str = "ka lo mi ne ru sa te vo"
) -> str:
    """Generate a text of random words, each made of one to four of the given syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
