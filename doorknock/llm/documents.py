"""Shared helpers for corpus operators: document join keys and preserving input columns through joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, xxhash64

IDENTITY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def identity() -> Column:
    """Return the document join key: a struct of the document id and a hash of its text.

    The id alone may be null or duplicated. This struct is never null, and only duplicate rows share it. It is cast
    to the exact type it has when read back from storage; otherwise a join with a persisted copy would add an
    implicit cast and require an extra shuffle.
    """
    return struct("doc_id", xxhash64("text")).cast(IDENTITY_TYPE)


def nest_row(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_columns`` alongside it, avoiding name collisions."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unnest_row(nested_df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns nested by ``nest_row`` and append ``result_columns``, replacing any with the same name."""
    input_columns = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return nested_df.select(
        *(col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def seeded_fraction(salt: str, seed: int, value: Column | str) -> Column:
    """Hash the arguments to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(f"{salt} {seed}"), value), 11) / float(
        1 << 53
    )
