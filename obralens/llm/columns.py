"""Column expressions and small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def quoted(name: str) -> Column:
    """A column by its exact name, whatever characters that holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def others(df: DataFrame, *results: str) -> list[Column]:
    """The input columns that stay beside ``results``; a result replaces an input column of its name."""
    taken = {name.lower() for name in results}
    return [quoted(c) for c in df.columns if c.lower() not in taken]


def words(text: Column) -> Column:
    """The words of a text, in order; null and blank texts have none."""
    parts = F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+")
    return F.filter(parts, lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it.

    A plain column in the body of a ``transform`` or ``filter`` may be replaced
    by its whole expression and then computed again for every element.
    """
    return F.transform(F.array(value), body)[0]


def row_key(id_col: str, text_col: str) -> Column:
    """Names a row by its id and text, so that rows which repeat an id with another text stay apart."""
    return F.xxhash64(quoted(id_col), quoted(text_col))


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(quoted(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def hash_sample(rows: DataFrame, id_col: str, n: int) -> DataFrame:
    """The ids of ``n`` rows at the most, picked by the hash of the id and so the same in every run."""
    ids = rows.select(quoted(id_col).alias("id")).filter("id is not null")
    return ids.orderBy(F.xxhash64("id"), "id").limit(n)
