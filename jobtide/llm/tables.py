"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Working column names that no column of `df` uses (compared without case, as Spark does)."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def quoted(name: str) -> str:
    """A column name as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Partitions for `rows` rows: as many as the size asks for, and no fewer than the session's own setting."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))


def numbered(df: DataFrame, group: str, order: list[str], name: str, rows: int, rows_per_cell: int = 50_000) -> DataFrame:
    """`df` with a gapless number from 0 within each `group`, however large a group is.

    Rows are dealt into cells by a hash; they are numbered within a cell, and
    only the cells' counts are summed up over a group.  `rows` is the number
    of rows, `order` makes the numbering repeatable.
    """
    cell, start, inside = fresh(df, "cell", "start", "inside")
    dealt = df.withColumn(cell, F.pmod(F.xxhash64(F.lit(7), *order), F.lit(-(-max(rows, 1) // rows_per_cell))))
    counts = dealt.groupBy(group, cell).agg(F.count(F.lit(1)).alias(start))
    earlier = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn(start, F.coalesce(F.sum(start).over(earlier), F.lit(0)))
    own = Window.partitionBy(group, cell).orderBy(*order)
    joined = dealt.withColumn(inside, F.row_number().over(own) - 1).join(starts, [group, cell])
    return joined.select(*[F.col(quoted(c)) for c in df.columns], (F.col(inside) + F.col(start)).cast("long").alias(name))
