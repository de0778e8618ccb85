"""Distributed ordered scans: positions, running sums and previous rows in a
total order, without gathering the rows of any key into one task.

Rows are range-partitioned on the order (partition ids follow the order and
equal keys share a partition) and checkpointed, so the sampled ranges are
fixed for every later read. One small row per partition -- its row count,
sum or last row -- reaches the driver and turns into a small table of offsets,
which is joined back by partition id; each row then combines its place inside its own partition with its partition's offset.
No task holds more than one range, however the keys are skewed.

Orders are lists of column names, each ascending with NULL first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from fleet_exposure.session import ensure_checkpoint_dir

PART = "_part"


def _sort(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def range_ordered(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``order``, with its partition id, checkpointed."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *_sort(order)).withColumn(PART, F.spark_partition_id()).checkpoint()


def _with_part_values(ranged: DataFrame, rows: list[tuple], fields: Sequence[StructField]) -> DataFrame:
    """Add the columns ``fields`` from ``rows`` of (partition id, values...), one per partition at most."""
    schema = StructType([StructField(PART, IntegerType()), *fields])
    return ranged.join(F.broadcast(ranged.sparkSession.createDataFrame(rows, schema)), PART)


def numbered(df: DataFrame, out: str, first: int = 1) -> DataFrame:
    """Add ``out``: whole numbers from ``first`` on, each given to one row, in no particular order.

    Rows are numbered within their partitions, after the rows of the
    partitions before; nothing is shuffled or sorted.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # The upper bits of these ids hold the partition, the lower 33 the row's place in it.
    placed = df.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn(PART, F.shiftright("_place", 33).cast("int"))
    offsets, acc = [], first
    for part, n in sorted(placed.groupBy(PART).count().collect()):
        offsets.append((part, acc))
        acc += n
    rows = _with_part_values(placed, offsets, [StructField("_offset", LongType())])
    return rows.withColumn(out, F.col("_offset") + F.col("_place").bitwiseAND((1 << 33) - 1)).drop(PART, "_offset", "_place")


def exclusive_running_total(df: DataFrame, order: Sequence[str], value: str, out: str,
                            partitions: int | None = None) -> tuple[DataFrame, float]:
    """Add ``out``: the sum of ``value`` over all rows before each row in the
    total ``order``; also return the grand total."""
    ranged = range_ordered(df, order, partitions)
    totals = ranged.groupBy(PART).agg(F.sum(value).alias("_t")).collect()
    offsets, acc = [], 0.0
    for r in sorted(totals, key=lambda r: r[PART]):
        offsets.append((r[PART], acc))
        acc += r._t or 0.0
    within = Window.partitionBy(PART).orderBy(*_sort(order)).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(value).over(within), F.lit(0.0))
    rows = _with_part_values(ranged, offsets, [StructField("_offset", DoubleType())])
    return rows.withColumn(out, F.col("_offset") + before).drop(PART, "_offset"), acc


def with_position_and_previous(df: DataFrame, order: Sequence[str], carry: Sequence[str],
                               partitions: int | None = None) -> DataFrame:
    """Add ``_pos`` (1-based position in the total ``order``) and, for each
    column in ``carry``, ``_prev_<column>``: its value on the previous row
    (NULL on the first row).

    The previous row of a partition's first row is the last row of the
    nearest non-empty partition before it; each partition's last row is its
    ``max`` over a struct led by the order columns, which sorts as the order
    does (ascending, NULL first).
    """
    ranged = range_ordered(df, order, partitions)
    last_row = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c_{c}") for c in carry]))
    summary = ranged.groupBy(PART).agg(F.count(F.lit(1)).alias("_n"), last_row.alias("_last")).collect()
    parts: list[tuple] = []
    acc, last = 0, {}
    for r in sorted(summary, key=lambda r: r[PART]):
        parts.append((r[PART], acc, *[last.get(f"_c_{c}") for c in carry]))
        acc += r._n
        last = r._last.asDict()
    carried = [StructField(f"_before_{c}", df.schema[c].dataType) for c in carry]
    rows = _with_part_values(ranged, parts, [StructField("_offset", LongType()), *carried])
    w = Window.partitionBy(PART).orderBy(*_sort(order))
    first_in_part = F.row_number().over(w) == 1
    out = rows.withColumn("_pos", F.col("_offset") + F.row_number().over(w))
    for c in carry:
        out = out.withColumn(f"_prev_{c}", F.when(first_in_part, F.col(f"_before_{c}")).otherwise(F.lag(c).over(w)))
    return out.drop(PART, "_offset", *[f.name for f in carried])
