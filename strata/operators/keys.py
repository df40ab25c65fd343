"""Gapless surrogate keys 1..N in a given order, computed without a global window.

`row_number()` over an unpartitioned window moves every row into one task.  This
operator numbers rows with the work spread over range partitions instead:

1. Identical rows are collapsed into (row, multiplicity) by an aggregation with
   map-side partial aggregation, so a row repeated many times cannot overload a task.
2. A row repeated more than `chunk_rows` times is split into chunks of at most
   `chunk_rows` copies, which the range partitioning spreads over tasks.
3. The chunks are range-partitioned and sorted by the full order (the requested
   order, then every remaining column, then the chunk index), expanded back into
   rows, and each row is tagged with its partition id and its position inside the
   partition.  This is written once as a table in the checkpoint folder, which
   cuts the lineage and fixes every row's partition and position.
4. One small row per partition (its row count) goes to the driver, which turns
   the counts into starting offsets.
5. A row's key is its partition's offset plus its position.

Only per-partition counts reach the driver; their number is the partition count.
The numbering is deterministic under task retries: after step 1 the rows are
distinct, so the sort order is total and a re-run task reproduces the same
positions, and the write commits exactly one attempt per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import write_once

_M = "__strata_copies"
_C = "__strata_chunk"
_N = "__strata_chunk_rows"
_J = "__strata_copy"
_P = "__strata_part"
_POS = "__strata_pos"

# monotonically_increasing_id() keeps the partition id above bit 33 and the
# position of the row inside its partition in the lower 33 bits.
_POSITION_BITS = 33


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]


def with_surrogate_key(df: DataFrame, order: Sequence[Column | str], name: str,
                       partitions: int | None = None, chunk_rows: int = 1_000_000) -> DataFrame:
    """Add column `name` numbering all rows 1..N, without gaps, in `order`.

    Ties under `order` are broken by the remaining columns ascending (NULL first),
    so the numbering is fully determined by the data and independent of how the
    input is partitioned.  Strings compare by code point.  Plain column names in
    `order` sort ascending with NULL first.

    `partitions` fixes the number of range partitions; by default it is
    `spark.sql.shuffle.partitions`, and adaptive execution may merge small ones.
    Runs its jobs when called (sampling the range boundaries, writing the tagged
    rows, counting rows per partition); the returned DataFrame reads the written
    rows with no shuffle.
    """
    cols = df.columns
    order_cols = _order_columns(order)
    named = {o for o in order if isinstance(o, str)}
    rest = [F.col(c).asc_nulls_first() for c in cols if c not in named]
    full_order = [*order_cols, *rest, F.col(_C).asc()]

    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_M))
    chunks = (copies
              .withColumn(_C, F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                   F.floor((F.col(_M) - 1) / chunk_rows).cast("bigint"))))
              .withColumn(_N, F.least(F.lit(chunk_rows).cast("bigint"), F.col(_M) - F.col(_C) * chunk_rows))
              .drop(_M))
    part = F.spark_partition_id().cast("bigint")
    # Without an explicit count, adaptive execution may merge adjacent ranges;
    # merged partitions are still contiguous ranges, and positions are taken after
    # the merge, in the same stage that writes them.
    ranged = (chunks.repartitionByRange(*full_order) if partitions is None
              else chunks.repartitionByRange(partitions, *full_order))
    tagged = (ranged.sortWithinPartitions(*full_order)
              .withColumn(_J, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(_N))))
              .withColumn(_P, part)
              .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(part, _POSITION_BITS))
              .select(*cols, _P, _POS))
    stored = write_once(tagged, "surrogate-keys")

    counts = stored.groupBy(_P).agg(F.count(F.lit(1)).alias(_N)).collect()
    per_part = {int(r[_P]): int(r[_N]) for r in counts}
    offsets, running = [], 0
    for p in range(max(per_part, default=0) + 1):
        offsets.append(running)
        running += per_part.get(p, 0)
    offset_lookup = F.array(*[F.lit(o).cast("bigint") for o in offsets])
    key = F.element_at(offset_lookup, (F.col(_P) + 1).cast("int")) + F.col(_POS) + 1
    return stored.select(key.alias(name), *cols)
