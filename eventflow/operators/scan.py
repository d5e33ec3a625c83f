"""Running aggregates per key along an order, spread over (key, order range) tasks.

A window partitioned by key alone would put every row of a hot key in one
task.  ``keyed_scan`` computes each aggregate inside (key, bucket)
partitions, where the buckets are ranges of the order with about as many rows
each, then adds what all earlier buckets of the key contribute.  So no task's
share grows with the rows of one key.
The per-bucket summary has one row per (key, bucket), far fewer than rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.watermark import range_buckets


def _key_columns(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Non-NULL stand-ins for the keys: a filled value and a NULL flag per key.

    Partitioning the windows and joining the summary on these same columns
    keeps a NULL key as one group and lets the join reuse the window's
    partitioning instead of shuffling the rows again.
    """
    from pyspark.sql.types import BooleanType, NumericType, StringType

    cols = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        if isinstance(dtype, StringType):
            filler = F.lit("")
        elif isinstance(dtype, NumericType):
            filler = F.lit(0).cast(dtype)
        elif isinstance(dtype, BooleanType):
            filler = F.lit(False)
        else:
            filler = F.lit(0).cast(dtype)
        df = df.withColumn(f"_kv{i}", F.coalesce(F.col(k), filler)).withColumn(f"_kn{i}", F.col(k).isNull())
        cols += [f"_kv{i}", f"_kn{i}"]
    return df, cols


def keyed_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column | None = None,
    count: str | None = None,
    sums: dict[str, Column] | None = None,
    maxes: dict[str, Column] | None = None,
    previous: dict[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates per ``keys`` along ``order`` (inclusive of the row).

    ``bucket`` must never decrease along ``order`` within a key; by default it is
    a range of the first order column that holds its share of all rows.  ``count``
    names a 1-based row number; ``sums`` and ``maxes`` map output names to
    expressions; ``previous`` maps output names to expressions evaluated on
    the key's previous row (NULL for its first row).
    """
    sums, maxes, previous = sums or {}, maxes or {}, previous or {}
    if bucket is None:
        df = range_buckets(df, order[0]).withColumnRenamed("_range_bucket", "_sb")
    else:
        df = df.withColumn("_sb", bucket)
    data, kcols = _key_columns(df, keys)
    for name, expr in {**sums, **maxes}.items():
        data = data.withColumn("_v_" + name, expr)
    if previous:
        data = data.withColumn("_prev_src", F.struct(*[e.alias(n) for n, e in previous.items()]))
    w = Window.partitionBy(*kcols, "_sb").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = data
    if count:
        local = local.withColumn("_c_local", F.count(F.lit(1)).over(upto))
    for name in sums:
        local = local.withColumn("_s_local_" + name, F.sum("_v_" + name).over(upto))
    for name in maxes:
        local = local.withColumn("_m_local_" + name, F.max("_v_" + name).over(upto))
    if previous:
        local = local.withColumn("_p_local", F.lag("_prev_src").over(w))

    aggs = [F.count(F.lit(1)).alias("_bc")]
    aggs += [F.sum("_v_" + n).alias("_bs_" + n) for n in sums]
    aggs += [F.max("_v_" + n).alias("_bm_" + n) for n in maxes]
    if previous:
        aggs.append(F.max_by("_prev_src", F.struct(*order)).alias("_blast"))
    summary = data.groupBy(*kcols, "_sb").agg(*aggs)
    ws = Window.partitionBy(*kcols).orderBy("_sb")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    cols = [*kcols, "_sb", F.sum("_bc").over(before).alias("_c_before")]
    cols += [F.sum("_bs_" + n).over(before).alias("_s_before_" + n) for n in sums]
    cols += [F.max("_bm_" + n).over(before).alias("_m_before_" + n) for n in maxes]
    if previous:
        cols.append(F.lag("_blast").over(ws).alias("_p_before"))
    prior = summary.select(*cols)

    out = local.join(prior, [*kcols, "_sb"], "inner")
    if count:
        out = out.withColumn(count, F.coalesce(F.col("_c_before"), F.lit(0)) + F.col("_c_local"))
    for name in sums:
        before_sum = F.col("_s_before_" + name)
        local_sum = F.col("_s_local_" + name)
        out = out.withColumn(
            name, F.when(before_sum.isNull(), local_sum).when(local_sum.isNull(), before_sum).otherwise(before_sum + local_sum)
        )
    for name in maxes:
        out = out.withColumn(name, F.greatest(F.col("_m_local_" + name), F.col("_m_before_" + name)))
    if previous:
        prev = F.coalesce(F.col("_p_local"), F.col("_p_before"))
        for name in previous:
            out = out.withColumn(name, prev[name])
    drop = [c for c in out.columns if c.startswith(("_sb", "_v_", "_c_", "_s_", "_m_", "_p_", "_prev_src", "_kv", "_kn"))]
    return out.drop(*drop)
