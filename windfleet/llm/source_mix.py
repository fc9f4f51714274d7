"""Mix sources to target weights by proportionate-fair (Pfair) scheduling.

Each source is cut into blocks of equal volume, in a shuffled order of its documents. The
mix is a sequence of slots, one block each. With a target share w, a source's k-th block is
released at slot floor((k - 1) / w) and due by slot ceil(k / w). Giving every slot to the
released block that is due earliest keeps each source within one block of its share of the
slots passed, at every point of the mix.

Releases and deadlines follow from the exact weights, however long the mix is. A source
that has ended needs no more slots, so the schedule has one step for each block there is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfleet.llm.tables import stored

SLICES = 1024


def _earliest_deadline_first(sources: Column, run: int) -> Column:
    """Runs of ``(slot, due, at, block)``: the slot of every block of ``sources(gap, blocks)``.

    ``at`` is the source's position. Runs of bounded length spare copying all slots at each step.
    """
    block = "struct<slot:bigint,due:bigint,at:int,block:bigint>"
    zero = F.lit(0).cast("long")
    total = F.aggregate(sources, zero, lambda n, source: n + source["blocks"])

    def step(state: Column, _: Column) -> Column:
        def waiting(source: Column, at: Column) -> Column:
            placed = F.get(state["placed"], at)
            slot = F.greatest(state["free"], F.floor(placed * source["gap"]))
            due = F.ceil((placed + 1) * source["gap"])
            return F.when(placed < source["blocks"], F.struct(slot.alias("slot"), due.alias("due"), at.alias("at"), (placed + 1).alias("block")))

        def place(first: Column) -> Column:
            placed = F.transform(state["placed"], lambda n, at: n + (at == first["at"]).cast("long"))
            return F.struct((first["slot"] + 1).alias("free"), placed.alias("placed"), F.array_append(state["slots"], first).alias("slots"))

        return F.get(F.transform(F.array(F.array_min(F.transform(sources, waiting))), place), 0)

    def next_run(state: Column, done: Column) -> Column:
        start = F.struct(state["free"].alias("free"), state["placed"].alias("placed"), F.array().cast(f"array<{block}>").alias("slots"))
        steps = F.sequence(done + 1, F.least(done + run, total))

        def close(end: Column) -> Column:
            return F.struct(end["free"].alias("free"), end["placed"].alias("placed"), F.array_append(state["runs"], end["slots"]).alias("runs"))

        return F.aggregate(steps, start, step, close)

    start = F.struct(zero.alias("free"), F.transform(sources, lambda _: zero).alias("placed"), F.array().cast(f"array<array<{block}>>").alias("runs"))
    return F.aggregate(F.sequence(zero, total - 1, F.lit(run).cast("long")), start, next_run, lambda state: state["runs"])


def schedule(weights: DataFrame, blocks: DataFrame, run: int = 1000) -> DataFrame:
    """``(source, block, slot)`` for all ``blocks(source, blocks)`` of sources with a weight above 0."""
    weights = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    gaps = weights.select("source", (F.sum("weight").over(Window.partitionBy()) / F.col("weight")).alias("gap"))
    row = gaps.join(blocks.where("blocks > 0"), "source").agg(F.sort_array(F.collect_list(F.struct("source", "gap", "blocks"))).alias("sources"))
    runs = row.where(F.size("sources") > 0).select("sources", F.explode(_earliest_deadline_first(F.col("sources"), run)).alias("run"))
    each = runs.select("sources.source", F.explode("run").alias("next"))
    return each.select(F.get("source", F.col("next.at")).alias("source"), "next.block", "next.slot")


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, block_chars: int = 100_000, period: int = 1000, flatten: float = 0.7
) -> DataFrame:
    """The rows of ``docs(doc_id, text, source)`` with their place in the mix; no row is dropped.

    ``weights(source, weight)`` gives the target weights; rows of other sources get a null
    slot and follow the mix. Without it, a source weighs its volume to the power
    ``flatten``, which lifts small sources. Adds ``mix_block`` (from 1 in each source),
    ``mix_slot`` (from 0) and ``mix_place`` (characters of the source before the row),
    replacing columns of these names; sorting by slot and place gives the mix. Where a
    source ends, its later slots stay empty or go to others that are due. A null source
    counts as the source '', and a text's volume is its characters and one more. Slots are
    computed in runs of ``period`` blocks, which does not change them. One task computes the
    whole schedule, some 10,000 blocks a second; give a corpus of many terabytes larger blocks.
    """
    docs = docs.drop("mix_block", "mix_slot", "mix_place")
    # Columns of this function's own start with more underscores than any of the input's.
    mark = "_" * (1 + max(len(c) - len(c.lstrip("_")) for c in docs.columns))
    origin, part, size, order, start = (mark + name for name in ("origin", "part", "size", "order", "start"))
    volume = F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).cast("long") + 1
    rows = docs.select("*", F.coalesce(F.col("source").cast("string"), F.lit("")).alias(origin), volume.alias(size))
    rows = rows.withColumn(order, F.xxhash64("doc_id", size)).withColumn(part, F.pmod(order, F.lit(SLICES)))
    totals = stored(rows.groupBy(origin, part).agg(F.sum(size).alias("total")), "volumes")
    before = F.sum("total").over(Window.partitionBy(origin).orderBy(part)) - F.col("total")
    inside = F.sum(size).over(Window.partitionBy(origin, part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.withColumn("mix_place", inside - F.col(size)).join(totals.select(origin, part, before.alias(start)), [origin, part])
    placed = placed.withColumn("mix_place", F.col(start) + F.col("mix_place"))
    placed = placed.withColumn("mix_block", F.floor(F.col("mix_place") / block_chars) + 1)

    if weights is None:
        weights = totals.groupBy(F.col(origin).alias("source")).agg(F.pow(F.sum("total"), F.lit(flatten)).alias("weight"))
    else:
        weights = weights.select(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.col("weight").cast("double"))
    blocks = totals.groupBy(F.col(origin).alias("source")).agg(F.ceil(F.sum("total") / block_chars).alias("blocks"))
    slots = stored(schedule(weights, blocks, period), "schedule").select(
        F.col("source").alias(origin), F.col("block").alias("mix_block"), F.col("slot").alias("mix_slot")
    )
    return placed.join(slots, [origin, "mix_block"], "left").select(*docs.columns, "mix_block", "mix_slot", "mix_place")
