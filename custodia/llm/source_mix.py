"""A training mix of several sources at target weights, evenly interleaved.

The mix is a sequence of slots. Slot ``t`` belongs to the source whose share of the cumulative
targets holds the golden-ratio point ``frac(t * phi)``: such points spread so evenly that every
stretch of the mix has each source near its share. A source's documents, shuffled by hash, form a
line of words that is cut into equal blocks, and the source's k-th slot takes its k-th block. A
source whose target exceeds its size goes through its line again.

Ranks and running word counts are taken per stretch first and then across stretches, so a source
that holds most rows is spread over all tasks. Nothing depends on row order: reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custodia.llm.groups import Scratch
from custodia.llm.line_dedup import single_rows

WEIGHTS = (3, 1, 2)   # of the sources in code-point order, repeating
SHARE = 1.5           # words of the mix for each word there is
PASSES = 2            # times that a document can be used
BLOCK_WORDS = 1024
STRETCH = 4096        # slots, and likewise parts of a source's line, that one window holds
CELLS = 1024          # of [0, 1), to look a point's source up by equality
GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, passes=PASSES) -> DataFrame:
    """Targets of sources (``source, source_size``): ``place`` (from 0, by code point, NULL last) and
    ``target`` words.

    Targets are proportional to the weights, but stop at ``passes`` times the source's size; what
    is cut off goes to the others by weight. All sources below their limit get the same number of
    words for each unit of weight: the level at which the targets add up.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    placed = (sizes.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
              .withColumn("weight", weight.cast("double")).withColumn("most", passes * F.col("source_size").cast("double")))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "place")
    full = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = share * F.sum("source_size").over(Window.partitionBy())
    level = placed.withColumn("level", (total - full) / open_weight)
    level = level.withColumn("level", F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level")))
                             .over(Window.partitionBy()))
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return level.select("source", "source_size", "place", target.alias("target"))


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``slot, place, turn``: the source of every slot of the mix, and the how-many-th of its slots
    this is, from 0. Every source with a target has a slot."""
    spark = targets.sparkSession
    wanted = targets.where("round(target) > 0")
    total = wanted.agg(F.sum("target")).first()[0] or 0
    slots = int(-(-total // block_words))
    upto = F.sum("target").over(Window.orderBy("place")) / total if total else F.lit(0.0)
    shares = (wanted.withColumn("high", upto).withColumn("low", F.lag("high", 1, 0.0).over(Window.orderBy("place")))
              .withColumn("high", F.when(F.lead("place").over(Window.orderBy("place")).isNull(), 2.0).otherwise(F.col("high")))
              .select("place", "low", "high", F.explode(F.expr(
                  f"sequence(int(low * {CELLS}), least({CELLS - 1}, int(high * {CELLS})))")).alias("cell")))
    points = spark.range(slots).select(F.col("id").alias("slot"), F.expr(f"(id + 0.5D) * {GOLDEN}D % 1").alias("point"))
    dealt = (points.withColumn("cell", F.expr(f"int(point * {CELLS})")).join(shares, "cell")
             .where("point >= low AND point < high").select("slot", "place", F.expr(f"slot div {STRETCH}").alias("stretch")))
    missed = wanted.select("place").join(dealt.select("place").distinct(), "place", "left_anti").select(
        (F.lit(slots) + F.col("place")).alias("slot"), "place", F.lit(-1).cast("long").alias("stretch"))
    dealt = dealt.unionByName(missed)
    before = dealt.groupBy("place", "stretch").agg(F.count("*").alias("n")).select("place", "stretch", F.coalesce(F.sum("n").over(
        Window.partitionBy("place").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    turn = F.row_number().over(Window.partitionBy("place", "stretch").orderBy("slot")) - 1
    return (dealt.withColumn("turn", turn).join(before, ["place", "stretch"])
            .select("slot", "place", (F.col("turn") + F.col("before")).alias("turn")))


def mix_sources(docs: DataFrame, scratch: Scratch, weights=WEIGHTS, share=SHARE, passes=PASSES,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The documents on their sources' lines, and the mix.

    ``docs`` has ``doc_id, text, source``; other columns are ignored. The first table has a row per
    row of ``docs``: ``doc_id, size`` (words, 0 for a NULL text), ``source_size, target, place, line_start``;
    rows of size over 0 differ in (place, line_start). The second has the pieces that the slots take:
    ``slot, place, line_start, pass`` (from 0), ``first_word, words``. Repeated rows count as separate
    documents. Texts without words are never taken.
    """
    sized = scratch.write(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = scratch.write(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share,
                                           passes), "targets")
    named = targets.withColumnRenamed("source", "_source")
    placed = (sized.join(named, sized["source"].eqNullSafe(named["_source"])).drop("_source", "source")
              .withColumn("at", F.xxhash64("doc_id")).withColumn("part", F.expr(f"pmod(at, {STRETCH})")))
    order = Window.partitionBy("place", "part").orderBy("at", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("place", "part").agg(F.sum("size").alias("n")).select("place", "part", F.coalesce(F.sum("n").over(
        Window.partitionBy("place").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    lines = placed.withColumn("inside", F.coalesce(F.sum("size").over(order), F.lit(0))).join(parts, ["place", "part"])
    lines = scratch.write(lines.select("doc_id", "size", "source_size", "target", "place",
                                       (F.col("inside") + F.col("before")).alias("line_start")), "lines")

    slots = scratch.write(slot_schedule(targets, block_words), "slots")
    blocks = slots.groupBy("place").agg(F.count("*").alias("blocks"))
    used = (lines.where("size > 0").join(blocks, "place").withColumn("end", F.expr("bigint(round(target))"))
            .withColumn("block", F.expr("(end + blocks - 1) div blocks"))
            .withColumn("pass", F.explode(F.array(*map(F.lit, range(passes)))))
            .withColumn("start", F.col("pass") * F.col("source_size") + F.col("line_start")).where("start < end")
            .withColumn("stop", F.least(F.col("start") + F.col("size"), "end"))
            .withColumn("turn", F.explode(F.expr("sequence(start div block, (stop - 1) div block)")))
            .withColumn("from", F.greatest("start", F.col("turn") * F.col("block"))))
    pieces = used.join(slots, ["place", "turn"]).select(
        "slot", "place", "line_start", "pass", (F.col("from") - F.col("start")).alias("first_word"),
        (F.least("stop", (F.col("turn") + 1) * F.col("block")) - F.col("from")).alias("words"))
    return lines, pieces


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix uses, with all their columns: a document comes once for each pass in
    which the mix takes more than half of its words, whole. Repeated rows count as separate documents.
    Rows are in the order of the mix, by the first slot that takes from them."""
    key = F.xxhash64("doc_id", "source", "text").alias("doc_id")
    lines, pieces = mix_sources(docs.select(key, "source", "text"), Scratch(docs.sparkSession, "source-mix"))
    used = pieces.groupBy("place", "line_start", "pass").agg(F.sum("words").alias("taken"), F.min("slot").alias("slot"))
    times = lines.where("size > 0").join(used, ["place", "line_start"]).where("2 * taken > size").select("doc_id", "slot")
    rows = single_rows(docs.select(key, F.struct(*docs.columns).alias("row")))
    return rows.join(times, "doc_id").orderBy("slot").select("row.*")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the mix takes."""
    lines, pieces = mix_sources(spark.read.parquet(f"{tables}/documents.parquet"), Scratch(spark, "source-mix"))
    taken = pieces.groupBy("place", "line_start").agg(F.sum("words").alias("taken")).withColumn("filled", F.lit(True))
    return (lines.withColumn("filled", F.col("size") > 0).join(taken, ["place", "line_start", "filled"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
