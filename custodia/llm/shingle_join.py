"""Documents whose word-shingle sets overlap almost entirely, by a size-aware join.

Two sets link when ``100 * |A & B| >= percent * |A | B|``. How a pair is found depends on the
size of its larger set:

* light (small) sets list their fixed-size subsets: the size is the overlap which two sets of
  such sizes need, so linked sets share a subset, and others don't;
* heavy (large) sets are cut into blocks by hash range, one more than the links' greatest
  difference can touch, and each block is put in an inverted list of the sets that hold exactly
  this block. Scanning the lists meets every linked pair, and lists stay short however common
  a single shingle is.

The boundary is the first size at which listing the subsets costs more than the lists. A pair is
a candidate when it shares as many blocks as its sizes demand, and every candidate is verified on
the sets themselves. A large group of near copies is not expanded into pairs: its members are first
compared with the few members they share most lists with, and after that only pairs that are still
in different groups are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custodia.llm.groups import Scratch, bound_batches, components
from custodia.llm.words import mix, shingle_sets

LIST_COST = 4      # scanning one list entry costs as much as writing this many subsets
SIZE_STEP = 1.4    # heavy sets of sizes within this factor are cut into as many blocks
BLOCK_SLACK = 1.25  # blocks for each shingle that linked sets can differ in; some stay empty
HUBS = 3           # members that each set is compared with before any other pair
SKETCH = ("bits_0", "bits_1", "bits_2", "bits_3")  # 64 parities each


def needed_overlap(a: int, b: int, percent: int) -> int:
    """Least intersection of linked sets of sizes ``a`` and ``b``."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(size: int, percent: int) -> range:
    """Sizes that a linked set can have."""
    return range(-(-percent * size // 100), 100 * size // percent + 1)


def most_different(largest: int, percent: int) -> int:
    """Most shingles that only one of two linked sets up to this size has."""
    return 2 * largest * (100 - percent) // (100 + percent)


def block_count(largest: int, percent: int) -> int:
    """Blocks that leave several equal ones between linked sets up to this size."""
    return int(BLOCK_SLACK * most_different(largest, percent)) + 3


@lru_cache(maxsize=None)
def boundary(percent: int) -> int:
    """The largest size whose sets list subsets: beyond it inverted lists cost less."""
    size = 1
    while True:
        overlaps = {needed_overlap(size, other, percent) for other in partner_sizes(size, percent)}
        if sum(comb(size, k) for k in overlaps if k <= size) > LIST_COST * block_count(size, percent):
            return size - 1
        size += 1


@lru_cache(maxsize=None)
def size_classes(percent: int, size: int) -> tuple[tuple[int, int, int], ...]:
    """``(class, blocks, most different shingles)`` of every class that the larger set of a heavy pair can fall in when
    one of its sets has ``size``."""
    light, found = boundary(percent), []
    low, k = light + 1, 0
    while low <= 100 * size // percent:
        high = max(low, int(low * SIZE_STEP))
        if high >= size:
            found.append((k, block_count(high, percent), most_different(high, percent)))
        low, k = high + 1, k + 1
    return tuple(found)


@lru_cache(maxsize=None)
def _block_edges(blocks: int) -> np.ndarray:
    return np.array([(i << 64) // blocks for i in range(1, blocks)], dtype=np.uint64)


def join_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Keys of which linked sets share at least one, and the number of blocks that a heavy set
    fills in its own size class (light sets: 0). ``shingles``: sorted distinct hashes.

    Sets that differ in ``d`` shingles share at least as many filled blocks as the larger one
    fills, less ``d``. Empty blocks are only keys of sets that fill too few for this.
    """
    size, light, keys, own = len(shingles), boundary(percent), [], 0
    if not size:
        return shingles, 0
    if size <= light:
        for k in sorted({needed_overlap(size, other, percent) for other in partner_sizes(size, percent)
                         if other <= light}):
            if k <= size:
                picks = np.array(list(combinations(range(size), k)), dtype=np.int64)
                keys.append(mix(mix(shingles[picks]).sum(axis=1, dtype=np.uint64) + np.uint64(k)))
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    for place, (group, blocks, different) in enumerate(size_classes(percent, size)):
        at = np.concatenate(([0], np.searchsorted(shingles, _block_edges(blocks)), [size]))
        names = np.arange(blocks, dtype=np.uint64) + np.uint64((group + 1) << 32)
        made = mix(sums[at[1:]] - sums[at[:-1]] + mix(names))
        filled = at[1:] > at[:-1]
        if place == 0 and size > light:
            own = int(filled.sum())
        keys.append(made[filled] if filled.sum() > different else made)
    return np.concatenate(keys), own


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls in each of 256 bins, as four integers. Two sets differ
    in at least as many shingles as in bits."""
    odd = np.bincount((shingles & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys, own, bits = [], [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                prints.append((int(mix(s).sum(dtype=np.uint64)), int(mix(s + np.uint64(1)).sum(dtype=np.uint64))))
                made, filled = join_keys(s, percent)
                keys.append(made.view(np.int64))
                own.append(filled)
                bits.append(parities(s))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            p = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(p[:, 0].copy()),
                                   pa.array(p[:, 1].copy()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                                   pa.array(own, pa.int64()),
                                   *map(pa.array, np.array(bits, dtype=np.int64).reshape(-1, 4).T.copy())],
                                  names=["doc_id", "n_shingles", "print_a", "print_b", "keys", "filled", *SKETCH])
    return run


def _sets(width: int):
    """The whole shingle set of each text, as sorted hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), width))
            flat = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names=["doc_id", "shingles"])
    return run


def _side(sizes: DataFrame, side: str) -> DataFrame:
    return sizes.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in sizes.columns if c != "doc_id"))


def _most_apart(percent: int) -> str:
    """SQL: most shingles that only one of the sets ``a`` and ``b`` has, if they are linked."""
    return f"(n_a + n_b - 2 * ceil({percent} * (n_a + n_b) / {100 + percent}))"


def _may_link(percent: int) -> str:
    """SQL: whether sizes and parities of ``a`` and ``b`` allow a link. Ids with several texts always may."""
    bits = " + ".join(f"bit_count({c}_a ^ {c}_b)" for c in SKETCH)
    return (f"least(filled_a, filled_b) < 0 or (abs(n_a - n_b) <= {_most_apart(percent)} "
            f"and {bits} <= {_most_apart(percent)})")


def _open_pairs(lists: DataFrame, grouped: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``a, b``: members of different groups that meet in as many lists as a link demands.

    In each list the members outside its largest group meet all others, so that a list of one
    large group and few other sets costs no more than its length for each of these.
    """
    member = lists.select("key", "doc_id").join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("label"))
    mains = (member.groupBy("key", "label").agg(F.count("*").alias("n")).groupBy("key")
             .agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("groups"))
             .where("groups > 1").drop("groups"))
    member = member.join(mains, "key").join(sizes, "doc_id").withColumn("outer", F.expr("label != main")).drop("main")
    left, right = _side(member, "a"), _side(member, "b")
    met = left.where("outer_a").join(right, F.expr("key_a = key_b")).where(
        f"label_a != label_b and (not outer_b or a < b) and ({_may_link(percent)})")
    larger = "if(n_a > n_b, filled_a, filled_b)"
    # A pair can meet either way round, as its members are in the largest group of different lists.
    return (met.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.count("*").alias("shared"), F.expr(f"min({larger} - {_most_apart(percent)})").alias("demand"),
                 F.expr("min(least(filled_a, filled_b)) < 0").alias("several"))
            .where("several or shared >= demand").select("a", "b"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``, other
    columns are ignored).

    Words are runs of characters other than ASCII white space, A-Z lower-cased. A text with fewer
    than ``width`` words has its whole word sequence as its one shingle. A NULL, empty or blank
    text has size 0 and links with nothing. ``component_id`` is the smallest ``doc_id`` that links
    lead to, itself included. Rows with equal ids count as one document for links; each row is
    returned. An empty table gives an empty result.
    """
    bound_batches(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "shingle-join", tidy=True)
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = scratch.write(docs.mapInArrow(
        _signatures(width, percent), f"doc_id {id_type}, n_shingles long, print_a long, print_b long, "
        "keys array<long>, filled long, " + ", ".join(f"{c} long" for c in SKETCH)), "signatures")

    filled = signed.where("n_shingles > 0")
    classes = scratch.write(filled.groupBy("print_a", "print_b", "n_shingles").agg(F.min("doc_id").alias("first"),
                                                                                   F.count("*").alias("copies")), "classes")
    listed = (signed.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
              .select("doc_id", F.explode("keys").alias("key")))
    # Lists of one set are dropped at once; what stays is small.
    whole = Window.partitionBy("key")
    lists = scratch.write(listed.withColumn("hub", F.min("doc_id").over(whole)).withColumn("last", F.max("doc_id").over(whole))
                          .where("hub != last").drop("last"), "lists")
    # An id with several texts has no one size: its pairs are all verified.
    sizes = signed.groupBy("doc_id").agg(F.min("n_shingles").alias("n"), F.when(
        F.min(F.struct("print_a", "print_b")) == F.max(F.struct("print_a", "print_b")), F.min("filled")).otherwise(-1).alias("filled"),
        *(F.min(c).alias(c) for c in SKETCH))

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        pairs = scratch.write(pairs.select("a", "b"), f"{name}-pairs")
        # Few texts are in a pair; only their sets are made again, whole.
        sets = scratch.write(docs.join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi")
                             .mapInArrow(_sets(width), f"doc_id {id_type}, shingles array<long>").where("size(shingles) > 0"), f"{name}-sets")
        full = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
                .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
        # Sets are compared row by row where they were joined: batches of pairs of whole sets would take much memory.
        both = F.size(F.array_intersect("x", "y"))
        links = scratch.write(full.where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"), f"{name}-links")
        scratch.drop(pairs, sets)
        return links

    near = Window.partitionBy("b").orderBy(F.desc("shared"), "a")
    first = (lists.where("hub != doc_id").groupBy(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
             .agg(F.count("*").alias("shared")).withColumn("place", F.row_number().over(near)).where(F.col("place") <= HUBS))
    first = first.join(_side(sizes, "a"), "a").join(_side(sizes, "b"), "b").where(_may_link(percent))
    links = verified(first, "first")
    grouped = scratch.write(components(links, scratch), "first-groups")
    rest = verified(_open_pairs(lists, grouped, sizes, percent), "other")
    grouped = scratch.write(components(links.unionByName(rest), scratch), "components")
    scratch.drop(lists)

    named = classes.join(grouped.withColumnRenamed("node", "first"), "first", "left").select(
        "print_a", "print_b", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    out = signed.drop("keys", "filled", *SKETCH).join(named, ["print_a", "print_b", "n_shingles"], "left")
    out = scratch.write(out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")), "groups")
    scratch.drop_others(out)
    return out


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of ``documents`` that share at least 90 % of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"), width=3, percent=90)
