"""How far the sources of a language differ in the terms they use.

Which terms are frequent enough to compare is found by iceberg refinement. The texts are read once, into
counts for each slice of documents. Terms are then told apart by a prefix of a few bytes, and by one twice
as long in each further level. A prefix that too few documents contain takes all its terms along; what
remains in the end are whole terms. So rare terms, most of any vocabulary, leave early and are never
counted by source.

A document counts once for a prefix, however many of its terms begin with it: it counts at the first of
them, in order of bytes. That makes the counts sums, which combine before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custodia.llm.groups import Scratch
from custodia.llm.words import NO_LETTER, word_spans

MIN_DOCS = 10          # documents of a language that must contain a term
TOP_TERMS = 10         # terms reported for each source
LEVEL = 8              # bytes of the first prefixes
SHARE = 1_000_000_000  # shares of terms are counted in this many parts
CELLS = 1 << 18        # sources times terms that one task compares
SLICE_BYTES = 12 << 20  # letters of the documents that are counted together; a longer document stays whole

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of whole texts: each word's text and length, and the words' letters, A-Z as a-z."""
    parts, size = [], 0
    for first, data, starts, ends, rows in word_spans(texts, NO_LETTER):
        parts.append((np.repeat(np.arange(first, first + len(rows) - 1), np.diff(rows)), ends - starts, LOWER[data[~NO_LETTER[data]]]))
        size += len(parts[-1][2])
        if size >= SLICE_BYTES:
            yield tuple(map(np.concatenate, zip(*parts, strict=True)))
            parts, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*parts, strict=True)))


def _numbered_terms(sizes: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The number of each word's term, and the terms in order of bytes."""
    edges = np.append(0, np.cumsum(sizes))
    words = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(edges), pa.py_buffer(letters)]).dictionary_encode()
    order = pc.array_sort_indices(words.dictionary).to_numpy()
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return rank[words.indices.to_numpy()], words.dictionary.take(pa.array(order))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For slices of documents: ``lang, term, docs, uses``. ``docs[k]`` is the number of documents in which no
    earlier term has the same prefix at level ``k``; ``uses`` holds the occurrences by source."""
    for batch in batches:
        lang, source = (batch.column(k).fill_null("").dictionary_encode() for k in (0, 1))
        in_lang, in_source = (x.indices.to_numpy().astype(np.int64) for x in (lang, source))
        for doc, sizes, letters in _slices(batch.column(2)):
            word, terms = _numbered_terms(sizes, letters)
            n = len(terms)
            at, term = np.divmod(np.unique(doc * n + word), n)
            key, row = np.unique(in_lang[at] * n + term, return_inverse=True)

            sizes = pc.binary_length(terms).to_numpy()
            levels = [LEVEL]
            while levels[-1] <= sizes.max():
                levels.append(2 * levels[-1])
            docs = np.empty((len(key), len(levels)), dtype=np.int64)
            for k, level in enumerate(levels):
                prefix = pc.binary_slice(terms, 0, level)
                number = np.append(0, np.cumsum(pc.not_equal(prefix[1:], prefix[:-1]).to_numpy(zero_copy_only=False)))[term]
                opens = np.append(True, (at[1:] != at[:-1]) | (number[1:] != number[:-1]))
                docs[:, k] = np.bincount(row, opens, len(key))
            needed = np.searchsorted(levels, sizes[key % n], "right") + 1

            used, uses = np.unique((in_lang[doc] * n + word) * len(source.dictionary) + in_source[doc], return_counts=True)
            sources = source.dictionary.take(pa.array(used % len(source.dictionary)))
            yield pa.record_batch({
                "lang": lang.dictionary.take(pa.array(key // n)),
                "term": terms.take(pa.array(key % n)).cast(pa.binary()),
                "docs": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(needed)).astype(np.int32)),
                                                 pa.array(docs[np.arange(len(levels)) < needed[:, None]])),
                "uses": pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(used // len(source.dictionary), np.append(key, key[-1] + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays([sources, pa.array(uses.astype(np.int64))], ["source", "n"]))})


def frequent_terms(counts: DataFrame, min_docs: int, scratch: Scratch) -> DataFrame:
    """``lang, term`` of the terms that at least ``min_docs`` documents of the language contain."""
    left, whole, level = counts.select("lang", "term", "docs"), [], LEVEL
    while True:
        prefixed = left.withColumn("prefix", F.expr(f"substring(term, 1, {level})"))
        frequent = scratch.write(prefixed.groupBy("lang", "prefix").agg(F.sum(F.get("docs", F.lit(len(whole)))).alias("n"))
                                 .where(F.col("n") >= min_docs).drop("n"), f"prefixes-{level}")
        whole.append(frequent.where(F.octet_length("prefix") < level).withColumnRenamed("prefix", "term"))
        longer = frequent.where(F.octet_length("prefix") == level)
        if longer.isEmpty():
            return reduce(DataFrame.unionByName, whole)
        rest = scratch.write(prefixed.where(F.octet_length("term") >= level).join(longer, ["lang", "prefix"], "left_semi")
                             .drop("prefix"), f"terms-{level}")
        scratch.drop(left)
        left, level = rest, 2 * level


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare(top: int):
    """Some terms of one language, in all its sources: each pair's difference, and each source's leading terms."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        spare, whole, p = (np.asarray(x) for x in (table["term"].is_null(), table["whole"], table["p"]))
        sources = table.filter(pa.array(spare & ~whole))["source"].combine_chunks()
        sources = sources.take(pc.array_sort_indices(sources))
        used = table.filter(pa.array(~spare))["term"].combine_chunks().dictionary_encode()
        column, terms = np.asarray(used.indices), used.dictionary
        row = np.asarray(pc.index_in(table["source"].combine_chunks(), sources).fill_null(-1)).copy()
        row[whole] = len(sources)  # the last row is the language
        share = np.zeros((len(sources) + 1, len(terms)), dtype=np.int64)
        share[row[spare]] = p[spare][:, None]
        given = np.zeros(share.shape, dtype=bool)
        share[row[~spare], column], given[row[~spare], column] = p[~spare], True

        parts, froms, items, values = [], [], [], []
        for a in range(len(sources)):
            sums = _difference(share[a], share[a + 1:-1]).sum(axis=1)
            others = np.arange(a + 1, len(sources))
            parts.append(np.full(2 * len(others), "pair", object))
            froms += [np.full(len(others), a), others]
            items.append(np.asarray(sources.take(pa.array(np.concatenate((others, np.full(len(others), a))))), dtype=object))
            values += [sums, sums]
            more = np.flatnonzero(given[a] & (share[a] > share[-1]))
            value = _difference(share[a, more], share[-1, more])
            if len(more) > top:  # ties with the last of the leading terms stay
                stay = value >= np.partition(value, len(value) - top)[len(value) - top]
                more, value = more[stay], value[stay]
            parts.append(np.full(len(more), "term", object))
            froms.append(np.full(len(more), a))
            items.append(np.array([x.decode() for x in terms.take(pa.array(more)).to_pylist()], dtype=object))
            values.append(value)
        froms = np.concatenate(froms)
        return pa.table({"lang": pa.repeat(table["lang"][0], len(froms)), "source": sources.take(pa.array(froms)),
                         "part": pa.array(np.concatenate(parts), pa.string()), "item": pa.array(np.concatenate(items), pa.string()),
                         "value": pa.array(np.concatenate(values))})
    return run


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source of a language differs from the others.

    Terms are runs of letters, all characters beyond ASCII among them; A-Z count as a-z. Those in at least
    ``min_docs`` rows of a language are compared by their smoothed shares ``p`` and ``q``: a term's difference is
    ``(p - q)^2 / (p + q)``, rounded down. Part ``pair`` has each other source of the language, with the sum over
    all terms; part ``term`` the ``top`` terms that the source uses more than the language does. Ranks go by
    falling value, ties by the item's bytes.

    ``docs`` has ``text, lang, source``; NULL is read as empty, other columns don't matter, and a repeated row
    counts again. A source without frequent terms is compared like any other; a language without any has
    differences of 0. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "source-terms")
    named = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = scratch.write(named.mapInArrow(
        _term_counts, "lang string, term binary, docs array<long>, uses array<struct<source: string, n: long>>"), "counts")
    kept = scratch.write(frequent_terms(counts, min_docs, scratch), "kept")
    uses = scratch.write(counts.join(kept, ["lang", "term"], "left_semi").select("lang", "term", F.inline("uses"))
                         .groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "uses")
    scratch.drop(counts)

    # The language as a whole is one more group, marked ``whole``.
    used = uses.withColumn("whole", F.lit(False)).unionByName(
        uses.groupBy("lang", "term").agg(F.sum("n").alias("n")).select("lang", F.lit("").alias("source"), "term", "n", F.lit(True).alias("whole")))
    sources = named.groupBy("lang", "source").agg(F.lit(False).alias("whole"))
    groups = sources.unionByName(sources.select("lang", F.lit("").alias("source"), F.lit(True).alias("whole")).distinct())
    langs = sources.groupBy("lang").agg(F.count("*").alias("sources")).join(
        kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").select(
        "lang", F.coalesce("terms", F.lit(0)).alias("terms"),
        F.expr(f"greatest(1, ceil(sources * coalesce(terms, 0) / {CELLS}))").alias("tasks"))
    key = ["lang", "source", "whole"]
    groups = scratch.write(groups.join(used.groupBy(*key).agg(F.sum("n").alias("all")), key, "left").join(langs, "lang").select(
        *key, "tasks", (F.coalesce("all", F.lit(0)) + 2 * F.col("terms")).alias("all")), "groups")
    share = f"1 + cast({SHARE} * cast({{}} + 2 AS decimal(20, 0)) div greatest(`all`, 1) AS long)"
    rows = used.join(groups, key).select(*key, "term", F.expr("pmod(xxhash64(term), tasks)").alias("task"), F.expr(share.format("n")).alias("p"))
    spare = groups.select(*key, F.lit(None).cast("binary").alias("term"), F.explode(F.expr("sequence(0L, tasks - 1)")).alias("task"),
                          F.expr(share.format("0")).alias("p"))
    found = rows.unionByName(spare).groupBy("lang", "task").applyInArrow(
        _compare(top), "lang string, source string, part string, item string, value long")
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The sources of all stored documents, compared within each language."""
    return source_divergence(spark.read.parquet(f"{tables}/documents.parquet"))
