"""Removal of repeated and nearly repeated lines across a corpus, in DataFrame operations only.

A line is the set of its five-word sequences; a shorter line is one sequence. It goes when an earlier
line (by ``doc_id``, then line number) has a Jaccard similarity of at least ``percent`` / 100 with it.
The join is exact: each line's sequences are put in one order, rare ones first, and two lines that similar
share one of their first. Only these are hashed for every line. Lines that share one get a parity of all
their sequences, which with the lines' sizes rules out nearly all other pairs before any pair is written.

Equal lines are reduced to their first one by a partial minimum. A line that very many lines
resemble is not paired with all of them: candidates are tried in growing steps, the earliest lines
of a list first, and a line that has found its match takes no part in later steps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custodia.llm.groups import Scratch

WIDTH = 5                  # words of a sequence
PARITIES = 4               # parities of 64 bits for each line
MARKS = 1 << 24            # bits of a filter on documents or lines
STEPS = (0, 8, 128)        # places in a list at which each step of the search starts
SPACES = "\t\x0b\x0c\r"    # white space inside a line, besides the space

BLANK = f"trim(LEADING ' {SPACES}' FROM x) = ''"
SPACED = reduce(lambda text, space: f"replace({text}, '{space}', ' ')", SPACES, "x")  # far faster than translate()
WORDS = f"array_remove(split({SPACED}, ' '), '')"
ID = ["unnamed", "doc_id", "version"]  # of a document, in the corpus's order


def document_id(docs: DataFrame) -> list[Column]:
    """The columns ``ID``, never NULL. Documents without a ``doc_id`` come last. Different texts under one
    ``doc_id``, or under none, are told apart by a hash."""
    return [F.isnull("doc_id").alias("unnamed"), F.coalesce("doc_id", F.lit(0).cast(docs.schema["doc_id"].dataType)).alias("doc_id"),
            F.xxhash64("text").alias("version")]


def with_one(docs: DataFrame, one_row: DataFrame) -> DataFrame:
    """``docs`` with the columns of a table of one row, whose size must be bounded."""
    return docs.withColumn("one", F.lit(1)).join(F.broadcast(one_row.withColumn("one", F.lit(1))), "one").drop("one")


def likely_in(docs: DataFrame, ids: DataFrame, inside: bool = True, by: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose columns ``by`` may be in ``ids`` (never missing one that is), or the others.

    A bitmap of fixed size decides, so the texts of most other documents need no shuffle.
    """
    at = f"(xxhash64({by}) & {MARKS - 1})"
    words = ids.groupBy(F.expr(f"{at} div 64").alias("id")).agg(F.bit_or(F.expr(f"shiftleft(1L, int({at} % 64))")).alias("bits"))
    marks = (docs.sparkSession.range(MARKS // 64).join(words, "id", "left")
             .agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("all"))
             .select(F.col("all.bits").alias("marks")))
    return with_one(docs, marks).where(f"getbit(marks[int({at} div 64)], int({at} % 64)) = {int(inside)}").drop("marks")


def single_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, row`` with one row for each ``doc_id``, which must not be NULL."""
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    return likely_in(docs, repeated, False).unionByName(likely_in(docs, repeated).dropDuplicates(["doc_id"]))


def line_prefixes(docs: DataFrame, percent: int) -> DataFrame:
    """``ID, line, print, prefix`` of every line that has words: its number from 0, a hash of its text, and
    its first sequences in an order in which similar lines share one of them.

    Any order does. This one sorts sequences by a hash of their first word, shifted so that long words, which are
    rare in most languages, tend to come first. So the first ``n`` begin with one of the line's first ``n`` words,
    and no others need a hash.
    """
    low, none = (1 << 41) - 1, (1 << 63) - 1
    lines = (docs.select(*ID, F.posexplode(F.split("text", "\n")).alias("line", "x")).where(f"NOT {BLANK}")
             .select(*ID, "line", F.struct(F.xxhash64("x"), F.hash("x")).alias("print"),
                     F.expr(f"transform({WORDS}, w -> shiftrightunsigned(xxhash64(w), octet_length(w)))").alias("words"))
             .withColumn("starts", F.expr(f"slice(words, 1, greatest(size(words) - {WIDTH - 1}, 1))"))
             .withColumn("n", F.expr(f"size(starts) - ({percent} * size(starts) + 99) div 100 + 1")))
    # Exploding one element keeps the last word out of the function below, which would find it again for each word.
    last = f"array(element_at(slice(sort_array(array_distinct(starts)), 1, int(n)), -1) | {low})"
    following = ", ".join(f"get(words, i + {k})" for k in range(1, WIDTH))
    first = f"transform(starts, (x, i) -> IF(x <= last, (x & {~low}) | (xxhash64(x, {following}) & {low}), {none}))"
    return lines.select("*", F.explode(F.expr(last)).alias("last")).select(
        *ID, "line", "print", F.expr(f"slice(array_remove(sort_array(array_distinct({first})), {none}), 1, int(n))").alias("prefix"))


def line_sequences(lines: DataFrame) -> DataFrame:
    """``ID, line, words`` for lines ``x``: the hashes of their distinct word sequences."""
    following = ", ".join(f"words[i + {k}]" for k in range(1, WIDTH))
    return (lines.select(*ID, "line", F.expr(f"transform({WORDS}, w -> xxhash64(w))").alias("words"))
            .select(*ID, "line", F.expr(f"""CASE WHEN size(words) < {WIDTH} THEN array(xxhash64(words)) ELSE
                array_distinct(transform(slice(words, 1, greatest(size(words) - {WIDTH - 1}, 0)), (x, i) -> xxhash64(x, {following}))) END""")
                    .alias("words")))


def line_parities(sequences: DataFrame) -> DataFrame:
    """``ID, line, size, parity0, ...``: how many different sequences a line has, and for each class of
    sequences whether it has an odd number of them."""
    bit = "shiftleft(1L, int(x & 63))"
    single = sequences.withColumn("row", F.monotonically_increasing_id())  # a document can have copies under its own id
    return single.select("row", *ID, "line", F.explode("words").alias("x")).groupBy("row", *ID, "line").agg(
        F.count("*").alias("size"),
        *[F.expr(f"bit_xor(IF(shiftright(x, 6) & {PARITIES - 1} = {k}, {bit}, 0L))").alias(f"parity{k}") for k in range(PARITIES)]
    ).drop("row").dropDuplicates([*ID, "line"])


def kept_lines(docs: DataFrame, percent: int = 80, scratch: Scratch | None = None) -> DataFrame:
    """``ID`` and ``line`` of every line with words that no earlier line resembles."""
    scratch = scratch or Scratch(docs.sparkSession, "line-dedup", tidy=True)
    docs = docs.select(*document_id(docs), "text")
    first = line_prefixes(docs, percent).groupBy("print").agg(
        F.min(F.struct(*ID, "line", "prefix")).alias("x")).select("x.*")
    listed = first.select(*ID, "line", F.posexplode("prefix").alias("at", "word"))
    order = Window.partitionBy("word").orderBy(*ID, "line")
    # Lists of one line go, but for each line's first entry, which stands for the line itself.
    listed = (listed.withColumn("place", F.row_number().over(order) - 1).withColumn("more", F.lead("line").over(order).isNotNull())
              .withColumn("open", F.expr("place > 0 OR more")).where("open OR at = 0").drop("more"))
    entries = scratch.write(listed, "lists")
    first, listed = entries.where("at = 0").select(*ID, "line"), entries.where("open").drop("open")
    wanted = scratch.write(listed.select(*ID, "line").distinct(), "candidates")
    texts = (likely_in(docs, wanted).select(*ID, F.posexplode(F.split("text", "\n")).alias("line", "x"))
             .join(wanted, [*ID, "line"], "left_semi"))
    texts = scratch.write(line_sequences(texts), "texts")
    listed = scratch.write(listed.join(line_parities(texts), [*ID, "line"]), "sized")

    # Each sequence that only one of two lines has changes one bit of their parities at most. Those before their
    # first common one are such sequences, too.
    odd = " + ".join(f"bit_count(a.parity{k} ^ b.parity{k})" for k in range(PARITIES))
    going, still = None, listed
    for low, high in zip(STEPS, [*STEPS[1:], None], strict=True):
        earlier = listed.where(F.col("place") >= low if high is None else F.col("place").between(low, high - 1))
        pairs = still.alias("b").join(earlier.alias("a"), F.expr(f"""a.word = b.word AND a.place < b.place
            AND {100 + percent} * greatest(a.at + b.at, {odd}) <= {100 - percent} * (a.size + b.size)
            AND 100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size)"""))
        pairs = scratch.write(pairs.select(*[F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in (*ID, "line")])
                              .distinct(), "pairs")
        compared = likely_in(texts, pairs.select(F.explode(F.array(*[F.struct(*[F.col(f"{c}_{s}").alias(c) for c in (*ID, "line")])
                                                                     for s in "ab"])).alias("x")).select("x.*"), by="doc_id, version, line")
        for s in "ab":
            pairs = pairs.join(compared.select(*[F.col(c).alias(f"{c}_{s}") for c in texts.columns]),
                               [f"{c}_{s}" for c in (*ID, "line")])
        both = F.size(F.array_intersect("words_a", "words_b"))
        found = scratch.write(pairs.where((100 + percent) * both >= percent * (F.size("words_a") + F.size("words_b")))
                              .select(*[F.col(f"{c}_b").alias(c) for c in (*ID, "line")]).distinct(), "similar")
        going = found if going is None else going.unionByName(found)
        if high is not None:
            still = still.where(F.col("place") > high).join(going, [*ID, "line"], "left_anti")
    return first.join(going, [*ID, "line"], "left_anti")


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; all other columns and all rows stay.

    Lines end at line feeds. Blank lines stay, and so does a NULL text. A document whose every line
    repeats earlier ones is left with an empty text. Words count as they are written; ties can't
    occur, as lines are ordered by document and place. Rows that share ``doc_id`` and ``text`` count as
    copies of one document and keep the same lines; different texts under one ``doc_id`` are documents of their own.
    """
    *own, lines = (f"{name}{'_' * max(map(len, docs.columns))}" for name in (*ID, "lines"))
    scratch = Scratch(docs.sparkSession, "line-dedup", tidy=True)
    kept = scratch.write(kept_lines(docs, percent, scratch).groupBy(*[F.col(c).alias(o) for c, o in zip(ID, own, strict=True)])
                         .agg(F.collect_set("line").alias(lines)), "kept")
    scratch.drop_others(kept)
    text = F.expr(f"""array_join(filter(split(text, '\\n'),
        (x, i) -> coalesce(array_contains({lines}, i), false) OR {BLANK}), '\n')""")
    same = [a == kept[o] for a, o in zip(document_id(docs), own, strict=True)]
    return docs.join(kept, same, "left").select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that earlier ones have."""
    return drop_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet")).select("doc_id", "text")
