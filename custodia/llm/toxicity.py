"""Toxicity scores from weak supervision.

Many voters look for signs of toxic language: fixed lexicons of English insults, and words and
word beginnings that the labelled rows tie to toxic texts, in whatever language. A generative
label model estimates how accurate each voter is and how far voters repeat each other, and turns
their votes into posterior labels. A linear classifier over all signs is trained on these
posteriors and scores every whole text.

Fitting uses a bounded sample of labelled rows (``FIT_ROWS``); its tables on the Spark driver are
bounded by the constants below. Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.groups import Scratch, bound_batches
from custodia.llm.words import NO_LETTER, mix, span_hashes, word_spans

FIT_ROWS = 20_000       # labelled rows the models are fitted on, chosen by a hash of doc_id
CANDIDATE_TERMS = 1 << 16
SIGNS = 4096            # terms the classifier weighs
VOTERS = 60             # learned voters, besides the fixed lexicons
BEGINNINGS = range(4, 10)  # bytes of a word's start that make a term of their own
CHANCE = 1.5            # times the log of the number of terms: ties that chance alone can give
CUTOFF = 0.3            # a text with this score is taken as toxic

#: English words used as insults, by kind.
LEXICONS = {
    "insult": "bastard clown cretin dimwit dumbass fool freak idiot imbecile jerk loser moron scum scumbag "
              "trash vermin weirdo",
    "contempt": "braindead brainless despicable disgusting dumb pathetic repulsive revolting stupid useless "
                "vile worthless",
}


@dataclass
class ToxicityModel:
    terms: np.ndarray    # sorted hashes
    weights: np.ndarray
    bias: float


def _terms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole words and their beginnings: which words, and the hashes of their terms."""
    yield np.arange(len(starts)), mix(span_hashes(data, starts, ends))
    for k in BEGINNINGS:
        long = np.flatnonzero(ends - starts >= k)
        yield long, mix(span_hashes(data, starts[long], starts[long] + k) + np.uint64(k))


def _lexicon_terms(words: str) -> np.ndarray:
    return np.array([next(_terms(np.frombuffer(w.encode(), np.uint8), np.zeros(1, np.int64),
                                 np.array([len(w)])))[1][0] for w in words.split()], dtype=np.uint64)


def signs_in(texts: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of texts (first row, rows): the distinct pairs of row and term in them.

    With ``known``, sorted term hashes, only these are found and given as positions in ``known``.
    """
    if known is not None:
        likely = np.zeros(1 << 20, dtype=bool)
        likely[known >> np.uint64(44)] = True
    for first, data, starts, ends, rows in word_spans(texts, NO_LETTER):
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        found_rows, found = [], []
        for words, terms in _terms(data, starts, ends):
            if known is not None:
                hit = np.flatnonzero(likely[terms >> np.uint64(44)])
                at = np.minimum(np.searchsorted(known, terms[hit]), max(len(known) - 1, 0))
                same = known[at] == terms[hit] if len(known) else hit < 0
                words, terms = words[hit[same]], at[same].astype(np.uint64)
            found_rows.append(row[words])
            found.append(terms)
        r, t = np.concatenate(found_rows), np.concatenate(found)
        order = np.lexsort((t, r))
        r, t = r[order], t[order]
        new = np.ones(len(r), dtype=bool)
        new[1:] = (r[1:] != r[:-1]) | (t[1:] != t[:-1])
        yield first, len(rows) - 1, r[new], t[new]


def _count_terms(known: np.ndarray | None):
    """``term, toxic, docs``: documents of a batch that hold each term, by label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for first, _, row, term in signs_in(batch.column(0), known):
                for label in (0, 1):
                    t, n = np.unique(term[toxic[first + row] == label], return_counts=True)
                    yield pa.record_batch([pa.array(t.view(np.int64)), pa.array(np.full(len(t), label, np.int32)),
                                           pa.array(n.astype(np.int64))], names=["term", "toxic", "docs"])
    return run


def _find_signs(known: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, row, term in signs_in(batch.column(0), known):
                ends = np.searchsorted(row, np.arange(n + 1)).astype(np.int32)
                yield pa.record_batch([batch.column(1).slice(first, n), pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(term.astype(np.int32)))], names=["toxic", "signs"])
    return run


def association(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio (G) of each term's tie to toxic texts; 0 where it leans to clean ones."""
    def part(seen, expected):
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0)
    share = n_toxic / max(n_toxic + n_clean, 1)
    seen = toxic + clean
    g = 2 * (part(toxic, seen * share) + part(clean, seen * (1 - share)))
    return np.where(toxic > 3 * seen * share * (1 - share) + seen * share ** 2, g, 0)


def label_posteriors(votes: np.ndarray, labels: np.ndarray, label_accuracy: float = 0.98, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, from a generative model of the voters.

    ``votes`` (texts by voters, 0 or 1) are taken as drawn from each class with a rate per voter;
    the rates and the share of toxic texts are estimated by expectation maximisation. Voters that
    vote together within a class count less: each one's evidence is divided by its summed
    correlation with all voters. The given labels are one more voter of known accuracy.
    """
    gold = np.where(labels > 0, 1, -1) * np.log(label_accuracy / (1 - label_accuracy))
    p = 1 / (1 + np.exp(-gold))
    for _ in range(rounds):
        before, share = p, np.clip(p.mean(), 1e-3, 1 - 1e-3)
        rate = [(w @ votes + w.mean()) / (w.sum() + 2) for w in (1 - p, p)]
        rate = [np.clip(r, 1e-4, 1 - 1e-4) for r in rate]
        off = votes - np.outer(1 - p, rate[0]) - np.outer(p, rate[1])
        spread = np.sqrt((off ** 2).sum(0)) + 1e-9
        together = np.clip((off.T @ off) / np.outer(spread, spread), 0, 1)
        evidence = votes * np.log(rate[1] / rate[0]) + (1 - votes) * np.log((1 - rate[1]) / (1 - rate[0]))
        log_odds = evidence @ (1 / np.maximum(together.sum(0), 1)) + np.log(share / (1 - share)) + gold
        p = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(p - before).max() < 1e-4:
            break
    return p


def fit_linear(row: np.ndarray, sign: np.ndarray, target: np.ndarray, n_signs: int, steps: int = 400,
               penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression with non-negative weights on sparse signs, by accelerated gradient steps."""
    n = max(len(target), 1)
    per_text = np.bincount(row, minlength=n)
    rate = 4 / (1 + (per_text.max() if len(per_text) else 0))
    weights, bias = np.zeros(n_signs), float(np.log((target.sum() + 0.5) / (n - target.sum() + 0.5)))
    ahead, ahead_bias = weights.copy(), bias
    for step in range(steps):
        score = np.bincount(row, ahead[sign], minlength=n)[:n] + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) / n
        # Few texts hold a given sign, so each step is scaled up to their number.
        new = np.maximum(ahead - rate * n / 50 * (np.bincount(sign, error[row], minlength=n_signs) + penalty * ahead), 0)
        new_bias = ahead_bias - rate * error.sum()
        speed = step / (step + 3)
        ahead, ahead_bias = new + speed * (new - weights), new_bias + speed * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) covers.

    Labels that are NULL are left out; of more than ``fit_rows`` labelled rows, a hash of doc_id
    chooses about as many. Without labelled texts only the fixed lexicons count.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    labels = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max(F.expr("int(toxic > 0)")).alias("toxic"))
    share = min(1.0, fit_rows / max(labels.count(), 1))
    chosen = labels.where(F.expr(f"pmod(xxhash64(doc_id), 1000000) < {share * 1_000_000}"))
    rows = scratch.write(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                         .select(F.coalesce("text", F.lit("")).alias("text"), "toxic"), "sample")
    n_toxic, n = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()

    schema = "term long, toxic int, docs long"
    often = (rows.where("toxic = 1").mapInArrow(_count_terms(None), schema).groupBy("term").agg(F.sum("docs").alias("docs"))
             .where("docs > 1").orderBy(F.desc("docs"), "term").limit(CANDIDATE_TERMS).toArrow())
    lexicons = [_lexicon_terms(words) for words in LEXICONS.values()]
    known = np.unique(np.concatenate([often["term"].to_numpy().view(np.uint64), *lexicons]))
    counted = (rows.mapInArrow(_count_terms(known), schema).groupBy("term", "toxic").agg(F.sum("docs").alias("docs"))
               .toArrow())
    counts = np.zeros((2, len(known)))
    counts[counted["toxic"].to_numpy(), counted["term"].to_numpy()] = counted["docs"].to_numpy()
    tie = association(counts[1], counts[0], n_toxic, n - n_toxic)
    tie[tie < CHANCE * np.log(len(known) + 1)] = 0
    fixed = np.isin(known, np.concatenate(lexicons))
    best = np.argsort(-np.where(fixed, np.inf, tie), kind="stable")[:SIGNS]
    terms = np.sort(known[best[fixed[best] | (tie[best] > 0)]])

    found = rows.mapInArrow(_find_signs(terms), "toxic int, signs array<int>").toArrow().combine_chunks()
    signs, label = found["signs"].combine_chunks(), found["toxic"].to_numpy()
    if isinstance(signs, pa.ChunkedArray):
        signs = pa.concat_arrays(signs.chunks) if signs.num_chunks else pa.array([], pa.list_(pa.int32()))
    row = np.repeat(np.arange(len(label)), np.asarray(signs.value_lengths().fill_null(0)))
    sign = np.asarray(signs.flatten()).astype(np.int64)
    voter = np.full((len(terms), len(LEXICONS) + VOTERS), False)
    for k, lexicon in enumerate(lexicons):
        voter[:, k] = np.isin(terms, lexicon)
    strong = np.argsort(-tie[np.searchsorted(known, terms)], kind="stable")[:VOTERS]
    voter[strong, len(LEXICONS) + np.arange(len(strong))] = True
    votes = np.zeros((len(label), voter.shape[1]))
    for k in range(voter.shape[1]):
        votes[row[voter[sign, k]], k] = 1
    target = label_posteriors(votes, label) if len(label) else np.zeros(0)
    weights, bias = fit_linear(row, sign, target, len(terms))
    scratch.drop(rows)
    # A word of the lexicons that no labelled text holds still speaks for itself.
    unseen = np.isin(terms, known[fixed & (counts.sum(0) == 0)])
    weights = np.where(unseen, 2 - min(bias, -2), weights)
    return ToxicityModel(terms, weights, min(bias, -2.0))


def _scores(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, row, sign in signs_in(batch.column(0), model.terms):
                total = np.bincount(row, model.weights[sign], minlength=n) + model.bias
                rest = [batch.column(k).slice(first, n) for k in range(1, batch.num_columns)]
                yield pa.record_batch([*rest, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                                      names=[*batch.schema.names[1:], "score"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and its score, called ``name``: 0 to 1, higher is more likely
    toxic. Only ``text`` is looked at, all of it. NULL, empty and blank texts score like any text
    without signs. ``name`` must differ from the columns kept."""
    bound_batches(docs.sparkSession)
    kept = docs.select("text", *[F.col(c).alias(f"_{k}") for k, c in enumerate(keep)])
    fields = ", ".join(f"_{k} {docs.schema[c].dataType.simpleString()}" for k, c in enumerate(keep))
    scored = kept.mapInArrow(_scores(model), f"{fields}, score double")
    return scored.select(*[F.col(f"_{k}").alias(c) for k, c in enumerate(keep)], F.col("score").alias(name))


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, by checksum of the id, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, with a quarter of the labels held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs, fit_toxicity(docs, labels), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", F.expr(f"int(score >= {CUTOFF})").alias("predicted"))
