"""Encoding texts as ids of a SentencePiece vocabulary, and decoding them, without loss.

A text gets the segmentation of the highest total score (Viterbi). Only a window as long as the
longest piece is alive at any time: ids are committed as soon as all surviving paths run through one
boundary. Most such boundaries are known beforehand, as no piece contains the two bytes around
them; what lies between two of these is segmented once per slice of texts, for all its different
spans side by side. Long spans are streamed one by one.

Spaces are part of pieces, as the vocabulary has them; bytes that no piece covers are encoded as
byte ids, so every text comes back exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from custodia.llm.words import EXACT, hash_between, running_hash, text_slices

LONG_SPAN = 64  # bytes; longer spans are streamed
MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"


class Pieces:
    """A vocabulary: the bytes and score of every piece, with ``bytes_from`` the id of byte 0.

    A unigram model's scores are log probabilities. Where they are merge ranks (0, -1, -2, ...), a
    piece's log probability is taken to fall with the logarithm of its rank.
    """

    def __init__(self, pieces: list[bytes], scores: list[float], bytes_from: int):
        self.pieces, self.given_scores, self.bytes_from = pieces, scores, bytes_from
        scores = np.array(scores)
        known = np.array([k for k, p in enumerate(pieces) if p and not bytes_from <= k < bytes_from + 256])
        if (scores[known] == np.round(scores[known])).all():
            scores = -np.log(2.0 + np.maximum(-scores, 0))
        self.scores = np.append(scores, -np.inf)
        self.byte_score = self.scores[known].min() - 10
        self.longest = max(len(pieces[k]) for k in known)
        self.by_bytes = {pieces[k]: int(k) for k in known[::-1]}
        self.ends = np.cumsum([0, *map(len, pieces)])
        self.bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        hashes = hash_between(running_hash(self.bytes, EXACT), self.ends[known], self.ends[known + 1])
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], known[order]
        self.likely = np.zeros(1 << 20, dtype=bool)
        self.likely[self.hashes >> np.uint64(44)] = True
        self.joined = np.zeros((256, 256), dtype=bool)
        for k in known:
            piece = np.frombuffer(pieces[k], dtype=np.uint8)
            self.joined[piece[:-1], piece[1:]] = True

    @classmethod
    def load(cls, path: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = [model.is_control(k) or model.is_unknown(k) or model.is_unused(k) for k in ids]
        first = model.piece_to_id("<0x00>")
        pieces = [b"" if special[k] else bytes([k - first]) if model.is_byte(k)
                  else model.id_to_piece(k).replace(SPACE_MARK, " ").encode() for k in ids]
        return cls(pieces, [model.get_score(k) for k in ids], first)


def stream_ids(text: bytes, vocabulary: Pieces) -> Iterator[list[int]]:
    """Ids of ``text``, in portions: each as soon as it is certain.

    Scores are kept for the last ``longest`` boundaries only. A path that none of these continues is
    forgotten, and an id is certain once a single path leads on from its start, so each boundary is
    added and removed once, also where paths never meet.
    """
    score, came, after, done = {0: 0.0}, {}, {0: set()}, 0
    for end in range(1, len(text) + 1):
        best = (-np.inf, 0, 0)
        for size in range(1, min(end, vocabulary.longest) + 1):
            k = vocabulary.by_bytes.get(text[end - size:end], -1)
            if k >= 0:
                gain = vocabulary.scores[k]
            elif size == 1:
                k, gain = vocabulary.bytes_from + text[end - 1], vocabulary.byte_score
            else:
                continue
            if score[end - size] + gain > best[0]:
                best = (score[end - size] + gain, end - size, k)
        score[end], came[end], after[end] = best[0], best[1:], set()
        after[best[1]].add(end)
        left = at = end - vocabulary.longest
        score.pop(left, None)
        while at > done and not after[at]:
            del after[at]
            before = came.pop(at)[0]
            after[before].remove(at)
            at = before
        ids = []
        while done <= left and len(after[done]) == 1:
            done = after.pop(done).pop()
            ids.append(came.pop(done)[1])
        if ids:
            yield ids
    at, ids = len(text), []
    while at > done:
        at, k = came[at]
        ids.append(k)
    yield ids[::-1]


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _span_ids(data: np.ndarray, total: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
              v: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Number of ids of each short span, and the ids. Spans must come from long to short."""
    first = np.cumsum(sizes) - sizes
    at = _ragged(starts, sizes)
    rest = np.repeat(starts + sizes, sizes) - at
    piece = np.full((v.longest + 1, len(at)), len(v.pieces), dtype=np.int32)
    for size in range(1, v.longest + 1):
        fits = np.flatnonzero(rest >= size)
        hashes = hash_between(total, at[fits], at[fits] + size)
        hit = np.flatnonzero(v.likely[hashes >> np.uint64(44)])
        k = np.minimum(np.searchsorted(v.hashes, hashes[hit]), len(v.hashes) - 1)
        same = v.hashes[k] == hashes[hit]
        piece[size, fits[hit[same]]] = v.ids[k[same]]
    scores = v.scores.copy()
    unknown = piece[1] == len(v.pieces)
    piece[1, unknown] = v.bytes_from + data[at[unknown]]
    scores[v.bytes_from:v.bytes_from + 256] = v.byte_score

    node = first + np.arange(len(sizes))  # of each span's start; a span has a node more than bytes
    best, back = np.zeros(len(at) + len(sizes)), np.zeros(len(at) + len(sizes), dtype=np.int8)
    for end in range(1, int(sizes[0]) + 1 if len(sizes) else 0):
        n = int(np.searchsorted(-sizes, -end, "right"))
        top, step = np.full(n, -np.inf), np.zeros(n, dtype=np.int8)
        for size in range(1, min(end, v.longest) + 1):
            new = best[node[:n] + (end - size)] + scores[piece[size, first[:n] + (end - size)]]
            better = new > top
            top[better], step[better] = new[better], size
        best[node[:n] + end], back[node[:n] + end] = top, step

    count, found, left = np.zeros(len(sizes), dtype=np.int64), [], sizes.copy()
    open_spans = np.arange(len(sizes))
    while len(open_spans):
        size = back[node[open_spans] + left[open_spans]]
        left[open_spans] -= size
        found.append((open_spans, count[open_spans], piece[size, first[open_spans] + left[open_spans]]))
        count[open_spans] += 1
        open_spans = open_spans[left[open_spans] > 0]
    ids, ends = np.zeros(count.sum(), dtype=np.int32), np.cumsum(count)
    for spans, place, k in found:
        ids[ends[spans] - 1 - place] = k
    return count, ids


def encode_texts(texts: pa.Array, v: Pieces) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of texts: the first row, the offsets of its rows' ids, and the ids."""
    for first, edges, data in text_slices(texts):
        filled = np.flatnonzero(edges[1:] > edges[:-1])
        data = np.insert(data, edges[filled], 32)  # a text starts with a space, as words do
        edges = edges + np.concatenate(([0], np.cumsum(edges[1:] > edges[:-1])))
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = ~v.joined[data[:-1], data[1:]]
        cut[edges] = True
        bounds = np.flatnonzero(cut) if len(data) else np.zeros(1, dtype=np.int64)
        total = running_hash(data, EXACT)
        _, one, which = np.unique(hash_between(total, bounds[:-1], bounds[1:]), return_index=True, return_inverse=True)
        starts, sizes = bounds[one], bounds[one + 1] - bounds[one]
        order = np.argsort(-sizes, kind="stable")
        n_long = int((sizes > LONG_SPAN).sum())
        streamed = [[k for part in stream_ids(data[starts[x]:starts[x] + sizes[x]].tobytes(), v) for k in part]
                    for x in order[:n_long]]
        count, ids = _span_ids(data, total, starts[order[n_long:]], sizes[order[n_long:]], v)
        count = np.concatenate(([*map(len, streamed)], count)).astype(np.int64)
        ids = np.concatenate([*[np.array(x, dtype=np.int32) for x in streamed], ids])
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        span = place[which]
        ends = np.concatenate(([0], np.cumsum(count[span])))
        yield first, ends[np.searchsorted(bounds, edges)], ids[_ragged((np.cumsum(count) - count)[span], count[span])]


def decode_ids(offsets: np.ndarray, ids: np.ndarray, v: Pieces) -> list[str]:
    """The texts of rows of ids. Bytes that form no character are replaced."""
    sizes = v.ends[ids + 1] - v.ends[ids]
    data = v.bytes[_ragged(v.ends[ids], sizes)].tobytes()
    at = np.concatenate(([0], np.cumsum(sizes)))[offsets].tolist()
    return [data[a + (data[a:a + 1] == b" " and b > a):b].decode(errors="replace") for a, b in zip(at[:-1], at[1:], strict=True)]


@lru_cache(maxsize=2)
def _vocabulary(pieces: tuple, scores: tuple, bytes_from: int) -> Pieces:
    return Pieces(list(pieces), list(scores), bytes_from)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, n_ids, restored`` for every row of ``docs`` (``doc_id, text``).

    ``restored`` says whether decoding the ids gives the text back. A NULL text is encoded like an
    empty one: no ids. The vocabulary is read on the driver, once, and has a fixed size.
    """
    loaded = Pieces.load(model_file)
    parts = docs.sparkSession.sparkContext.broadcast(
        (tuple(loaded.pieces), tuple(loaded.given_scores), loaded.bytes_from))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabulary(*parts.value)
        for batch in batches:
            for first, offsets, ids in encode_texts(batch.column(1), v):
                n = len(offsets) - 1
                given = batch.column(1).slice(first, n).fill_null("").to_pylist()
                same = [a == b for a, b in zip(given, decode_ids(offsets, ids, v), strict=True)]
                yield pa.record_batch(
                    [batch.column(0).slice(first, n), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                     pa.array(np.diff(offsets)), pa.array(same, pa.bool_())], names=["doc_id", "ids", "n_ids", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, n_ids long, restored boolean")


def document_pieces(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Every document as ids of a public vocabulary (by default the one in ``TOKENIZER_DIR``)."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), path)
