import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from custodia.llm import pieces as sp

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), sp.MODEL_FILE)


@pytest.fixture(scope="module")
def vocabulary():
    return sp.Pieces.load(MODEL)


def best_score(text, v):
    """Score of the best segmentation, over the whole text at once."""
    score = [0.0]
    for end in range(1, len(text) + 1):
        ways = [score[end - n] + v.scores[v.by_bytes[text[end - n:end]]] for n in range(1, min(end, v.longest) + 1)
                if text[end - n:end] in v.by_bytes]
        if text[end - 1:end] not in v.by_bytes:
            ways.append(score[end - 1] + v.byte_score)
        score.append(max(ways))
    return score[-1]


def scored(ids, v):
    return sum(v.byte_score if v.bytes_from <= k < v.bytes_from + 256 else v.scores[k] for k in ids)


def odd_texts():
    """Made-up texts: spaces, unknown characters, the space mark itself, and long runs."""
    rng = random.Random(1)
    fixed = ["", " ", "   a", "a  b\n\tc", "naïve 日本語 \U0001f642", "literal ▁ mark", "x" * 500,
             "ab" * 400 + " tail", "\x00\x7f", " " * 100, "the cat sat " * 50]
    return fixed + ["".join(rng.choice("abc theinrséß.,\n") for _ in range(rng.randrange(300))) for _ in range(60)]


def test_ids_are_the_best_and_restore_the_text(vocabulary):
    texts = odd_texts()
    for first, offsets, ids in sp.encode_texts(pa.array([*texts, None]), vocabulary):
        back = sp.decode_ids(offsets, ids, vocabulary)
        assert back == [*texts, ""] and first == 0
        for k, text in enumerate(texts):
            if text:
                assert np.isclose(scored(ids[offsets[k]:offsets[k + 1]], vocabulary), best_score(b" " + text.encode(), vocabulary))


def test_streaming_commits_before_the_end(vocabulary):
    text = (" thereintheristhe" * 60).replace(" ", "").encode()
    portions = list(sp.stream_ids(text, vocabulary))
    assert len([p for p in portions if p]) > 3
    assert np.isclose(scored(sum(portions, []), vocabulary), best_score(text, vocabulary))


def test_long_unbroken_text_takes_linear_time(vocabulary):
    """Paths through one repeated letter never meet; ten times the text may take no more than about ten times as long."""
    def seconds(n):
        start = time.process_time()
        ids = sum(sp.stream_ids(b"x" * n, vocabulary), [])
        assert b"".join(vocabulary.pieces[k] for k in ids) == b"x" * n
        return time.process_time() - start
    seconds(1000)
    assert seconds(100_000) < 20 * seconds(10_000)


def test_documents(spark):
    docs = spark.createDataFrame([(1, "Some text", 5), (2, None, 5), (3, "", 5)], "doc_id long, text string, ids int")
    rows = {r.doc_id: r for r in sp.encode_documents(docs, MODEL).collect()}
    assert all(r.restored for r in rows.values())
    assert rows[2].ids == rows[3].ids == [] and rows[1].n_ids == len(rows[1].ids) > 0
    assert sp.encode_documents(docs.limit(0), MODEL).count() == 0
