import random
import re

import numpy as np
import pyarrow as pa
import pytest

from custodia.llm import shingle_join as sj
from custodia.llm.words import shingle_sets


def plain_set(text, width):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    if not words:
        return set()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def plain_groups(rows, width, percent):
    sets = {i: plain_set(t, width) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited_copies(seed, families=25):
    """Made-up documents in families of copies with a few replaced words, of all lengths."""
    rng, rows = random.Random(seed), []
    for _ in range(families):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 2, 3, 5, 9, 12, 20, 40, 90, 300]))]
        for _ in range(rng.choice([1, 2, 3, 12])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
            rows.append((len(rows), " ".join(words)))
    return rows


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, width, percent):
    rows = edited_copies(percent) + [(9000, None), (9001, ""), (9002, " \n\t "), (9003, "One"), (9004, "oNE "), (9005, "É one")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in sj.similar_groups(docs, width, percent).collect()}
    assert got == plain_groups(rows, width, percent)


def test_copies_near_the_threshold_are_not_lost(spark):
    rng, rows = random.Random(5), []
    base = [f"w{i}" for i in range(120)]
    for i in range(60):
        words = list(base)
        for at in rng.sample(range(120), 2):
            words[at] = f"edit{rng.randrange(6)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in sj.similar_groups(docs, 3, 90).collect()}
    assert got == plain_groups(rows, 3, 90)


def test_repeated_ids_with_different_texts_link_by_any_text(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(7, " ".join(words)), (7, "short text of its own"), (3, " ".join([*words[:-1], "other"])), (9, "alone")]
    got = sj.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted((r.doc_id, r.component_id) for r in got if r.n_shingles > 100) == [(3, 3), (7, 3)]
    assert len(got) == len(rows)


def test_empty_table(spark):
    assert sj.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(3)
    for percent in (80, 90):
        for size in [*range(1, 60), 99, 250, 1000]:
            a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            cut = rng.integers(0, size * (100 - percent) // 100 + 1)
            b = np.sort(rng.permutation(a)[cut:])
            if 100 * len(b) >= percent * len(a) and len(b):
                (left, filled), (right, _) = sj.join_keys(a, percent), sj.join_keys(b, percent)
                shared = len(set(left) & set(right))
                assert shared >= max(1, filled - (len(a) - len(b))), (size, cut)


def test_parities_never_differ_more_than_the_sets():
    rng = np.random.default_rng(4)
    for size in (1, 20, 300, 3000):
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        b = np.sort(np.concatenate((a[size // 5:], rng.integers(0, 2**63, size // 7, dtype=np.uint64))))
        bits = sum(int(x).bit_count() for x in (sj.parities(a) ^ sj.parities(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_word_boundaries_in_sliced_columns():
    texts = ["a b", None, "", "x\x0by  z", "é é b c d", "tail "]
    column = pa.array(["skipped", *texts])[1:]
    assert [len(s) for s in shingle_sets(column, 2)] == [len(plain_set(t, 2)) for t in texts]
