import re
from collections import Counter, defaultdict

import pytest
from conftest import data_dir

from custodia.llm import source_terms as st

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows, min_docs=10, top=10):
    """All counts in one dictionary, straight from the definition."""
    uses, docs, groups = Counter(), Counter(), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        groups[lang].add(source)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
        uses.update((lang, source, t) for t in terms)
        docs.update((lang, t) for t in set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for (l, t), n in docs.items() if l == lang and n >= min_docs]
        count = {s: {t: uses[lang, s, t] for t in kept} for s in sources}
        total = {t: sum(count[s][t] for s in sources) for t in kept}

        def shares(counts, v=len(kept)):
            return {t: 1 + 1_000_000_000 * (n + 2) // (sum(counts.values()) + 2 * v) for t, n in counts.items()}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: shares(count[s]) for s in sources}, shares(total)
        for s in sources:
            parts = {"pair": {o: sum(gap(p[s][t], p[o][t]) for t in kept) for o in sources if o != s},
                     "term": {t: gap(p[s][t], q[t]) for t in kept if count[s][t] and p[s][t] > q[t]}}
            for part, items in parts.items():
                order = sorted(items, key=lambda i: (-items[i], i.encode()))
                out |= {(lang, s, part, i, items[i], k + 1) for k, i in enumerate(order) if part == "pair" or k < top}
    return out


def result(df):
    rows = [tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_brute_force_on_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(st, "CELLS", 8)
    # Made-up texts: shared prefixes across the level sizes, terms beyond ASCII, one very long term.
    base = ["Internat international INTERNATIONALES internationalisation", "a ab abc Äpfel äpfel 日本語 l'eau x1y2", "same same Same", "z" * 300]
    rows = [(f"{base[i % 4]} only{'q' * (i % 30)} {base[(i * 7) % 3]}", ["en", "de", None][i % 3], ["s1", "s2", None, "S"][i % 4]) for i in range(120)]
    rows += [(None, "en", "silent"), ("", "fr", "s1"), ("12 34", "fr", "s2"), ("rare", "fr", None), rows[0], rows[0]]
    df = spark.createDataFrame([(*r, "extra", 1) for r in rows], "text string, lang string, source string, term string, n int")
    assert result(st.source_divergence(df, 5, 3)) == brute_force(rows, 5, 3)


def test_empty_table(spark):
    assert st.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stored_documents(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(tables)}/documents.parquet").select("text", "lang", "source").collect()]
    assert result(st.document_sources(spark, data_dir(tables))) == brute_force(rows)
