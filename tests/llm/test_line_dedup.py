import random

from custodia.llm.groups import Scratch
from custodia.llm.line_dedup import drop_repeated_lines, kept_lines


def plain(rows, percent):
    seen, out = [], []
    for i, text in rows:
        if text is None:
            out.append((i, None))
            continue
        kept = []
        for line in text.split("\n"):
            words = line.replace("\t", " ").split()
            words = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
            if not words or not any(100 * len(words & s) >= percent * len(words | s) for s in seen):
                kept.append(line)
            if words:
                seen.append(words)
        out.append((i, "\n".join(kept)))
    return out


def test_lines_equal_brute_force(spark):
    """Made-up lines, copied with and without changed words."""
    rng = random.Random(2)
    pool = [" ".join(f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(rng.choice([1, 2, 4, 8, 15, 30]))) for _ in range(60)]
    rows = []
    for i in range(120):
        lines = []
        for _ in range(rng.randrange(6)):
            words = rng.choice(pool).split(" ")
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(900)}"
            lines.append(" ".join(words))
        rows.append((i, "\n".join(lines)))
    rows += [(500, None), (501, ""), (502, " \n\t\n"), (503, "only here\tindeed\n\n"), (504, "here  only indeed "), (505, "x\n" * 300)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, line int, _kept int")
    got = drop_repeated_lines(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == plain(rows, 80)
    assert got[0].asDict().keys() == {"doc_id", "text", "line", "_kept"}


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_without_id_come_last(spark):
    rows = [(None, "shared by two\nfirst of its own"), (None, "second of its own\nshared by two"), (7, "shared by two"), (None, None)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in got} == {(None, "first of its own"), (None, "second of its own"), (7, "shared by two"), (None, None)}


def test_different_texts_under_one_id(spark):
    """Lines of one text must not go because the other text's line of that number repeats an earlier one."""
    rows = [(1, "an earlier line of the corpus"), (2, "an earlier line of the corpus\nsecond"), (2, "found nowhere else at all\nthird"),
            (2, "found nowhere else at all\nthird")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [
        (1, "an earlier line of the corpus"), (2, "found nowhere else at all\nthird"), (2, "found nowhere else at all\nthird"), (2, "second")]


def test_lines_with_one_common_phrase_are_not_paired(spark):
    """Made-up lines that share a rare phrase and nothing else: their number of pairs is the square of theirs."""
    rng = random.Random(3)
    rows = [(i, " ".join(["one", "rare", "phrase", "in", "all"] + [f"w{rng.randrange(50)}" for _ in range(30)])) for i in range(300)]
    scratch = Scratch(spark, "line-dedup-test")
    assert kept_lines(spark.createDataFrame(rows, "doc_id long, text string"), scratch=scratch).count() == 300
    pairs = [table for path, table in scratch.paths.values() if path.endswith("-pairs")]
    assert pairs and sum(table.count() for table in pairs) < 300


def test_long_lines_with_one_common_passage_are_not_paired(spark):
    """Made-up lines of 200 words that share a passage of long words and little else."""
    rng = random.Random(4)
    passage = "remarkable sentences occasionally reappear throughout otherwise independent documents".split()
    rows = [(i, " ".join(passage + [f"w{rng.randrange(50)}" for _ in range(200)])) for i in range(200)]
    scratch = Scratch(spark, "line-dedup-test")
    assert kept_lines(spark.createDataFrame(rows, "doc_id long, text string"), scratch=scratch).count() == 200
    pairs = [table for path, table in scratch.paths.values() if path.endswith("-pairs")]
    assert pairs and sum(table.count() for table in pairs) < 200


def test_lines_of_repeated_words_and_copied_documents(spark):
    """Lines with the same few sequences resemble each other whatever their length, also in documents stored twice."""
    cycle, words = "a b c d e f".split(), [f"word{i}" for i in range(60)]
    rows = [(1, " ".join(cycle * 2)), (2, " ".join(cycle * 3)), (3, " ".join(cycle * 9 + ["end"])), (4, " ".join(words)),
            (5, " ".join([*words[:-1], "changed"])), (5, " ".join([*words[:-1], "changed"])), (6, " ".join(words[:40]))]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == plain(rows, 80)


def test_search_takes_few_steps(spark):
    """Each step reads the texts of all candidates again, also when hardly any line is left to search for."""
    rows = [(i, f"one line that many documents share but for its end {i}") for i in range(100)]
    scratch = Scratch(spark, "line-dedup-test")
    kept_lines(spark.createDataFrame(rows, "doc_id long, text string"), scratch=scratch)
    assert sum(path.endswith("-pairs") for path, _ in scratch.paths.values()) <= 3


def test_words_of_any_length_find_their_match(spark):
    """Made-up lines of words of 1 to 140 letters, each with a copy that ends differently or has other white space."""
    rng = random.Random(5)
    rows = []
    for i in range(0, 80, 2):
        words = [chr(97 + rng.randrange(26)) * rng.randrange(1, 141) for _ in range(rng.choice([2, 5, 30]))]
        rows += [(i, " ".join(words)), (i + 1, "  ".join(words) + ("\t" if len(words) < 30 else " end"))]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == plain(rows, 80)
