import datetime as dt
import random

from custodia.operators.statements import statement_template, statement_templates
from helpers import T0, raw_frame, raw_record


def scanned(text):
    """The template, read one character after the other."""
    out, at, gap = "", 0, False
    def quoted(end):
        k = at + 1
        while k < len(text):
            if text[k] == end:
                if text[k + 1:k + 2] != end:
                    return k + 1
                k += 1
            k += 1
        return k
    while at < len(text):
        c, before = text[at], text[at - 1] if at else ""
        if c in " \t\n\r\f\v":
            gap, at = True, at + 1
            continue
        if gap and out:
            out += " "
        gap = False
        if text[at:at + 2] == "N'":
            at += 1
            at, out = quoted("'"), out + "?"
        elif c == "'":
            at, out = quoted("'"), out + "?"
        elif c == "[":
            end = quoted("]")
            out, at = out + text[at:end], end
        elif c in "0123456789" and not (before and (before.isalpha() or before in "0123456789_@#$")):
            while at < len(text) and text[at] in "0123456789.":
                at += 1
            out += "?"
        else:
            out, at = out + c, at + 1
    return out


def test_templates_equal_a_scan(spark):
    """Made-up statements, many of them no valid SQL."""
    rng = random.Random(4)
    parts = ["select", " ", "\n\t", "N'", "'", "''", "[", "]", "]]", "a1", "12", "3.5", ".", "x", "N", "é", "@p", "_", "-- note", "=", "(", "$"]
    texts = ["", "  select  1 ", "xN'a''b'5", "[a]]1] = 1.5e3", "'open  ", "[open  ", "t1 = 12abc3", "N", "'" * 9001, "[" + "]]" * 9000, " " * 20000 + "1"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(1500)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", statement_template("t").alias("got")).collect()
    assert [(r.t, r.got) for r in rows if r.got != scanned(r.t)] == []


def test_first_login_and_copies(spark):
    later = T0 + dt.timedelta(hours=1)
    log = raw_frame(spark, [
        raw_record(statement="select 1", server_principal_name="b"), raw_record(statement="select 1", server_principal_name="b", audit_file_offset=9),
        raw_record(statement="select  22", server_principal_name="a"), raw_record(statement="select 3", server_principal_name=None),
        raw_record(statement="select 3", server_principal_name="0", event_time=later),
        raw_record(statement=None), raw_record(statement=" \n"), raw_record(statement="drop", event_time=None)])
    assert [tuple(r) for r in statement_templates(log).collect()] == [("select ?", 4, 3, T0, "a")]
    assert statement_templates(log.limit(0)).count() == 0
