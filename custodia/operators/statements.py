"""Logged SQL statements reduced to templates, so that unheard-of ones stand out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.operators.audit import distinct_events

# A statement is cut into tokens from left to right. Repetitions never step back, so long texts take linear time.
NAME_CHARACTER = r"[\p{L}0-9_@#$]"
QUOTED_NAME = r"\[[^\]]*+(?:\]\][^\]]*+)*+(?:\]|\z)"
LITERAL = r"N?'[^']*+(?:''[^']*+)*+(?:'|\z)"
NUMBER = rf"(?<!{NAME_CHARACTER})[0-9][0-9.]*+"
WORD = rf"(?:(?!N'){NAME_CHARACTER})++"
OTHER = r"[^\p{L}0-9_@#$\s'\[]++"
TOKENS = rf"\A\s++|({QUOTED_NAME}|{LITERAL}|{NUMBER}|{WORD}|{OTHER}|\s++(?!\z))|\s++\z"


def statement_template(statement: Column | str) -> Column:
    """The statement with ``?`` for each text literal and number, and one space for each run of white space.

    Names in brackets, comments and letter case stay. A literal or name that is not closed runs to the end.
    """
    def reduced(token: Column) -> Column:
        return (F.when(token.rlike(r"\A(?:N?'|[0-9])"), F.lit("?"))
                .when(token.rlike(r"\A\s"), F.lit(" ")).otherwise(token))
    return F.array_join(F.transform(F.regexp_extract_all(statement, F.lit(TOKENS), 1), reduced), "")


def statement_templates(log: DataFrame) -> DataFrame:
    """For each template: how many events ran it, by how many logins, and when and by whom it was first run.

    Copies of a record count once; records without a time or a statement don't count. Of several
    logins at the first instant, the first by name is given. Statements are reduced before any shuffle,
    and counted per login first, so that a template that most events share is no hot key.
    """
    events = distinct_events(log.filter(F.col("statement").rlike(r"\S")), ["server_principal_name"],
                             derived={"template": statement_template("statement")})
    per_login = events.groupBy("template", "server_principal_name").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_seen"))
    login = F.col("server_principal_name")
    return (per_login.groupBy("template")
            .agg(F.sum("events").alias("events"), F.count(login).alias("logins"),
                 F.min(F.struct("first_seen", login.isNull().alias("unnamed"), login)).alias("first"))
            .select("template", "events", "logins", "first.first_seen", F.col("first.server_principal_name").alias("first_login")))
