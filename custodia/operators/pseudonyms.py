"""Keyed tokens in place of identities.

A token is the HMAC-SHA-256 of a column's name and a value. Equal values of a column share their token in
every table and every run with the same secret, so versions can still be linked and values counted;
without the secret, nobody can compute the token of a guessed value. Different columns give
different tokens for the same text.

The secret travels as the only row of a small broadcast table, never as a literal: it appears in no
plan, log or column name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.session import read_text

# Session setting naming a file that holds the secret, as text.
SECRET_PATH_SETTING = "spark.custodia.pseudonym.secretPath"
BLOCK_BYTES = 64


def session_secret(spark) -> bytes | None:
    """The secret in the file named by ``SECRET_PATH_SETTING``; None when the setting is absent."""
    path = spark.conf.get(SECRET_PATH_SETTING, None)
    text = read_text(spark, path) if path else None
    return text.strip().encode() if text else None


def _token(name: str, value: Column) -> Column:
    text = F.concat(F.lit(name).cast("binary"), F.lit(b"\0"), value.cast("string").cast("binary"))
    return F.sha2(F.concat("_outer", F.unhex(F.sha2(F.concat("_inner", text), 256))), 256)


def pseudonymise(df: DataFrame, tokens: Mapping[str, str], secret: bytes) -> DataFrame:
    """``df`` with the columns named in ``tokens`` replaced, in place, by tokens under their new names.

    Values are compared exactly, as text; NULL stays NULL and empty text gets a token. An empty
    secret is refused.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    block = (hashlib.sha256(secret).digest() if len(secret) > BLOCK_BYTES else secret).ljust(BLOCK_BYTES, b"\0")
    pads = [bytearray(b ^ pad for b in block) for pad in (0x36, 0x5C)]  # the two pads that HMAC is defined with
    keyed = df.withColumn("_slot", F.lit(0)).join(
        F.broadcast(df.sparkSession.createDataFrame([(0, *pads)], "_slot int, _inner binary, _outer binary")), "_slot")
    return keyed.select(*[_token(c, F.col(c)).alias(tokens[c]) if c in tokens else F.col(c) for c in df.columns])
