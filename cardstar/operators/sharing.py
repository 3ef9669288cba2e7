"""Statement lines that can leave the house: holders and cards under pseudonyms.

A pseudonym is a keyed hash (HMAC-SHA256) of the cleaned name, or of name and card
suffix, in built-in expressions.  It depends on nothing but key and text, so it
is the same in every run, and nobody without the key can compute that of a known
name.  The key appears in Spark's query plans: keep event logs as safe as the key.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 64
SHARED_COLUMNS = ["nome_categoria", "nome_estabelecimento", "parcela_texto", "valor_usd", "cotacao", "valor_brl"]


class RevealedNameError(RuntimeError):
    """A pseudonym equals a holder name of the input."""


def hmac_sha256(key: str, text: Column) -> Column:
    """HMAC-SHA256 of a text column in hexadecimal digits."""
    secret = key.encode()
    secret = (hashlib.sha256(secret).digest() if len(secret) > BLOCK_BYTES else secret).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in secret)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def holder_pseudonym(key: str, name: Column) -> Column:
    return F.concat(F.lit("titular-"), hmac_sha256(key, F.concat(F.lit("titular:"), name)))


def card_pseudonym(key: str, name: Column, suffix: Column) -> Column:
    """The length tells where the name ends, so no two cards share a text."""
    text = F.concat(F.lit("cartao:"), F.length(name).cast("string"), F.lit(":"), name, suffix)
    return F.concat(F.lit("cartao-"), hmac_sha256(key, text))


def check_pseudonyms(staging: DataFrame, key: str) -> None:
    """Fail if a pseudonym equals a holder name, as when lines are anonymized twice with one key.

    Only names in the form of a pseudonym are compared; as a rule there is none.
    """
    names = staging.select("nome_titular").distinct()
    alike = names.where(F.col("nome_titular").rlike("^titular-[0-9a-f]{64}$"))
    if alike.isEmpty():
        return
    made = names.select(holder_pseudonym(key, F.col("nome_titular")).alias("nome_titular"))
    if not alike.join(made, "nome_titular", "left_semi").isEmpty():
        raise RevealedNameError("a pseudonym equals a holder name of the input; use another key")


def anonymized_statements(staging: DataFrame, key: str) -> DataFrame:
    """Staging lines with ``titular`` and ``cartao`` in place of holder name and card suffix."""
    check_pseudonyms(staging, key)
    name = F.col("nome_titular")
    return staging.select(
        "id_entrega",
        "linha",
        "data_compra",
        holder_pseudonym(key, name).alias("titular"),
        card_pseudonym(key, name, F.col("final_cartao")).alias("cartao"),
        *SHARED_COLUMNS,
    )
