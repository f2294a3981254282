"""Base64 encoding and decoding of image payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_payload(content: Column) -> Column:
    """Encode as standard single-line base64; Spark's built-in wraps every 76 characters."""
    return F.replace(F.base64(content), F.lit("\r\n"))


def decode_payload(payload: Column) -> Column:
    """Decode standard base64, which may be line-wrapped; return null for invalid input.

    Spark's decoder ignores invalid characters, so the format is validated first.
    """
    text = F.regexp_replace(payload.cast("string"), r"[ \t\r\n]+", "")
    is_valid = (F.octet_length(text) % 4 == 0) & text.rlike(
        r"\A[A-Za-z0-9+/]*+={0,2}\z"
    )
    return F.when(is_valid, F.unbase64(text))
