"""Text and byte helpers shared by the message, cell, people and word jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(b: ColumnOrName) -> Column:
    """Bytes to text as UTF-8; each malformed sequence becomes U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(_col(b).cast("string"))


def is_valid_utf8(b: ColumnOrName) -> Column:
    """True when the bytes are a well-formed UTF-8 sequence (NULL for NULL)."""
    return F.is_valid_utf8(_col(b).cast("string"))


def encode_utf8(s: ColumnOrName) -> Column:
    """Text to its UTF-8 bytes."""
    return F.encode(_col(s), "UTF-8")


def utf16_length(s: ColumnOrName) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts 2.  NULL for NULL."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def split_tokens(s: ColumnOrName, sep: str = ",") -> Column:
    """Split like the JVM's ``String.split(sep)``: trailing empty pieces are dropped.

    ``""`` gives ``[""]``, a text made only of separators gives ``[]``, a NULL text gives
    NULL.  Leading and inner empty pieces, spaces, carriage returns and case are kept.
    """
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    s = _col(s)
    pat = re.escape(sep)
    trimmed = F.rtrim(s, F.lit(sep))
    return (
        F.when(s.isNull(), F.lit(None).cast("array<string>"))
        .when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pat, -1))
    )


def format_message_line(
    topic: ColumnOrName,
    group_id: str,
    consumer_id: str,
    partition: ColumnOrName,
    offset: ColumnOrName,
    payload: ColumnOrName,
) -> Column:
    """One labelled console line per message; a NULL payload prints as ``null``."""
    return F.format_string(
        "Topic:%s, GroupID:%s, Consumer ID:%s, PartitionID:%d, Offset:%d, Message Payload: %s",
        _col(topic),
        F.lit(group_id),
        F.lit(consumer_id),
        _col(partition),
        _col(offset),
        _col(payload),
    )
