"""Column expressions.  Every function returns a native Spark ``Column``; none runs Python per row."""

from tidewell.functions.text import (
    decode_utf8,
    encode_utf8,
    format_message_line,
    is_valid_utf8,
    split_tokens,
    utf16_length,
)
from tidewell.functions.sampling import hash_fraction_keep

__all__ = [
    "decode_utf8",
    "encode_utf8",
    "format_message_line",
    "hash_fraction_keep",
    "is_valid_utf8",
    "split_tokens",
    "utf16_length",
]
