"""Scalar column functions shared by the operators: parsing, printing, tokenizing, decoding."""

from riverkit.functions.binary import utf8_text
from riverkit.functions.numbers import jvm_double_text, parse_double, parse_int, parse_long
from riverkit.functions.text import blank_tokens, field, jvm_trim, split_fields

__all__ = [
    "blank_tokens", "field", "jvm_double_text", "jvm_trim", "parse_double",
    "parse_int", "parse_long", "split_fields", "utf8_text",
]
