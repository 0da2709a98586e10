"""Column expressions shared by the operators: text normalisation, strict
number parsing, rounding and repeatable per-key random draws."""

from lendwise.functions.text import WHITESPACE, strip_ws, plain_number, null_if_in
from lendwise.functions.numeric import round2, uniform_hash, clip

__all__ = [
    "WHITESPACE",
    "strip_ws",
    "plain_number",
    "null_if_in",
    "round2",
    "uniform_hash",
    "clip",
]
