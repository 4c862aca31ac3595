"""Column expressions shared by the operators (all JVM-side, no Python)."""

from ripple.functions.text import JAVA_WHITESPACE, split_tokens
from ripple.functions.format import sentence
from ripple.functions.numeric import nan_min, nan_max, add_nullable

__all__ = [
    "JAVA_WHITESPACE",
    "split_tokens",
    "sentence",
    "nan_min",
    "nan_max",
    "add_nullable",
]
