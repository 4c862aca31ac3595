import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ripple.functions.text import split_tokens

JAVA_WS = " \t\n\x0b\f\r"


def java_split(line):
    """Java's String.split("\\s"): split at each ASCII whitespace, drop trailing empties."""
    if line == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


CASES = [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a ", ["a"]),
    ("a\tb", ["a", "b"]),
    ("", [""]),
    (" ", []),
    ("a\u00a0b", ["a\u00a0b"]),
    ("x\u3000y z", ["x\u3000y", "z"]),
    ("a\u00a0 ", ["a\u00a0"]),
    ("a \u2028", ["a", "\u2028"]),
    ("\r\n", []),
    ("Word, word.\x0bword's", ["Word,", "word.", "word's"]),
]


def tokens(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i long, line string")
    got = df.select("i", split_tokens("line").alias("t")).collect()
    return {r["i"]: list(r["t"]) for r in got}


def test_edge_cases(spark):
    got = tokens(spark, [c[0] for c in CASES])
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected, CASES[i]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=list("ab" + JAVA_WS + "  é中"), max_size=12), min_size=1, max_size=20))
def test_matches_java_split(spark, lines):
    got = tokens(spark, lines)
    for i, line in enumerate(lines):
        assert got[i] == java_split(line), repr(line)


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(F.posexplode(split_tokens("line"))).count() == 0
