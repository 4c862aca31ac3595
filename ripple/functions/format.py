"""String formatting for the weight and age sentences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentence templates: "<name>'s weight is <n> jin" and "<name>'s age is <n> years".
WEIGHT_TEMPLATE = ("的体重是", "斤")
AGE_TEMPLATE = ("的年龄是", "岁")


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def sentence(name: Column | str, value: Column | str, template: tuple[str, str]) -> Column:
    """``<name><middle><value><suffix>``; a null name or value prints as ``null``.

    Integers print in plain decimal with a leading ``-`` when negative, which is
    what a cast of an integer column to string gives.
    """
    name = F.col(name) if isinstance(name, str) else name
    value = F.col(value) if isinstance(value, str) else value
    middle, suffix = template
    return F.concat(_text(name), F.lit(middle), _text(value), F.lit(suffix))
