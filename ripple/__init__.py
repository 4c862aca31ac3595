"""ripple: keyed event analytics on Spark.

Composable DataFrame operators for keyed sensor readings and lines of text:
projections, filters and flat-maps; unions and two-input transforms; running
(per-row) aggregates per key; tumbling, sliding and session window statistics;
word counts; and hooks for user-defined row, aggregate and window functions.
Every operator is a plain function from DataFrame to DataFrame, so it composes
with ``DataFrame.transform`` and works on tables and, where noted, on streams.
"""

__version__ = "0.1.0"
