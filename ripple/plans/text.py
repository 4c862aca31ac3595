"""Jobs over lines of text: tokens, word counts per window, running counts,
top words and approximate word statistics.

Repeated deliveries (rows sharing ``line_id``) count once. Tokens follow the
Java ``split("\\s")`` rules; words compare by exact code points, the empty
token included unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ripple.functions.text import split_tokens
from ripple.operators import rolling, words
from ripple.operators.rolling import Running
from ripple.operators.windows import window_bounds, window_column
from ripple.session import run_folder
from ripple.sources import distinct_deliveries, read_table

SECOND = 1_000
HOUR = 3_600_000
DAY = 86_400_000
TOP_K = 10
HEAVY_SHARE = 0.001


def lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Lines with repeated deliveries dropped, limited to ``columns`` plus ``line_id``."""
    df = read_table(spark, folder, "text_lines")
    if columns:
        df = df.select("line_id", *[c for c in columns if c != "line_id"])
    return distinct_deliveries(df, "line_id")


def line_tokens(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    """One row per token: ``line_id``, ``keep`` columns, ``pos`` and ``word``."""
    df = lines(spark, folder, "line", *keep)
    return words.tokenize(df, keep=["line_id", *keep], token="word")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line with its 0-based position."""
    df = lines(spark, folder, "line")
    return words.tokenize(df, keep=["line_id"], token="token").select("line_id", "pos", "token")


def final_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total count of each word over all lines."""
    return words.word_counts(line_tokens(spark, folder)).select("word", "count")


def word_totals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count of each word per UTC day of send time."""
    toks = line_tokens(spark, folder, "ts_ms").withColumn(
        "day_start", F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(DAY))
    )
    return words.word_counts(toks, by=["day_start"]).select("day_start", "word", "count")


def _windowed_counts(spark: SparkSession, folder: str, time_ms: str, size_ms: int) -> DataFrame:
    toks = line_tokens(spark, folder, time_ms)
    grouped = toks.groupBy(window_column(time_ms, size_ms).alias("window"), "word")
    out = grouped.agg(F.count(F.lit(1)).alias("count"))
    return out.select("word", *window_bounds("window"), "count")


def windowed_word_count(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Count of each word per 5 s tumbling window of send time, written out and
    returned as (word, count) without window bounds."""
    output = output or run_folder(spark, "windowed_word_count")
    counts = _windowed_counts(spark, folder, "ts_ms", 5 * SECOND)
    counts.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output).select("word", "count")


def processing_time_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count of each word per 5 s tumbling window of arrival time, with bounds."""
    return _windowed_counts(spark, folder, "arrival_ms", 5 * SECOND)


def running_word_count(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Running count per word over all tokens in (line_id, pos) order, one row
    per token; written out and returned.

    Common words are split into line-id ranges (see ``ripple.operators.rolling``)
    so no single task counts a whole word.
    """
    output = output or run_folder(spark, "running_word_count")
    toks = line_tokens(spark, folder)
    delivered = read_table(spark, folder, "text_lines").select("line_id")
    out = rolling.running_aggregates(toks, ["word"], ["line_id", "pos"], [Running("count", "count")], spread=delivered)
    out.select("line_id", "pos", "word", "count").write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def top_words_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent non-empty words per hour of send time, ranked."""
    toks = line_tokens(spark, folder, "ts_ms").filter(F.col("word") != F.lit(""))
    toks = toks.withColumn("window_start", F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(HOUR)))
    counts = words.word_counts(toks, by=["window_start"])
    top = words.top_words(counts, ["window_start"], TOP_K)
    return top.select("window_start", "rank", "word", "count")


def trending_words_daily(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` words per UTC day whose share of all words rose most since the day before.

    A day that follows one without words has no rows.
    """
    toks = line_tokens(spark, folder, "ts_ms").where("word != '' AND ts_ms IS NOT NULL")
    toks = toks.withColumn("day_start", F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(DAY)))
    counts = words.word_counts(toks, by=["day_start"])

    def day_before(value: str, along: WindowSpec) -> Column:
        return F.when(F.lag("day_start").over(along) == F.col("day_start") - DAY, F.lag(value).over(along))

    # One row per day, few enough for one task.
    totals = counts.groupBy("day_start").agg(F.sum("count").alias("_total"))
    totals = totals.withColumn("_total_before", day_before("_total", Window.orderBy("day_start")))
    by_word = Window.partitionBy("word").orderBy("day_start")
    compared = counts.withColumn("previous_count", F.coalesce(day_before("count", by_word), F.lit(0)))
    rise = F.col("count") / F.col("_total") - F.col("previous_count") / F.col("_total_before")
    rising = compared.join(totals.where("_total_before IS NOT NULL"), "day_start").withColumn("rise", rise).where("rise > 0")
    order = Window.partitionBy("day_start").orderBy(F.col("rise").desc(), "word")
    top = rising.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("day_start", "rank", "word", "count", "previous_count", "rise")


def approx_distinct_words_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct words per hour of send time (HyperLogLog++, 1% error).

    Repeated deliveries can't change the estimate, so they stay in.
    """
    lines = read_table(spark, folder, "text_lines")
    toks = words.tokenize(lines, keep=["ts_ms"], token="word").withColumn(
        "window_start", F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(HOUR))
    )
    return toks.groupBy("window_start").agg(
        F.approx_count_distinct("word", 0.01).cast("double").alias("distinct_est")
    )


def approx_top_words(spark: SparkSession, folder: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Heavy hitters: every word making up at least ``share`` of all tokens.

    Counts are exact (a partial/final aggregate per word, which the tail of
    rare words keeps cheap), so the estimate error is zero. The threshold
    compares with the token total, a scalar subquery that sums the token
    count of every distinct line, so it needs no second shuffle by word.
    """
    counts = words.word_counts(line_tokens(spark, folder))
    per_line = F.coalesce(F.size(split_tokens(F.col("line"))), F.lit(0))
    total = lines(spark, folder, "line").agg(F.sum(per_line)).scalar()
    heavy = counts.filter(F.col("count") >= total * F.lit(share))
    return heavy.select("word", F.col("count").alias("est_count"))
