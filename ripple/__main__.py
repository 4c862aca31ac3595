"""``python -m ripple FOLDER``: print the running word count over the lines in FOLDER."""

import sys

from pyspark.sql import SparkSession

from ripple.plans.text import running_word_count


def main() -> None:
    if len(sys.argv) != 2:
        sys.exit(__doc__)
    spark = SparkSession.builder.appName("ripple").getOrCreate()
    running_word_count(spark, sys.argv[1]).show(100, truncate=False)


if __name__ == "__main__":
    main()
