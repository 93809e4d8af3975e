"""Text corpus reports: line statistics, top words, keywords, bigrams and vocabulary size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.numbers import sum_or_zero
from streamtally.functions.sketches import distinct_sketch
from streamtally.functions.text import WORD_PATTERN, first_word, words
from streamtally.operators.ordered import with_preceding_aggregates
from streamtally.operators.ranking import top_n_per_group
from streamtally.operators.totals import with_group_totals
from streamtally.operators.words import count_words, line_statistics
from streamtally.sources.tables import DOCUMENTS, TEXT_LINES

TOP_WORDS = 100
KEYWORDS = 10


def line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile blank lines and line lengths per file, plus an overall row with a null file name.

    Lengths are in UTF-16 code units. The profile helps detect empty, truncated or unwrapped files.
    """
    agg_exprs = [expr.alias(name) for name, expr in line_statistics().items()]
    file_stats = TEXT_LINES.read(spark, data_dir).groupBy("file_name").agg(*agg_exprs)
    overall_stats = file_stats.agg(
        sum_or_zero("line_count").alias("line_count"),
        sum_or_zero("blank_lines").alias("blank_lines"),
        F.sum("total_length").alias("total_length"),
        F.min("min_length").alias("min_length"),
        F.max("max_length").alias("max_length"),
    )
    profile = file_stats.drop("mean_length").unionByName(
        overall_stats, allowMissingColumns=True
    )
    return profile.withColumn("mean_length", F.try_divide("total_length", "line_count"))


def top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 100 most frequent words, with their share of its total word count."""
    counts = count_words(DOCUMENTS.read(spark, data_dir), "text", "lang")
    top_words = top_n_per_group(
        counts, ["lang"], [F.desc("word_count"), "word"], TOP_WORDS, "word_rank"
    )
    language_totals = counts.groupBy(F.col("lang").alias("of_lang")).agg(
        F.sum("word_count").alias("size")
    )
    share = F.col("word_count") / F.col("size")
    return top_words.join(
        language_totals, F.col("lang").eqNullSafe(F.col("of_lang"))
    ).select("lang", "word", "word_rank", "word_count", share.alias("share"))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords for each file, ranked by TF-IDF.

    A word's weight is its count in the file times ``ln(total files / files containing the word)``.
    """
    lines = TEXT_LINES.read(spark, data_dir)
    total_files = lines.agg(F.count_distinct("file_name")).first()[0]
    # Always 1, but referencing word_count lets both sides of the join reuse one scan of the text.
    file_indicator = F.least("word_count", F.lit(1))
    counts = count_words(lines, "line_text", "file_name").withColumn(
        "file_count", file_indicator
    )
    tf_idf = with_group_totals(
        counts, ["word"], ["file_name"], {"file_count": F.sum}
    ).withColumn(
        "weight", F.col("word_count") * F.log(total_files / F.col("file_count"))
    )
    # Round so that floating-point error does not break ties between mathematically equal weights.
    order_by = [F.round("weight", 6).desc(), "word"]
    return top_n_per_group(
        tf_idf, ["file_name"], order_by, KEYWORDS, "word_rank"
    ).select("file_name", "word", "word_rank", "word_count", "file_count", "weight")


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams, including those that span lines but not those that span files.

    Bigrams within a line are counted map-side. Only each line's first and last word are
    shuffled, to find the bigrams that cross a line boundary.
    """
    lines = TEXT_LINES.read(spark, data_dir).where(
        F.col("line_text").rlike(WORD_PATTERN)
    )
    num_bigrams = F.size("words") - 1
    bigrams = F.arrays_zip(
        F.slice("words", 1, num_bigrams), F.slice("words", 2, num_bigrams)
    )
    within_line_bigrams = lines.select(words("line_text").alias("words")).select(
        F.inline(bigrams)
    )

    boundary_words = lines.select(
        "file_name",
        "line_id",
        first_word("line_text").alias("first"),
        F.reverse(first_word(F.reverse("line_text"))).alias("last"),
    )
    lagged_words = with_preceding_aggregates(
        boundary_words,
        ["file_name"],
        [F.col("line_id")],
        previous={"before": F.col("last")},
    )
    cross_line_bigrams = lagged_words.where(F.isnotnull("before")).select(
        "before", "first"
    )
    bigram_cols = ["first_word", "second_word"]
    return (
        within_line_bigrams.union(cross_line_bigrams)
        .toDF(*bigram_cols)
        .groupBy(*bigram_cols)
        .agg(F.count("*").alias("pair_count"))
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and approximate distinct word counts per file and overall (null file name)."""
    file_stats = (
        TEXT_LINES.read(spark, data_dir)
        .select("file_name", F.explode_outer(words("line_text")).alias("word"))
        .groupBy("file_name")
        .agg(
            F.count("word").alias("word_total"), distinct_sketch("word").alias("sketch")
        )
    )
    overall_stats = file_stats.agg(
        sum_or_zero("word_total").alias("word_total"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return file_stats.unionByName(overall_stats, allowMissingColumns=True).select(
        "file_name",
        "word_total",
        F.hll_sketch_estimate("sketch").alias("approx_distinct_words"),
    )
