"""Word counts and the reports built on them. Input is a DataFrame with a ``line`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrant.functions.sql import with_optimizer_barrier
from quadrant.functions.text import ASCII_WHITE_SPACE, TokenRule, lines_of
from quadrant.operators.ordering import OrderedGroups, running_sum
from quadrant.operators.skew import merger

EXACT_SUM_TYPE = "decimal(38, 0)"

_COUNT_PATTERN = r"\A[+-]?[0-9]{1,15}\z"

# 2^14 registers give a standard error of 0.8 percent.
_VOCABULARY_SKETCH_BITS = 14


def split_lines(
    documents: DataFrame, key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Explode documents into one ``(key, line_no, line)`` row per line."""
    lines = documents.select(
        key, F.posexplode(lines_of(F.col(text_col))).alias("place", "line")
    )
    return lines.select(
        key, (F.col("place").cast("bigint") + 1).alias("line_no"), "line"
    )


def words(lines: DataFrame, rule: TokenRule, keep: Sequence[str] = ()) -> DataFrame:
    """Tokenize lines into one row per ``word`` occurrence, retaining the ``keep`` columns."""
    tokens = lines.select(*keep, F.explode(rule.split(F.col("line"))).alias("word"))
    return tokens if rule.keeps_empty else tokens.where(F.col("word") != "")


def count_words(lines: DataFrame, rule: TokenRule, by: Sequence[str] = ()) -> DataFrame:
    """Return word counts as ``(*by, word, n)``.

    With partial aggregation, a frequent word is shuffled only once per task.
    """
    return words(lines, rule, by).groupBy(*by, "word").agg(F.count("*").alias("n"))


def sum_pairs(
    lines: DataFrame, by: Sequence[str] = (), sum_type: str = "bigint"
) -> DataFrame:
    """Sum and count the ``word<TAB>count`` lines per word; return ``(*by, word, n, n_lines)``.

    Malformed lines are dropped. Most lines are duplicates, so they are aggregated before parsing.
    Only the final sum has to fit ``sum_type``; intermediate sums may exceed it.
    """
    whitespace = F.lit(ASCII_WHITE_SPACE)
    fields = F.split(F.btrim("line", whitespace), "\t", 2).alias("halves")
    count = F.btrim(F.get("halves", 1), whitespace)
    return (
        lines.groupBy(*by, "line")
        .agg(F.count("*").alias("copies"))
        .select(*by, "copies", with_optimizer_barrier(fields))
        .where(count.rlike(_COUNT_PATTERN))
        .groupBy(*by, F.get("halves", 0).alias("word"))
        .agg(
            F.sum(count.try_cast("decimal(15, 0)") * F.col("copies"))
            .cast(sum_type)
            .alias("n"),
            F.sum("copies").alias("n_lines"),
        )
    )


def number_words(counts: DataFrame) -> DataFrame:
    """Add the row number ``word_no`` and running total ``running_n``, with words in byte order."""
    ordered = OrderedGroups.of(counts, by=[], order=["word"])
    return ordered.scan(
        word_no=running_sum(F.lit(1)), running_n=running_sum(F.col("n"))
    ).rows()


def top_words(lines: DataFrame, by: str, limit: int, rule: TokenRule) -> DataFrame:
    """Return ``(by, place, word, n, share)`` for the ``limit`` most frequent words per group.

    Spark applies the limit in every task before the shuffle, so no task receives a group's entire
    vocabulary. That is also why the totals come from an aggregation and not from the window.
    """
    counts = count_words(lines, rule, [by])
    totals = counts.groupBy(by).agg(F.sum("n").alias("total"))
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("n"), "word"))
    top = counts.withColumn("place", rank).where(F.col("place") <= limit)
    return top.join(totals, by).select(
        by, "place", "word", "n", F.expr("n / total").alias("share")
    )


def compare_token_rules(lines: DataFrame) -> DataFrame:
    """Return the words whose counts differ between the three token rules.

    The full text is split only once, on single spaces. The other rules split those tokens further,
    so they can run on the distinct tokens and their counts.
    """
    line = F.col("line")
    is_one_line = ~line.contains("\r") & ~line.contains("\n")
    line_array = F.when(is_one_line, F.array(line)).otherwise(
        lines_of(F.concat(line, F.lit("\n")))
    )
    file_lines = lines.select(F.explode(line_array).alias("line"))
    token_counts = count_words(file_lines, TokenRule.SINGLE_SPACE)

    count_cols = {
        TokenRule.SINGLE_SPACE: "n_space",
        TokenRule.TOKENIZED: "n_tokenized",
        TokenRule.WHITESPACE: "n_whitespace",
    }
    splits = F.array(*(rule.split(F.col("word")) for rule in count_cols))
    by_rule = token_counts.select("n", F.posexplode(splits).alias("rule", "words"))
    by_rule = by_rule.select("n", "rule", F.explode("words").alias("word"))

    def count_for_rule(index: int, rule: TokenRule) -> Column:
        is_counted = (F.col("rule") == index) & (
            (F.col("word") != "") | F.lit(rule.keeps_empty)
        )
        return F.sum(F.when(is_counted, F.col("n")).otherwise(0)).alias(
            count_cols[rule]
        )

    counts = by_rule.groupBy("word").agg(
        *(count_for_rule(*item) for item in enumerate(count_cols))
    )
    return counts.where("n_space != n_tokenized OR n_tokenized != n_whitespace")


def estimate_vocabulary(lines: DataFrame, by: str, rule: TokenRule) -> DataFrame:
    """Estimate the vocabulary size per group and overall.

    Returns ``(by, n_words, n_distinct)``, with a null ``by`` for the overall row.
    Only one HyperLogLog sketch per task and group is shuffled. Empty words are not counted.
    """
    tokens = lines.select(by, F.explode(rule.split(F.col("line"))).alias("word"))
    word = F.nullif(F.col("word"), F.lit(""))
    groups = tokens.groupBy(by).agg(
        F.count(word).alias("n_words"),
        F.hll_sketch_agg(word, _VOCABULARY_SKETCH_BITS).alias("sketch"),
    )
    overall = groups.selectExpr(
        "sum(n_words) AS n_words", "hll_union_agg(sketch) AS sketch"
    )
    return groups.unionByName(overall, allowMissingColumns=True).select(
        by,
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.hll_sketch_estimate("sketch").alias("n_distinct"),
    )


def frequent_words(
    lines: DataFrame, rule: TokenRule, inverse_support: int = 1000
) -> DataFrame:
    """Return ``(word, n_estimate, n_total)`` for words with frequency >= ``1 / inverse_support``.

    A Misra-Gries sketch with ``16 * inverse_support`` counters has an error below a quarter of that
    threshold, regardless of word order. Filtering at 75% of the threshold therefore keeps every
    frequent word and none below half the threshold. Sketches are merged in two stages.
    """
    num_counters = 16 * inverse_support
    sketches = (
        words(lines, rule)
        .groupBy(merger())
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input, which has no sketches to combine, produces no rows.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    top = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))", "n_total"
    )
    return top.where(
        F.col("count") >= F.col("n_total") * 0.75 / inverse_support
    ).select(F.col("item").alias("word"), F.col("count").alias("n_estimate"), "n_total")
