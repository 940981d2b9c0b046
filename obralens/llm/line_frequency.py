"""Quality rules on a document's own words and on lines that many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obralens.llm.columns import SPACES, let, others, quoted, words
from obralens.llm.tables import written

SYMBOLS = "#*$%&|<>"


def _plain_line(line: Column) -> Column:
    """A line without case, digits and extra white space, so that counters and dates don't hide a template."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), "[\\x20\\x09-\\x0D]+", " "))


def _repeated_word_count(words: Column) -> Column:
    """Words in windows of three that occur twice or more.

    Windows are sorted by hash, so that equal ones are neighbours.
    """
    def covered(w: Column) -> Column:
        same = lambda x, at: F.coalesce(x["h"] == F.try_element_at(w, at)["h"], F.lit(False))
        repeated = F.filter(w, lambda x, i: same(x, i + 2) | ((i > 0) & same(x, F.greatest(i, F.lit(1)))))
        return F.size(F.array_distinct(F.flatten(F.transform(
            repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("at")))
    return F.when(F.size(words) >= 3, let(F.sort_array(windows), covered)).otherwise(0)


def _filled_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))


def text_measures(text: Column) -> Column:
    """Struct of counts of words, their characters, symbols, repeated lines and repeated words of one text."""
    lines = let(_filled_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    counted = let(words(text), lambda w: F.struct(F.size(w).alias("n"), _repeated_word_count(w).alias("repeated")))
    return let(counted, lambda c: F.struct(
        c["n"].cast("long").alias("n_words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.cast("long").alias("n_dup_lines"), c["repeated"].cast("long").alias("n_repeat_words")))


def template_lines(docs: DataFrame, text_col: str, host_col: str, max_share: float, min_documents: int) -> DataFrame:
    """Per host, the hashes of lines that more than ``max_share`` of its distinct texts hold.

    Texts with the same lines count as one, so that a text isn't taken for a
    template because it was copied often, and a line counts once for each text.
    A host can have no more such lines than its texts have lines on average,
    divided by ``max_share``, so the list stays short however large the host is.
    """
    lines = F.array_distinct(F.transform(_filled_lines(quoted(text_col)), lambda x: F.xxhash64(_plain_line(x))))
    texts = written(docs.select(F.xxhash64(quoted(host_col)).alias("host_key"), lines.alias("lines")).distinct(),
                    "distinct-texts")
    holders = (texts.select("host_key", F.explode("lines").alias("h"))
               .groupBy("host_key", "h").agg(F.count("*").alias("holders")).filter(F.col("holders") > min_documents))
    sizes = texts.groupBy("host_key").agg(F.count("*").alias("documents"))
    return (holders.join(sizes, "host_key").filter(F.col("holders") > max_share * F.col("documents"))
            .groupBy("host_key").agg(F.collect_list("h").alias("templates")))


def apply_quality_rules(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                        min_words: int = 50, max_repeat_share: float = 0.5,
                        max_line_share: float = 0.05, min_line_documents: int = 20,
                        min_left_share: float = 0.3) -> DataFrame:
    """Judge every document by its own words and by what is left of it without its host's template lines.

    ``base_failed`` tells that a text has fewer than ``min_words`` words or
    that three-word windows found more than once cover more than
    ``max_repeat_share`` of them.  Lines that more than ``max_line_share`` of
    a host's distinct texts share (and more than ``min_line_documents`` of them)
    are cut out of the text; a document that keeps less than ``min_left_share`` of
    its words is depleted.  ``kept`` is false for either.

    Returns all rows and columns, the text without template lines, the counts
    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of the whole
    text, ``n_words_left``, ``base_failed`` and ``kept``.  Null and blank texts
    have no words and fail; documents without a host count as one host; input
    columns with the name of a result are replaced.
    """
    results = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_words_left",
               "base_failed", "kept")
    # Once written, the list has a known size, so the planner can send it to the texts instead of moving them.
    templates = written(template_lines(docs, text_col, host_col, max_line_share, min_line_documents), "template-lines")
    text = F.coalesce(quoted(text_col), F.lit(""))
    listed = docs.select(F.struct(*others(docs, *results)).alias("row"), text.alias("text"),
                         F.xxhash64(quoted(host_col)).alias("host_key"))
    # A generator's result is computed once for each row, whatever is asked of it later.
    counted = listed.select("row", "text", "host_key", F.inline(F.array(text_measures(F.col("text")))))

    lines_left = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("templates", F.xxhash64(_plain_line(x))))
    cut = (counted.join(templates, "host_key", "left")
           .withColumn("left", F.when(F.col("templates").isNull(), F.col("text"))
                       .otherwise(F.array_join(lines_left, "\n"))))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    judged = (cut.withColumn("n_words_left", F.when(F.col("left") == F.col("text"), F.col("n_words"))
                             .otherwise(F.size(words(F.col("left"))).cast("long")))
              .withColumn("base_failed", failed)
              .withColumn("kept", ~failed & (F.col("n_words_left") >= min_left_share * F.col("n_words"))))
    kept_text = F.when(F.col("row")[text_col].isNotNull(), F.col("left")).alias(text_col)
    return judged.select(*[kept_text if c == text_col else F.col("row")[c].alias(c)
                           for c in docs.columns if c.lower() not in results], *results)
