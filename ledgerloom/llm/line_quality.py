"""Line-first quality rules: clean a text line by line, then judge it by what is left.

Each line is tested for missing letters, symbol clutter, shouting, navigation and boilerplate
phrases, and missing punctuation. Failing lines go. A document is rejected when its whole text
is too short or repeats itself, or when the failing lines held too large a share of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.columns import BLANKS, present, replace_text, words_of
from ledgerloom.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture, in lower case. They only count in short lines.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "enable javascript", "privacy policy", "terms of use",
    "terms of service", "licensed under", "released under the", "sign in", "log in", "read more", "click here",
    "skip to content", "back to top", "share this", "subscribe to our",
)
SENTENCE_MARKS = r"[.,;:!?…。、，！？؟،।]"


@dataclass(frozen=True)
class LineRules:
    """Limits of the line tests and of the document tests."""

    max_symbols_per_word: float = 0.2
    shouted_words: int = 4
    long_line_words: int = 40
    furniture_words: int = 15
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


RULES = LineRules()


def n_symbols(text: Column) -> Column:
    """How many clutter symbols a text has; most texts have none, which a search finds faster than a count."""
    return F.when(text.rlike("[" + SYMBOLS + "]"), F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).otherwise(0)


def word_chars(text: Column) -> Column:
    return F.length(F.array_join(words_of(text), ""))


def line_fails(line: Column, rules: LineRules = RULES) -> Column:
    """Whether a line with at least one word is clutter, shouting, page furniture or a word list.

    Only scripts with upper and lower case can shout.
    """
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    return (
        (n_symbols(line) > rules.max_symbols_per_word * words)
        | ((words <= rules.furniture_words) & line.rlike("(?i)" + "|".join(BOILERPLATE)))
        | ((words >= rules.shouted_words) & ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}"))
        | ~line.rlike(r"\p{L}")
        | ((words >= rules.long_line_words) & ~line.rlike(SENTENCE_MARKS))
    )


def judge_documents(docs: DataFrame, rules: LineRules = RULES) -> DataFrame:
    """``docs`` with the counts behind the verdict, ``clean_text`` and ``kept``.

    A null text counts as empty, an empty text fails for having too few words, and repeated rows
    are judged alike. Added columns: n_words, word_chars, n_symbols, n_dup_lines (lines equal to an
    earlier one), n_repeat_words (words inside three-word windows that occur more than once),
    base_failed, clean_text, kept. They replace columns of the same names.
    """
    text = present(F.col("text"))
    cut = docs.withColumns({"_words": words_of(text), "_lines": F.filter(F.split(text, "\n"), lambda l: F.btrim(l, F.lit(BLANKS)) != "")})
    word = lambda at: F.get(F.col("_words"), at)
    # Equal windows meet after sorting; the hash stands for the three words, the position tells them apart.
    windows = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, word(i + 1), word(i + 2)).alias("h"), i.alias("at")))
    met = cut.withColumn("_windows", F.sort_array(windows))
    hash_at = lambda i: F.get(F.col("_windows"), i)["h"]
    repeated = F.filter("_windows", lambda w, i: (w["h"] == hash_at(i + 1)) | (w["h"] == hash_at(i - 1)))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, at: F.struct((a["n"] + F.least(F.lit(3), at - a["last"])).alias("n"), at.alias("last")),
        lambda a: a["n"])
    counted = met.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": n_symbols(text).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_repeat_words": covered.cast("bigint"),
        "_good": F.filter("_lines", lambda l: ~line_fails(l, rules)),
    }).withColumn("clean_text", F.array_join("_good", "\n"))
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    left = F.when(F.size("_good") == F.size("_lines"), F.col("word_chars")).otherwise(word_chars(F.col("clean_text")))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (left >= (1 - rules.max_lost_share) * F.col("word_chars"))
    ).drop("_words", "_lines", "_windows", "_good")


def clean_documents(docs: DataFrame, rules: LineRules = RULES) -> DataFrame:
    """The accepted documents with their failing lines removed, in the columns of ``docs``."""
    named = docs.select(F.struct("*").alias("_row"), "text")
    # A plain filter would be pushed below the counts and repeat them for every word; a generator is not.
    accepted = F.when(F.col("kept"), F.array(F.struct("_row", F.col("clean_text").alias("_clean"))))
    kept = judge_documents(named, rules).select(F.explode_outer(accepted).alias("_kept")).where(F.col("_kept").isNotNull()).select("_kept._row.*", "_kept._clean")
    return replace_text(kept, F.col("_clean")).select(*docs.columns)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document and the counts behind it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.length("clean_text").cast("bigint").alias("clean_chars"))
