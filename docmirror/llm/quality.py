"""Quality rules: text statistics and a threshold table, in one projection.

Only built-in functions are used, so the rules run inside Spark's own
expression evaluation, row by row and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

#: Characters that prose rarely holds.
SYMBOL_PATTERN = "[#*$%&|<>]"

#: Frequent function words of English, French, German and Spanish, in lower case.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "it", "with",
              "le", "la", "les", "de", "des", "et", "un", "une", "que", "en",
              "der", "die", "das", "und", "zu", "von", "den", "mit", "ein", "ist",
              "el", "los", "las", "y", "del", "por", "con", "para", "una", "se")
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")


@dataclass(frozen=True)
class Rule:
    """A document passes while ``lowest <= part / whole <= highest``.

    A ``whole`` below ``judged_from`` is too little to judge by this ratio and passes,
    and so does a null ``part``.
    """

    name: str
    part: str
    whole: str
    lowest: float | None = None
    highest: float | None = None
    judged_from: int = 1

    def passes(self) -> Column:
        ratio = F.col(self.part) / F.when(F.col(self.whole) >= self.judged_from, F.col(self.whole))
        checks = F.lit(True)
        if self.lowest is not None:
            checks = checks & (ratio >= self.lowest)
        if self.highest is not None:
            checks = checks & (ratio <= self.highest)
        return F.coalesce(checks, F.lit(True))


#: The threshold table: one row per ratio.
RULES = (
    Rule("word_length", "word_chars", "n_words", lowest=2.0, highest=20.0),
    Rule("symbols", "n_symbols", "n_words", highest=0.1),
    Rule("stop_words", "n_stop_words", "n_words", lowest=0.01, judged_from=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", highest=0.5, judged_from=4),
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5


def _repeated_words(pairs: str) -> Column:
    """Number of words inside windows that occur twice or more.

    ``pairs`` holds every window's (hash, position), sorted, so equal windows
    are neighbours.  The positions of those with an equal neighbour, sorted
    again, are added up without counting an overlap twice.
    """
    end = F.array(F.struct(F.lit(None).cast("long").alias("g"), F.lit(None).cast("int").alias("i")))
    after = F.concat(F.slice(pairs, F.lit(2), F.greatest(F.size(pairs) - 1, F.lit(0))), end)
    like_last = F.zip_with(F.concat(end, F.col(pairs)), pairs, lambda a, b: F.struct(
        b["g"].alias("g"), b["i"].alias("i"), a["g"].eqNullSafe(b["g"]).alias("same")))
    repeated = F.zip_with(like_last, after, lambda a, b: F.when(a["same"] | a["g"].eqNullSafe(b["g"]), a["i"]))
    return F.aggregate(
        F.sort_array(F.array_compact(repeated)), F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, p: F.struct((s["n"] + F.least(F.lit(WINDOW), p - s["last"])).alias("n"), p.alias("last")),
        lambda s: s["n"])


def _paired(left: str, right: str, ahead: int) -> Column:
    """Hashes of each element of ``left`` with the one ``ahead`` places later in ``right``."""
    later = F.slice(right, F.lit(ahead + 1), F.greatest(F.size(right) - ahead, F.lit(0)))
    return F.zip_with(left, later, lambda a, b: F.xxhash64(a, b))


def _has_listed_language(docs: DataFrame, body: Column, language: str) -> Column:
    """Whether the stop words cover the text's language; one of unknown language counts if its letters are mostly Latin."""
    latin = 2 * F.regexp_count(body, F.lit(r"\p{IsLatin}")) >= F.regexp_count(body, F.lit(r"\p{L}"))
    if language not in docs.columns:
        return latin
    code = F.regexp_extract(F.lower(F.trim(F.col(language))), "^[a-z]+", 0)
    return F.when(code != "", code.isin(*STOP_WORD_LANGUAGES)).otherwise(latin)


def text_statistics(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Add word, symbol, line and repetition counts of ``text`` (null counts as empty).

    ``n_stop_words`` is null for a text in a language without listed stop words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        "*", F.array_remove(F.split(body, SPACE_PATTERN), "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda x: F.translate(x, SPACES, "") != "").alias("_lines"))
    counted = split.select(
        *docs.columns, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(_has_listed_language(docs, body, language), F.size(F.filter(
            "_words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long")).alias("n_stop_words"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_one"))
    # Hashes of two, four and then five words in a row: each step joins neighbours of the last.
    windows = (counted.withColumn("_two", _paired("_one", "_one", 1)).withColumn("_four", _paired("_two", "_two", 2))
               .withColumn("_five", F.slice(_paired("_four", "_one", 4), F.lit(1),
                                            F.greatest(F.size("_one") - (WINDOW - 1), F.lit(0))))
               .drop("_one", "_two", "_four"))
    pairs = F.when(F.size(F.array_distinct("_five")) < F.size("_five"), F.sort_array(
        F.transform("_five", lambda g, i: F.struct(g.alias("g"), i.alias("i")))))
    repeats = windows.withColumn("_pairs", pairs).drop("_five")
    return repeats.withColumn("n_repeat_words", F.when(F.col("_pairs").isNotNull(), _repeated_words("_pairs"))
                              .otherwise(0).cast("long")).drop("_pairs")


def judge_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                  language: str = "lang") -> DataFrame:
    """Add the statistics of ``text``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ten words and texts with more than
    20% of their words in repeated five-word windows; ``kept`` also asks for every
    rule of the threshold table.  Stop words are asked only of texts whose
    ``language``, a column of codes such as "en", has them listed.  A null or empty text has no words and fails.
    Each row is judged alone, so repeated rows get equal verdicts and an empty
    table gives an empty result.  Input columns named like a result column are
    replaced.
    """
    made = {"n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words",
            "n_repeat_words", "base_failed", "kept", "_words", "_lines", "_one", "_two", "_four", "_five", "_pairs"} - {text}
    counted = text_statistics(docs.drop(*made), text, language)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    passed = F.lit(True)
    for rule in rules:
        passed = passed & rule.passes()
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passed)
