"""Judge texts by a table of thresholds, compiled into Spark column expressions.

A ``Threshold`` bounds one measure of a text, alone or as a share of another. ``measures`` holds the
expressions of all measures, and ``failed_rules`` turns a table of thresholds into one column with
the names of the rules that a text fails. Everything is built-in Spark functions in one projection
over the scan: no shuffle and no Python, and each text is settled within its own row.

Defined cases: a NULL text is like an empty one, without words; repeated rows are judged one by one;
other columns stay as they are, except those named like a result, which are replaced; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
WHITE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"

# The most common short words of English, German, French and Spanish, as they stand in running text.
STOP_WORDS = (
    "the", "and", "of", "to", "a", "is", "in", "that", "it", "for", "was", "on", "with", "as", "are", "be", "by", "at", "this", "from",
    "der", "die", "und", "den", "von", "das", "zu", "sich", "mit", "für", "des", "nicht", "auf", "ist", "dem", "im", "eine", "ein", "als",
    "la", "de", "le", "et", "les", "en", "un", "du", "que", "pour", "une", "qui", "est", "par", "sur", "au", "dans", "pas", "avec",
    "el", "y", "las", "los", "del", "con", "por", "se", "no", "una", "para", "es", "su", "al", "lo",
)


class Threshold(NamedTuple):
    """``measure`` must lie between ``least`` and ``most``, in percent of ``share_of`` if that is given."""

    rule: str
    measure: str
    share_of: str | None = None
    least: int | None = None
    most: int | None = None


# Texts that no training corpus should hold: too short, or made of repeated passages.
BASE_RULES = (
    Threshold("few words", "n_words", least=20),
    Threshold("repeated passages", "n_repeat_words", "n_words", most=30),
)
# Signs that a text is no prose.
PROSE_RULES = (
    Threshold("word length", "word_chars", "n_words", least=200, most=1500),
    Threshold("symbols", "n_symbols", "n_words", most=10),
    Threshold("stop words", "n_stop_words", "n_words", least=2),
    Threshold("repeated lines", "n_dup_lines", "n_lines", most=50),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), 0)


def _words_in_repeats(words: Column, n: int) -> Column:
    """How many words lie in windows of ``n`` words that occur twice or more; NULL if there are none.

    Hashes tell most texts without any repeat apart at once. In the others the windows are sorted as
    texts, so equal ones are neighbours; the starts of those, in order, give the words that they cover
    together.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (n - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, n)))
    may_repeat = _let(hashes, lambda own: F.size(F.array_distinct(own)) < F.size(own))
    windows = F.transform(starts, lambda i: F.struct(F.array_join(F.slice(words, i, n), " ").alias("window"), i.alias("start")))

    def repeated(ordered: Column) -> Column:
        def has_twin(x: Column, i: Column) -> Column:
            before, after = F.get(ordered, i - 1)["window"], F.get(ordered, i + 1)["window"]
            return F.coalesce(x["window"] == before, F.lit(False)) | F.coalesce(x["window"] == after, F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, has_twin), lambda x: x["start"]))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda start, i: F.least(F.lit(n), F.coalesce(F.get(starts, i + 1) - start, F.lit(n))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, more: total + more)

    exact = _let(_let(F.sort_array(windows), repeated), covered)
    return F.when(F.size(words) > n, F.when(may_repeat, exact))


def measures(text: Column) -> dict[str, Column]:
    """Whole numbers that describe a text, by name. Words are separated by ASCII white space."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WHITE, -1), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_replace(line, WHITE, "") != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, WHITE, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_stop_words": F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long"),
        "n_repeat_words": F.coalesce(_let(words, lambda own: _words_in_repeats(own, WINDOW_WORDS)), F.lit(0).cast("long")),
    }


def failed_rules(rules: tuple[Threshold, ...]) -> Column:
    """The names of the rules that a row of measures fails, in the table's order."""
    def failed(rule: Threshold) -> Column:
        value, unit = (F.col(rule.measure), F.lit(1)) if rule.share_of is None else (F.col(rule.measure) * 100, F.col(rule.share_of))
        low = F.lit(False) if rule.least is None else value < unit * rule.least
        high = F.lit(False) if rule.most is None else value > unit * rule.most
        return F.when(low | high, F.lit(rule.rule))
    return F.array_compact(F.array(*map(failed, rules)))


def judge_texts(docs: DataFrame, rules: tuple[Threshold, ...] = BASE_RULES + PROSE_RULES) -> DataFrame:
    """Add the measures of each text and ``failed``, the names of the rules that it fails."""
    found = measures(F.col("text"))
    kept = [c for c in docs.columns if c not in found and c != "failed"]
    return docs.select(*kept, *[c.alias(name) for name, c in found.items()]).withColumn("failed", failed_rules(rules))
