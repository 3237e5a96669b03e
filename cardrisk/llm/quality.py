"""Rules that keep readable prose, compiled into one Spark projection.

`THRESHOLDS` is a table: each row names a measure of a text and the range it
must lie in.  `verdict` turns the table into one column expression, so a corpus
is read once, without a shuffle or any user function.

The costly measure is the number of words in repeated passages.  Hashes of
all word windows are compared within a text; only texts that have a repeated
hash at all are sorted to find which words the repeats cover.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Words of a passage that counts as repeated; a power of two.
WINDOW = 8
# Repeated lines that any text may have; in one of a few lines they are a large share.
SPARED_LINES = 2

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
a an and are as at be by for from has he in is it its of on that the this to was were will with
am auf das dem den der des die ein eine er es für im in ist mit nicht sich sie und von zu
à au ce dans de des du elle en est et il la le les ne pas pour que qui sur un une
con de del el en es la las lo los no para por que se su un una y
""".split()

_ANY_CASE = sorted({*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS), *(w.upper() for w in STOP_WORDS)})

#: Measure, least and greatest value allowed; None leaves a side open.
THRESHOLDS = [
    ("n_words", 20, None),
    ("mean_word_chars", 2.0, 14.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_share", 0.03, None),
    ("dup_line_share", None, 0.3),
    ("repeat_word_share", None, 0.3),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it.

    Named columns would not do: a filter on the verdict pulls their
    expressions in, once for each mention.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    """Words of a text; white space at either end leaves no empty word."""
    return F.array_remove(F.split(text, SPACE), "")


def _window_hashes(words: Column) -> Column:
    """A hash of every run of `WINDOW` words, from hashes of runs half as long."""
    def doubled(runs: Column, step: int) -> Column:
        later = F.slice(runs, step + 1, F.greatest(F.size(runs) - step, F.lit(0)))
        longer = F.zip_with(runs, later, lambda a, b: F.xxhash64(a, b))
        return longer if 2 * step == WINDOW else _let(longer, lambda r: doubled(r, 2 * step))

    every = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda r: doubled(r, 1))
    return F.slice(every, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of `WINDOW` words found twice or more."""
    def places(ordered: Column) -> Column:
        same = lambda x, other: F.coalesce(x["hash"] == F.get(ordered, other)["hash"], F.lit(False))
        return F.sort_array(F.transform(
            F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        # A word is counted by the last repeated run that begins at or before it.
        own = F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(own, F.lit(0), lambda a, b: a + b)

    ordered = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return _let(_window_hashes(words), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h),
        _let(ordered(h), lambda o: _let(places(o), covered))).otherwise(0))


def _counts(text: Column) -> Column:
    """All counts of a text as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeats = _let(lines, lambda x: F.struct(
        F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    return _let(_words(text), lambda words: _let(repeats, lambda found: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        found["repeated"].cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: w.isin(_ANY_CASE))).cast("long").alias("n_stop_words"),
        found["all"].cast("long").alias("n_lines"))))


def _measures(counts: Column) -> dict[str, Column]:
    share = lambda part, whole="n_words": F.coalesce(F.try_divide(counts[part], counts[whole]), F.lit(0.0))
    return {
        "n_words": counts["n_words"],
        "mean_word_chars": share("word_chars"),
        "symbols_per_word": share("n_symbols"),
        "stop_word_share": share("n_stop_words"),
        "dup_line_share": F.when(counts["n_dup_lines"] > SPARED_LINES, share("n_dup_lines", "n_lines")).otherwise(0.0),
        "repeat_word_share": share("n_repeat_words"),
    }


def _failed(counts: Column, thresholds: list[tuple]) -> Column:
    """Names of the measures outside their range."""
    measures, outside = _measures(counts), []
    for name, least, most in thresholds:
        wrong = F.lit(False)
        if least is not None:
            wrong = wrong | (measures[name] < least)
        if most is not None:
            wrong = wrong | (measures[name] > most)
        outside.append(F.when(wrong, F.lit(name)))
    return F.array_compact(F.array(*outside))


def verdict(text: Column, thresholds: list[tuple] = THRESHOLDS) -> Column:
    """A struct of a text's ``counts`` and the measures that ``failed``; a null text is empty.

    A text is kept if nothing failed.  Null and empty texts fail on their
    number of words.
    """
    return _let(_counts(F.coalesce(text, F.lit(""))), lambda c: F.struct(
        c.alias("counts"), _failed(c, thresholds).alias("failed")))
