"""Line-first cleaning: rules judge each line, failing lines go, and a document that
loses too much of its text is rejected. Everything is a column expression."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
#: Phrases of site furniture and legal notices, in lower case.
BOILERPLATE = [
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "use cookies", "uses cookies",
    "enable javascript", "lorem ipsum", "click here", "read more", "subscribe to", "newsletter", "share this",
    "released under", "licensed under", "copyright ©", "copyright (c)", "public license", "skip to content",
]


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")


def _word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[ \\t\\n\\x0B\\f\\r]+", ""))


def _symbols(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^#*$%&|<>]+", ""))


def repeated_words(words: Column, size: int = 8) -> Column:
    """How many words lie in a window of ``size`` (a power of two) words that the
    text has at least twice."""

    def joined(hashes: Column, apart: int) -> Column:
        def pairs(h: Column) -> Column:
            n = F.size(h) - apart
            return F.zip_with(F.slice(h, 1, n), F.slice(h, apart + 1, n), lambda a, b: F.xxhash64(a, b))

        return _let(hashes, pairs)

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(ordered, lambda s: F.filter(
            s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-size).alias("at"))
        return F.aggregate(
            F.sort_array(F.transform(again, lambda x: x["i"])), start,
            lambda s, i: F.struct((s["n"] + F.least(F.lit(size), i - s["at"])).alias("n"), i.alias("at")),
            lambda s: s["n"])

    windows, apart = F.transform(words, lambda w: F.xxhash64(w)), 1
    while apart < size:
        windows = joined(windows, apart)
        apart *= 2
    some = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(words) > size, some).otherwise(F.lit(0).cast("long"))


def line_passes(line: Column, symbols_in_text: Column) -> Column:
    """Whether a line reads like prose. Symbols are counted only where the text has any."""
    symbols = (symbols_in_text > 0) & (10 * _symbols(line) > F.length(line))
    navigation = line.rlike("[|›»•·][^|›»•·]+[|›»•·]")
    shouting = (F.length(line) >= 20) & (F.upper(line) == line) & (F.lower(line) != line)
    # Short lines that end without a stop are headings, buttons and menu entries.
    unfinished = (F.length(line) < 50) & ~line.rlike(r"[.!?:;…。！？][\"'”’»)\]]*\s*$")

    def has_phrase(low: Column) -> Column:
        return reduce(or_, [F.contains(low, F.lit(x)) for x in BOILERPLATE])

    boilerplate = (F.length(line) < 400) & _let(F.lower(line), has_phrase)
    return ~(symbols | navigation | shouting | unfinished | boilerplate)


def clean_lines(docs: DataFrame, max_lost: float = 0.5, min_words: int = 20, max_repeated: float = 0.3) -> DataFrame:
    """Judge every document by its lines.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines equal to an earlier one), ``n_repeat_words``, ``base_failed`` (under
    ``min_words`` words, or over ``max_repeated`` of them in repeated windows),
    ``kept`` (not failed, and at most ``max_lost`` of the word characters stood in
    failing lines), ``n_lines``, ``lost_chars`` and ``clean_text`` (the passing lines).
    Lines without a word are not counted. A null or empty text has zero counts and is
    not kept. One row comes back for every row of ``docs``, repeated keys included;
    other columns are not used.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        _words(F.col("text")).alias("words"),
        _word_chars(F.col("text")).cast("long").alias("word_chars"),
        _symbols(F.col("text")).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "").alias("lines"),
    )
    judged = counted.select(
        "doc_id", "word_chars", "n_symbols", "lines",
        F.size("words").cast("long").alias("n_words"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(x.alias("line"), line_passes(x, F.col("n_symbols")).alias("passes"))).alias("judged"),
    )
    lost = F.aggregate(
        F.filter("judged", lambda x: ~x["passes"]), F.lit(0).cast("long"), lambda n, x: n + _word_chars(x["line"])
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return judged.withColumn("lost_chars", lost).select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("lost_chars") <= max_lost * F.col("word_chars"))).alias("kept"),
        F.size("lines").cast("long").alias("n_lines"), "lost_chars",
        F.array_join(F.filter("judged", lambda x: x["passes"])["line"], "\n").alias("clean_text"),
    )
