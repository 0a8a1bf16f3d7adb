"""Quality rules kept as a ledger of failure bits.

Each text is measured once and each rule is evaluated once; what is stored per
document are the measurements and one ``failed`` number whose bit *i* is set
when rule *i* failed. A policy is a named, versioned set of rules, so a verdict
is one bitwise AND, and the effect of adding or dropping a rule is computed
from counts per distinct ``failed`` value, without reading a text again.

A word is a run of characters other than ASCII white space. Policies from
``v2`` on measure texts in scripts without blanks by their characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
WINDOW = 8

#: Rule name -> condition that fails a document, in bit order. Append only:
#: stored ledgers refer to the bits.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "many_symbols": "10 * n_symbols > n_words",
    "long_words": "word_chars > 25 * n_words",
    "shouting": "2 * n_capitals > word_chars",
    "short": "2 * n_words + n_unspaced < 40",
    "symbols_in_text": "20 * n_symbols > 2 * n_words + n_unspaced",
    "long_spaced_words": "word_chars > 25 * n_words + 2 * n_unspaced",
}

#: Policy version -> names of its rules.
POLICIES = {
    "base": ["few_words", "repeated_passages"],
    "v1": ["few_words", "repeated_passages", "repeated_lines", "many_symbols", "long_words", "shouting"],
    "v2": ["short", "repeated_passages", "repeated_lines", "symbols_in_text", "long_spaced_words", "shouting"],
}

#: Characters of scripts that put no blanks between words; two of them count as one word.
UNSPACED = "\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}\\p{IsTibetan}"


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the measurements of each whole text (null: empty) added as
    ``n_words, word_chars, n_unspaced, n_capitals, n_symbols, n_lines, n_dup_lines, n_repeat_words``.

    ``n_unspaced`` counts characters of scripts without blanks, and is 0 where
    there are enough words of usual length.

    Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(body, F.lit(SPACE))
    words = F.when(bare != "", F.split(bare, "[\\x20\\x09-\\x0D]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    kept = lambda removed: F.char_length(F.regexp_replace(body, removed, "")).cast("long")
    out = (documents
           .withColumn("word_chars", kept("[\\x20\\x09-\\x0D]+"))
           .withColumn("n_capitals", kept("\\P{Lu}+"))
           .withColumn("n_symbols", kept("[^#*$%&|<>]+"))
           .withColumn("_lines", lines)
           .withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
           .withColumn("n_words", F.size("_words").cast("long"))
           .withColumn("n_unspaced", F.when((F.col("n_words") < 20) | (F.col("word_chars") > 12 * F.col("n_words")), kept(f"[^{UNSPACED}]+"))
                       .otherwise(F.lit(0).cast("long")))
           .withColumn("n_lines", F.size("_lines").cast("long"))
           .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")))
    return _repeated_words(out).drop("_lines", "_words")


def _repeated_words(df: DataFrame) -> DataFrame:
    """Words that lie in a ``WINDOW``-word window which the text holds twice or more."""
    # Hashes of two words, then of two pairs, then of two fours make those of eight.
    pair = lambda column, apart: F.zip_with(column, F.slice(column, apart + 1, F.size(column)), lambda a, b: F.xxhash64(a, b))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))
    twice = F.filter("_placed", lambda x, i: (F.get("_placed", i - 1)["h"] == x["h"])
                     | (F.get("_placed", i + 1)["h"] == x["h"]))
    # A window adds its words up to the next repeated window's first word.
    added = F.zip_with("_at", F.slice("_at", 2, F.size("_at")), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return (df.withColumn("_two", pair("_words", 1)).withColumn("_four", pair("_two", 2))
            .withColumn("_windows", F.slice(pair("_four", 4), 1, F.greatest(F.size("_words") - WINDOW + 1, F.lit(0))))
            .withColumn("_placed", placed)
            .withColumn("_at", F.sort_array(F.transform(twice, lambda x: x["at"])))
            .withColumn("n_repeat_words", F.coalesce(
                F.aggregate(added, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long"))
            .drop("_two", "_four", "_windows", "_placed", "_at"))


def with_failures(measurements: DataFrame) -> DataFrame:
    """The measurements with ``failed``: one bit for each rule that a document fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(RULES.values())]
    return measurements.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def fails(policy: str) -> Column:
    """Whether a document's ``failed`` bits break a policy."""
    names = list(RULES)
    mask = sum(1 << names.index(rule) for rule in POLICIES[policy])
    return F.col("failed").bitwiseAND(F.lit(mask)) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, that only it rejects, and that the policy rejects.

    Works on counts per distinct ``failed`` value, of which there are at most two to the number of rules.
    """
    names = list(RULES)
    counts = ledger.groupBy("failed").agg(F.count("*").alias("n"))
    mask = F.lit(sum(1 << names.index(rule) for rule in POLICIES[policy]))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
                                for rule in POLICIES[policy]]))
    broken = F.col("failed").bitwiseAND(mask)
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias
    return (counts.select("failed", "n", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(total(F.col("failed").bitwiseAND(F.col("r.bit")) != 0)("failing"),
                 total(broken == F.col("r.bit"))("only_this"), total(broken != 0)("rejected")))


def passing(documents: DataFrame, policy: str) -> DataFrame:
    """The documents that keep to a policy, with their columns as they are."""
    whole = documents.select(F.struct(*documents.columns).alias("_document"), "text")
    ledger = with_failures(measured(whole))
    # A filter would be moved below the measurements and repeat them for each
    # mention; it stays above a column that isn't a function of the row alone.
    once = F.when(F.monotonically_increasing_id() >= 0, F.col("failed"))
    return ledger.withColumn("failed", once).where(~fails(policy)).select("_document.*")
