"""Rule-based licence detection following German, Manabe and Inoue (2010), using built-in functions and no shuffle.

Each text is converted to a sequence of sentence ids, with gap markers for unmatched sentences. Ordered rules are matched
against that sequence, so they can distinguish licences that differ only by one clause or by clause order.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_GRANT,
)
from faregauge.operators.frames import rows_to_literal, with_pushdown_barrier

GAP = "_"
# Notices are line-wrapped, so a single newline is not a sentence boundary. A line with no letters or digits is.
SENTENCE_END = r"[.!?]\s|\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect licences in the full text of `docs` (`doc_id`, `text`), returning one row per input row.

    `licenses` lists the detected names. `license` and `category` describe the most restrictive one, with ties going
    to the name that sorts last, and are null if none is found. `sentences` holds the matched sentence ids as evidence,
    with `_` for unmatched text between them. "All rights reserved" applies only if no licence is granted.

    Null or empty texts have no licence. Rows with null or duplicate ids are scanned normally, other columns are
    ignored, and empty input produces empty output.
    """
    lowercased = with_pushdown_barrier(
        docs.select("doc_id", F.lower("text").alias("text"))
    )
    tagged = with_pushdown_barrier(
        lowercased.select(
            "doc_id", _extract_sentence_ids(F.col("text")).alias("sentences")
        )
    )
    matched = with_pushdown_barrier(
        tagged.withColumn("rules", _matching_rules(F.col("sentences")))
    )
    strictest = F.array_max("rules")
    return matched.select(
        "doc_id",
        strictest["license"].alias("license"),
        F.get(F.lit(list(CATEGORIES)), strictest["strictness"]).alias("category"),
        F.sort_array(F.array_distinct("rules.license")).alias("licenses"),
        "sentences",
    )


def _extract_sentence_ids(text: Column) -> Column:
    """Convert lowercase text to space-separated sentence ids, without leading, trailing or repeated gaps."""
    sentences = F.filter(
        F.split(text, SENTENCE_END), lambda sentence: sentence.rlike(r"\p{L}{2}")
    )
    normalised = F.transform(
        sentences,
        lambda sentence: F.when(_has_keyword(sentence), _normalise_sentence(sentence)),
    )
    joined = F.array_join(F.transform(normalised, _match_sentence_ids), " ")
    cleaned = F.regexp_replace(
        F.regexp_replace(joined, f" {GAP}[ {GAP}]*(?= |$)", f" {GAP}"),
        f"^[ {GAP}]+| {GAP}$",
        "",
    )
    return F.when(_has_keyword(text), cleaned).otherwise("")


def _has_keyword(text: Column) -> Column:
    return functools.reduce(operator.or_, map(text.contains, KEYWORDS))


def _normalise_sentence(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    return F.replace(words, F.lit("licence"), F.lit("license"))


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the ids of the patterns matching a normalised sentence, ordered by match position.

    Several patterns can match because lines without full stops are merged into one sentence.
    """
    positions = F.array(
        *(
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
                F.lit(name).alias("name"),
            )
            for name, pattern in SENTENCE_PATTERNS.items()
        )
    )
    matched_ids = F.array_join(
        F.sort_array(F.filter(positions, lambda match: match["place"] > 0))["name"], " "
    )
    fallback = F.when(sentence.rlike(UNKNOWN_GRANT), "unknown_grant").otherwise(GAP)
    return F.when(
        sentence.isNotNull(), F.regexp_replace(matched_ids, "^$", fallback)
    ).otherwise(GAP)


def _matching_rules(sentence_ids: Column) -> Column:
    """Apply the rules in order and return those that match. Matched sentences are unavailable to later rules."""
    schema = "strictness int, license string, sentences string, yields boolean"
    # Separate ids with two spaces so that adjacent matches do not overlap.
    rows = [
        (
            CATEGORIES.index(r.category),
            r.license,
            f" {r.sentences.replace(' ', '  ')} ",
            r.yields,
        )
        for r in RULES
    ]

    def make_state(remaining: Column, matches: Column) -> Column:
        return F.struct(remaining.alias("left"), matches.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        is_match = acc["left"].contains(rule["sentences"]) & ~(
            rule["yields"] & (F.size(acc["found"]) > 0)
        )
        remaining = F.replace(acc["left"], rule["sentences"], F.lit(f" {GAP} "))
        return F.when(
            is_match, make_state(remaining, F.concat(acc["found"], F.array(rule)))
        ).otherwise(acc)

    padded_ids = F.regexp_replace(sentence_ids, "^| |$", "  ")
    no_matches = rows_to_literal([], schema)
    matches = F.aggregate(
        rows_to_literal(rows, schema), make_state(padded_ids, no_matches), apply_rule
    )["found"]
    return F.when(sentence_ids != "", matches).otherwise(no_matches)
