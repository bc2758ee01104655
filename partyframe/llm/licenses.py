"""Sentence-based licence detection using only DataFrame operations, with no shuffle.

Follows German, Manabe and Inoue (A sentence-matching method for automatic license identification
of source code files, 2010). Each text is split into sentences, which are normalised and mapped to
the IDs of known licence sentences. Rules are then matched in order against the ID sequence. A rule
consumes the sentences it matches, so a later, shorter rule cannot match them again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    arrays_zip,
    col,
    concat,
    explode,
    expr,
    flatten,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from partyframe.functions.columns import literal_sql
from partyframe.llm.corpus import let, text_or_empty
from partyframe.llm.license_rules import (
    COMMON_LICENSES,
    UNKNOWN_SENTENCE,
    Rule,
    RuleSet,
)

# Split on sentence-ending punctuation (except the version abbreviation "v.") or on a blank line.
# A single line break is not a boundary, because licence headers are hard-wrapped.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*+\n"

# Maximum unknown fragments between two clauses, to allow for list numbers and abbreviations.
_MAX_GAP = 2


def scan_licenses(docs: DataFrame, rule_set: RuleSet = COMMON_LICENSES) -> DataFrame:
    """Return `doc_id`, `license`, `category`, `licenses` and `sentence_ids` for each input row.

    `licenses` lists every licence detected anywhere in the text, in rule order. `license` is the
    first match and `category` is its category. If no rule matches, `license` is null and `category`
    is `unknown` when the text contains known licence sentences, or `none` otherwise (including for
    null or empty text). `sentence_ids` lists the known sentences in order of appearance. Rows are
    processed independently, so duplicate rows and null IDs are preserved.
    """
    lowercase_text = lower(text_or_empty())
    sentence_ids = let(
        lowercase_text,
        lambda text: when(
            _has_license_keyword(text, rule_set), _extract_sentence_ids(text, rule_set)
        ).otherwise(array()),
    )
    # Use a generator (explode) so the optimizer does not inline these large expressions at every use.
    sentence_ids_df = docs.select(
        "doc_id", explode(array(sentence_ids)).alias("identifiers")
    )
    matches_df = sentence_ids_df.select(
        "doc_id",
        array_remove("identifiers", UNKNOWN_SENTENCE).alias("sentence_ids"),
        explode(array(_matching_rules(col("identifiers"), rule_set))).alias("found"),
    )
    return matches_df.selectExpr(
        "doc_id",
        "get(found, 0).license as license",
        "coalesce(get(found, 0).category, if(size(sentence_ids) > 0, 'unknown', 'none')) as category",
        "array_distinct(found.license) as licenses",
        "sentence_ids",
    )


def _has_license_keyword(text: Column, rule_set: RuleSet) -> Column:
    return text.rlike("|".join(map(re.escape, rule_set.cues)))


def _normalised(sentence: Column) -> Column:
    words = regexp_replace(
        regexp_replace(sentence, r"(?<![0-9])\.|\.(?![0-9])", " "),
        r"[^\p{L}\p{N}.]+",
        " ",
    )
    return replace(words, lit("licenc"), lit("licens"))


def _extract_sentence_ids(text: Column, rule_set: RuleSet) -> Column:
    """Map each sentence to its IDs. Multiple matches within a sentence are ordered by position."""

    def find_known_ids(sentence: Column) -> Column:
        positions = [
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b"))
            for pattern in rule_set.sentences.values()
        ]
        matches = arrays_zip(
            array(*positions).alias("place"),
            lit(list(rule_set.sentences)).alias("identifier"),
        )
        return sort_array(F.filter(matches, lambda match: match["place"] > 0))[
            "identifier"
        ]

    def classify_sentence(sentence: Column) -> Column:
        known_ids = when(
            _has_license_keyword(sentence, rule_set),
            let(_normalised(sentence), find_known_ids),
        )
        return let(
            known_ids,
            lambda ids: when(size(ids) > 0, ids).otherwise(
                array(lit(UNKNOWN_SENTENCE))
            ),
        )

    return flatten(transform(split(text, _SENTENCE_END), classify_sentence))


def _rule_sql(rule: Rule) -> str:
    pattern = f"(?: {UNKNOWN_SENTENCE}){{0,{_MAX_GAP}}} ".join(rule.sentences)
    fields = {
        "license": rule.license,
        "category": rule.category,
        "pattern": rf"\b{pattern}\b",
    }
    return f"struct({', '.join(f'{literal_sql(value)} as {name}' for name, value in fields.items())})"


def _matching_rules(sentence_ids: Column, rule_set: RuleSet) -> Column:
    rules = expr(f"array({', '.join(map(_rule_sql, rule_set.rules))})")
    no_matches = F.slice(rules, 1, 0)

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining_ids = regexp_replace(state["rest"], rule["pattern"], lit("-"))
        next_state = struct(
            remaining_ids.alias("rest"),
            concat(state["found"], array(rule)).alias("found"),
        )
        return when(rlike(state["rest"], rule["pattern"]), next_state).otherwise(state)

    initial_state = struct(
        array_join(sentence_ids, " ").alias("rest"), no_matches.alias("found")
    )
    return when(
        size(sentence_ids) > 0, aggregate(rules, initial_state, apply_rule)["found"]
    ).otherwise(no_matches)
