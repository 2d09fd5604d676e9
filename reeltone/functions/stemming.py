"""Porter stemming of whole cleaned texts as a chain of native regex replacements.

The rules follow M. F. Porter, "An algorithm for suffix stripping" (1980), with widely used
extensions noted inline. The text is reversed first, so every word starts with its suffix right
after a space and stem conditions become simple lookaheads. A single replacement then applies a
step to every word in the text, so stemming needs no explode, join, shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Input is lowercase, so uppercase letters are safe to use as markers: Y is a y that acts as a
# consonant, and a trailing K protects a word from stemming.
CONSONANT_Y = "Y"
KEEP_MARKER = "K"

# Stem conditions, matched in reverse from the stem's last letter to its leading space. The measure
# of a stem is the number of times a vowel is followed by a consonant.
VOWEL = "[aeiouy]"
CONSONANT = "[^aeiouy ]"
ANY_STEM = ""
ONE_LETTER = "(?=[^ ] )"
NOT_ONE_LETTER = "(?![^ ] )"
TWO_OR_MORE_LETTERS = "(?=[^ ]{2})"
HAS_VOWEL = f"(?={CONSONANT}*+{VOWEL})"
MEASURE_ABOVE_0 = f"(?={VOWEL}*+{CONSONANT}++{VOWEL})"
MEASURE_ABOVE_1 = f"(?={VOWEL}*+{CONSONANT}++{VOWEL}++{CONSONANT}++{VOWEL})"
SHORT_SYLLABLE = (
    f"(?=(?![wx{CONSONANT_Y}]){CONSONANT}{VOWEL}{CONSONANT}++ |{CONSONANT}{VOWEL} )"
)
NEEDS_FINAL_E = f"{HAS_VOWEL}(?=ta|lb|zi|{SHORT_SYLLABLE})"


class SuffixRule(NamedTuple):
    """Rule that replaces ``suffix`` when the preceding stem matches ``condition``."""

    suffix: str
    replacement: str
    condition: str


def _build_rules(condition: str, **replacements: str) -> list[SuffixRule]:
    return [
        SuffixRule(suffix, replacement, condition)
        for suffix, replacement in replacements.items()
    ]


# Exceptions that the rules would stem incorrectly, with their correct stems.
INVARIANT_WORDS = "sky news howe proceed exceed succeed inning outing canning".split()
IRREGULAR_STEMS = {
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "innings": "inning",
    "outings": "outing",
    "cannings": "canning",
}

# Step 1a. Extension: "ties" becomes "tie", and words of one or two letters are unchanged.
PLURAL_RULES = [
    SuffixRule("sses", "ss", ANY_STEM),
    SuffixRule("ies", "ie", ONE_LETTER),
    SuffixRule("ies", "i", NOT_ONE_LETTER),
    SuffixRule("s", "", f"(?!s){TWO_OR_MORE_LETTERS}"),
]

# Step 1b. Extension: -ied is treated like -ies.
PARTICIPLE_RULES = [
    SuffixRule("ied", "ie", ONE_LETTER),
    SuffixRule("ied", "i", NOT_ONE_LETTER),
    SuffixRule("eed", "ee", MEASURE_ABOVE_0),
    *_build_rules(NEEDS_FINAL_E, ed="e", ing="e"),
    *_build_rules(HAS_VOWEL, ed="", ing=""),
]

# When step 1b removes -ed or -ing, it also collapses a doubled consonant other than l, s or z.
DOUBLED_CONSONANT = (
    rf"(?:(?<=de|gni)(?:(?![lsz])({CONSONANT})(?=\1)|{CONSONANT_Y}(?=y)))?"
)

# Step 1c. Extension: y must follow a consonant that is not the first letter.
FINAL_Y_RULES = [SuffixRule("y", "i", f"(?={CONSONANT}[^ ])")]

# Step 2. Extension: -alli is reduced first, -bli replaces the -abli rule, -fulli and -logi are added.
ADVERB_RULES = _build_rules(MEASURE_ABOVE_0, alli="al")
DOUBLE_SUFFIX_RULES = [
    *_build_rules(
        MEASURE_ABOVE_0,
        ational="ate",
        tional="tion",
        enci="ence",
        anci="ance",
        izer="ize",
        bli="ble",
        entli="ent",
        eli="e",
        ousli="ous",
        ization="ize",
        ation="ate",
        ator="ate",
        alism="al",
        iveness="ive",
        fulness="ful",
        ousness="ous",
        aliti="al",
        iviti="ive",
        biliti="ble",
        fulli="ful",
    ),
    SuffixRule("ogi", "og", f"(?=l){MEASURE_ABOVE_0}"),
]

# Step 3.
DERIVATIONAL_RULES = _build_rules(
    MEASURE_ABOVE_0,
    icate="ic",
    ative="",
    alize="al",
    iciti="ic",
    ical="ic",
    ful="",
    ness="",
)

# Step 4.
PLAIN_SUFFIXES = (
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize".split()
)
FINAL_SUFFIX_RULES = [
    *(SuffixRule(suffix, "", MEASURE_ABOVE_1) for suffix in PLAIN_SUFFIXES),
    SuffixRule("ion", "", f"(?=[st]){MEASURE_ABOVE_1}"),
]

# Steps 5a and 5b.
FINAL_E_RULES = [SuffixRule("e", "", f"{MEASURE_ABOVE_0}(?!{SHORT_SYLLABLE})")]
FINAL_DOUBLE_L_RULES = [SuffixRule("l", "", f"(?=l){MEASURE_ABOVE_1}")]

STEPS = (
    PLURAL_RULES,
    PARTICIPLE_RULES,
    FINAL_Y_RULES,
    ADVERB_RULES,
    DOUBLE_SUFFIX_RULES,
    DERIVATIONAL_RULES,
    FINAL_SUFFIX_RULES,
    FINAL_E_RULES,
    FINAL_DOUBLE_L_RULES,
)


def porter_stems(processed: Column) -> Column:
    """Stem every token in lowercase text. Tokens must be separated by single spaces."""
    text = F.regexp_replace(
        F.concat(F.lit(" "), processed, F.lit(" ")), "y(?<=[ aeiou]y)", CONSONANT_Y
    )
    text = F.reverse(_replace(text, "yy", f"y{CONSONANT_Y}"))

    exceptions = [word[::-1] for word in (*INVARIANT_WORDS, *IRREGULAR_STEMS)]
    text = F.regexp_replace(
        text, f" (?={_regex_alternation(exceptions)} )", f" {KEEP_MARKER}"
    )
    for word, stem in IRREGULAR_STEMS.items():
        text = _replace(
            text, f"{KEEP_MARKER}{word[::-1]}", f"{KEEP_MARKER}{stem[::-1]}"
        )
    for pattern, replacement in _iter_regex_passes():
        text = F.regexp_replace(text, f" {pattern}", f" {replacement[::-1]}")

    return F.trim(
        _replace(_replace(F.reverse(text), CONSONANT_Y, "y"), KEEP_MARKER, "")
    )


def _iter_regex_passes() -> Iterator[tuple[str, str]]:
    """Yield the suffix pattern to delete and the text to append for each regex pass.

    Consecutive delete-only steps match sequentially, so they are merged into one pass. Appended text
    never ends in a suffix from the same step, so a step can run its appending rules first and still
    apply at most one rule per word.
    """
    pending_deletions: list[str] = []
    for rules in STEPS:
        patterns = _patterns_by_appended_text(rules)
        deletion_pattern = patterns.pop("", None)
        if patterns and pending_deletions:
            yield _regex_sequence(pending_deletions), ""
            pending_deletions = []
        yield from (
            (pattern, appended_text) for appended_text, pattern in patterns.items()
        )
        if deletion_pattern:
            pending_deletions.append(
                deletion_pattern
                + (DOUBLED_CONSONANT if rules is PARTICIPLE_RULES else "")
            )
    yield _regex_sequence(pending_deletions), ""


def _patterns_by_appended_text(rules: list[SuffixRule]) -> dict[str, str]:
    """Build a step's deletion patterns, keyed by appended text. Only a word's longest suffix can match."""
    alternatives: dict[str, list[str]] = {}
    for suffix, replacement, condition in rules:
        shared_prefix = commonprefix([suffix, replacement])
        longer_suffixes = {
            rule.suffix for rule in rules if rule.suffix.endswith(suffix)
        } - {suffix}
        longest_match_guard = "".join(
            f"(?!{other.removesuffix(suffix)[::-1]})"
            for other in sorted(longer_suffixes)
        )
        alternatives.setdefault(replacement.removeprefix(shared_prefix), []).append(
            f"{suffix.removeprefix(shared_prefix)[::-1]}(?={shared_prefix[::-1]}{longest_match_guard}{condition})"
        )
    return {
        appended_text: _regex_alternation(patterns)
        for appended_text, patterns in alternatives.items()
    }


def _regex_alternation(patterns: list[str]) -> str:
    """Build an alternation grouped by first letter to prune branches. Each pattern must start with a letter."""
    if len(patterns) == 1:
        return patterns[0]
    tails_by_letter: dict[str, list[str]] = {}
    for pattern in patterns:
        tails_by_letter.setdefault(pattern[0], []).append(pattern[1:])
    branches = "|".join(
        f"{letter}(?:{'|'.join(tails)})" for letter, tails in tails_by_letter.items()
    )
    return f"(?=[{''.join(tails_by_letter)}])(?:{branches})"


def _regex_sequence(patterns: list[str]) -> str:
    """Build a regex that matches the patterns in order. Each is optional, but at least one must match."""
    if len(patterns) == 1:
        return patterns[0]
    return "".join(f"(?:{pattern})?+" for pattern in patterns) + "(?<! )"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
