"""Markup removal, normalization and tokenization of raw text.

These expressions scan every character of the corpus. The JVM matches a run of one simple character
class much faster than it searches for a rare character, so the patterns here match the text to
keep and try plain ASCII first.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltone.functions.arrays import evaluate_once, is_in_list

# Character class of Unicode whitespace plus the four ASCII separators U+001C to U+001F.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Typographic quotes that Penn Treebank tokenization treats as separate tokens.
QUOTE_MARKS = "«»“”‘’„"

# Contractions that Penn Treebank tokenization splits after their third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

# The 32 ASCII punctuation marks.
PUNCTUATION = r"\p{Punct}"

TAG = r"<[^>]+>"
LINE_BREAK_TAG = rf"<br[{WHITE_SPACE}]*+/?>"

# The only markup in most reviews. It can be matched literally, without a regex.
COMMON_BR_TAG = "<br />"

# A run of two or more letters, numbers or underscores.
WORD = r"[a-z]{2,}+(?= )|[\p{L}\p{N}_]{2,}"


def strip_tags(text: Column) -> Column:
    """Replace each ``<...>`` tag with a space. HTML entities and script bodies are preserved."""
    br_stripped = F.replace(text, F.lit(COMMON_BR_TAG), F.lit(" "))
    head, tail = _split_after_last_tag(text)
    tags_stripped = F.concat(F.regexp_replace(head, TAG, " "), tail)
    return F.when(br_stripped.contains("<"), tags_stripped).otherwise(br_stripped)


def count_tags(text: Column) -> Column:
    """Count the tags that :func:`strip_tags` replaces."""
    head, _ = _split_after_last_tag(text)
    return F.regexp_count(head, F.lit(TAG)).cast("long")


def _split_after_last_tag(text: Column) -> tuple[Column, Column]:
    """Split after the last ``>``. Searching beyond it would rescan the tail for each unmatched ``<``."""
    tail = F.substring_index(text, ">", -1)
    return F.substring(text, 1, F.length(text) - F.length(tail)), tail


def strip_line_breaks(text: Column) -> Column:
    """Replace each lowercase ``<br>`` or ``<br />`` tag with a space."""
    return F.regexp_replace(text, LINE_BREAK_TAG, " ")


def normalize(text: Column, keep: str = "") -> Column:
    """Lowercase text and remove ASCII punctuation not in ``keep``, so "well-made" becomes "wellmade"."""
    punctuation_pattern = (
        f"{PUNCTUATION}(?<![{re.escape(keep)}])" if keep else PUNCTUATION
    )
    return F.regexp_replace(F.lower(text), punctuation_pattern, "")


def normalize_whitespace(text: Column) -> Column:
    """Replace all whitespace between tokens with ASCII spaces."""
    return _join_matches(text, rf"(?:[ -~]+|[^{WHITE_SPACE}])++")


def apply_treebank_spacing(normalized_text: Column, punctuation: str = "") -> Column:
    """Normalize like :func:`normalize_whitespace`, and pad typographic quotes and ``punctuation`` with spaces."""
    spaced_text = _join_matches(
        normalized_text, rf"(?:[ -~]+|[^{QUOTE_MARKS}{WHITE_SPACE}])++|[{QUOTE_MARKS}]"
    )
    for char in punctuation:
        spaced_text = F.replace(spaced_text, F.lit(char), F.lit(f" {char} "))
    return spaced_text


def _join_matches(text: Column, pattern: str) -> Column:
    return F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), " ")


def remove_stop_words(
    text: Column, stop_words: Collection[str], contractions: Collection[str] = ()
) -> Column:
    """Remove stop words from space-separated text and join the remaining tokens with single spaces.

    Each word in ``contractions`` is first split into two tokens after its third letter.
    """
    excluded_tokens = {"", *stop_words}.difference(contractions)

    def filter_token(token: Column) -> Column:
        case_expr = F.when(is_in_list(token, excluded_tokens), None)
        for word in contractions:
            parts = [part for part in (word[:3], word[3:]) if part not in stop_words]
            case_expr = case_expr.when(token == word, " ".join(parts) or None)
        return case_expr.otherwise(token)

    return F.concat_ws(" ", F.transform(F.split(text, " "), filter_token))


def split_on_spaces(text: Column) -> Column:
    """Tokenize text that is delimited only by ASCII spaces, such as cleaned text."""
    return F.array_remove(F.split(text, " "), "")


def words(cleaned_text: Column) -> Column:
    """Extract the tokens used by vectorizers: runs of two or more letters, numbers or underscores."""
    return F.regexp_extract_all(cleaned_text, F.lit(WORD), 0)


def build_bigrams(sequence: Column) -> Column:
    """Build bigrams by joining each pair of adjacent tokens with a space."""
    return evaluate_once(sequence, _pairs)


def build_unigrams_and_bigrams(sequence: Column) -> Column:
    """Return the unigrams followed by their bigrams (see :func:`build_bigrams`)."""
    return evaluate_once(sequence, lambda tokens: F.concat(tokens, _pairs(tokens)))


def _pairs(sequence: Column) -> Column:
    return F.transform(
        F.slice(sequence, 2, F.array_size(sequence)),
        lambda next_token, index: F.concat(sequence[index], F.lit(" "), next_token),
    )


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return F.array_size(split_on_spaces(normalize_whitespace(text))).cast("long")


def token_count(cleaned_text: Column) -> Column:
    """Count the tokens in cleaned text from the number of spaces between them."""
    space_count = F.octet_length(cleaned_text) - F.octet_length(
        F.replace(cleaned_text, F.lit(" "))
    )
    return F.when(cleaned_text == "", 0).otherwise(space_count + 1).cast("long")


def char_count(text: Column) -> Column:
    """Count Unicode code points."""
    return F.length(text).cast("long")


def fingerprint(text: Column) -> Column:
    """Return a SHA-256 digest to shuffle or compare in place of the text, or empty bytes for null."""
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))
