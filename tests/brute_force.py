"""Unoptimized single-machine reference implementations that tests compare the library against."""

import math
import re
import string
from collections import Counter
from functools import cache, cached_property

import numpy as np

from tests.helpers import read_rows

FUSED_CONTRACTIONS = {"cannot", "gimme", "gonna", "gotta", "lemme", "wanna"}


def tokens(text, markup_pattern=r"<[^>]+>", treebank=True, keep=""):
    """Tokenize raw text, keeping stop words."""
    text = re.sub(markup_pattern, " ", text or "") if markup_pattern else text or ""
    text = "".join(
        char for char in text.lower() if char not in string.punctuation or char in keep
    )
    if not treebank:
        return text.split()
    words = "".join(
        f" {char} " if char in "«»“”‘’„!?" else char for char in text
    ).split()
    return [
        token
        for word in words
        for token in ([word[:3], word[3:]] if word in FUSED_CONTRACTIONS else [word])
    ]


def terms(cleaned_tokens, pairs=False, dropped=()):
    """Return the unigrams of cleaned tokens, plus bigrams if ``pairs`` is set."""
    words = [
        word
        for word in re.findall(r"\w\w+", " ".join(cleaned_tokens))
        if word not in dropped
    ]
    return words + [" ".join(bigram) for bigram in zip(words, words[1:]) if pairs]


def _parse_rules(text):
    return [tuple(rule.split(":")) for rule in text.split()]


# Porter stemmer exceptions and the suffix rules for steps 2 to 4, formatted as old:new.
STEM_EXCEPTIONS = dict(
    _parse_rules(
        """sky:sky news:news howe:howe proceed:proceed exceed:exceed succeed:succeed inning:inning
    outing:outing canning:canning skies:sky dying:die lying:lie tying:tie innings:inning outings:outing
    cannings:canning"""
    )
)
STEP_2 = _parse_rules(
    """ational:ate tional:tion enci:ence anci:ance izer:ize bli:ble alli:al entli:ent eli:e
    ousli:ous ization:ize ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous aliti:al
    iviti:ive biliti:ble fulli:ful logi:log"""
)
STEP_3 = _parse_rules("icate:ic ative: alize:al iciti:ic ical:ic ful: ness:")
STEP_4 = _parse_rules(
    """al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ion: ou: ism: ate: iti:
    ous: ive: ize:"""
)


def _consonant_vowel_pattern(word):
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word):
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_short_syllable(word):
    return (
        _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"
    ) or _consonant_vowel_pattern(word) == "vc"


def _replace_longest_suffix(word, rules, measure_threshold):
    matching_rules = [rule for rule in rules if word.endswith(rule[0])]
    old, new = max(matching_rules, key=lambda rule: len(rule[0]), default=("", ""))
    base = word.removesuffix(old)
    if _measure(base + "l" if old == "logi" else base) <= measure_threshold or (
        old == "ion" and base[-1] not in "st"
    ):
        return word
    return (
        _replace_longest_suffix(base + new, rules, measure_threshold)
        if old == "alli"
        else base + new
    )


def _strip_participle(word):
    if word.endswith("ied"):
        return word[:-1] if len(word) == 4 else word[:-2]
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = re.sub("(ed|ing)$", "", word)
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-2:-1] == base[-1] and _consonant_vowel_pattern(base)[-1] == "c":
        return base if base[-1] in "lsz" else base[:-1]
    return (
        base + "e" if _measure(base) == 1 and _ends_with_short_syllable(base) else base
    )


@cache
def stem(word):
    """Apply the Porter stemmer to a single word."""
    if word in STEM_EXCEPTIONS or len(word) <= 2:
        return STEM_EXCEPTIONS.get(word, word)
    if word.endswith("sses") or (word.endswith("ies") and len(word) != 4):
        word = word[:-2]
    elif not word.endswith("ss"):
        word = word.removesuffix("s")
    word = _strip_participle(word)
    if (
        word.endswith("y")
        and len(word) > 2
        and _consonant_vowel_pattern(word)[-2] == "c"
    ):
        word = word[:-1] + "i"
    word = _replace_longest_suffix(
        _replace_longest_suffix(_replace_longest_suffix(word, STEP_2, 0), STEP_3, 0),
        STEP_4,
        1,
    )
    if word.endswith("e") and _measure(word[:-1]) > _ends_with_short_syllable(
        word[:-1]
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


# WordNet's detachment rules per word class, formatted as inflected:base.
LEMMA_SUFFIX_RULES = {
    "n": _parse_rules("s: ses:s ves:f xes:x zes:z ches:ch shes:sh men:man ies:y"),
    "v": _parse_rules("s: ies:y es:e es: ed:e ed: ing:e ing:"),
    "a": _parse_rules("er: est: er:e est:e"),
    "r": [],
}


def murmur3(text):
    """Return the signed MurmurHash3 (x86, 32-bit, seed 0) of a string, computed block by block."""
    data, mask, state = text.encode(), 0xFFFFFFFF, 0
    for start in range(0, len(data), 4):
        block = int.from_bytes(data[start : start + 4], "little") * 0xCC9E2D51 & mask
        state ^= (block << 15 | block >> 17) * 0x1B873593 & mask
        if start + 4 <= len(data):
            state = ((state << 13 | state >> 19) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return state - (state >> 31 << 32)


def parse_csv(content):
    """Parse CSV text character by character. Return None if the quoting is malformed."""
    text, pos, records = content.removeprefix("\N{BYTE ORDER MARK}"), 0, []

    def at_field_end():
        return pos == len(text) or text.startswith((",", "\n", "\r\n"), pos)

    while pos < len(text):
        start, fields = pos, []
        while not fields or text.startswith(",", pos):
            pos, value = pos + bool(fields), []
            if text.startswith('"', pos):
                pos += 1
                while text.startswith('""', pos) or not text.startswith('"', pos):
                    if pos >= len(text):
                        return None
                    value.append(text[pos])
                    pos += 2 if text[pos] == '"' else 1
                pos += 1
                if not at_field_end():
                    return None
            while not at_field_end():
                value.append(text[pos])
                pos += 1
            fields.append("".join(value) or None)
        if pos > start:
            records.append(fields)
        pos += 2 if text.startswith("\r\n", pos) else 1
    return records


def judge_file(content):
    """Return a file's status, and its (review, sentiment) records if it is usable."""
    if content is None:
        return "missing", None
    records = parse_csv(content)
    if records == []:
        return "empty", None
    if records is None or any(len(record) > len(records[0]) for record in records):
        return "malformed", None
    if "review" not in records[0]:
        return "no_review_column", None
    header, *data = records
    rows = [
        dict(reversed(list(zip(header, record + [None] * len(header)))))
        for record in data
    ]
    status = "labelled" if "sentiment" in records[0] else "unlabelled"
    return status, [(row["review"], row.get("sentiment")) for row in rows]


def first_per_text(rows):
    """Deduplicate rows by review text, keeping the lowest ``review_id``."""
    rows_by_text = {}
    for row in sorted(rows, key=lambda row: row["review_id"]):
        rows_by_text.setdefault(row["review"], row)
    return list(rows_by_text.values())


def labelled(rows):
    """Return the rows with a valid sentiment label."""
    return [row for row in rows if row["sentiment"] in ("positive", "negative")]


def signs(rows):
    """Encode labels as +1 for positive rows and -1 otherwise."""
    return np.array([1.0 if row["sentiment"] == "positive" else -1.0 for row in rows])


class Corpus:
    """In-memory copy of the tables in a folder."""

    def __init__(self, folder):
        self.table = cache(lambda name: read_rows(folder, name))
        self.distinct = first_per_text(self.table("train_reviews"))
        self.training = labelled(self.distinct)
        self.testing = labelled(self.table("test_reviews"))

    def stop_words(self, list_name):
        """Return the stop words in the named list."""
        return {
            row["word"]
            for row in self.table("stop_words")
            if row["list_name"] == list_name
        }

    def clean(self, text, method="basic", extra_stop_words=()):
        """Clean text with the given method and return its tokens."""
        if method == "simple":
            raw_tokens, extra_stop_words = tokens(text, r"<br\s*/?>", treebank=False), [
                "br"
            ]
        else:
            raw_tokens = (
                tokens(text, None, keep="!?")
                if method == "preserve_exclamations"
                else tokens(text)
            )
        stop_words = self.stop_words("english") | {"film", "movie", *extra_stop_words}
        normalizers = {
            "stem": stem,
            "lemma": lambda token: self.lemma(token, self._classes.get(token, "n")),
        }
        return [
            normalizers.get(method, str)(token)
            for token in raw_tokens
            if token not in stop_words
        ]

    def bags(self, rows, method="basic", extra_stop_words=(), **options):
        """Return the term counts of each row."""
        return [
            Counter(
                terms(self.clean(row["review"], method, extra_stop_words), **options)
            )
            for row in rows
        ]

    def lemma(self, token, word_class):
        """Return a token's shortest lemma in the given word class, or the token itself if there is none."""
        base_forms = [
            token.removesuffix(old) + new
            for old, new in LEMMA_SUFFIX_RULES[word_class]
            if token.endswith(old)
        ]
        candidates = [
            token,
            *(sorted(self._irregular.get((token, word_class), [])) or base_forms),
        ]
        valid_lemmas = [
            word for word in candidates if (word, word_class) in self._lexicon
        ]
        return min(valid_lemmas, key=len, default=token)

    @cached_property
    def _lexicon(self):
        return {
            (row["lemma"], row["word_class"]) for row in self.table("lexicon_lemmas")
        }

    @cached_property
    def _irregular(self):
        lemmas_by_form = {}
        for row in self.table("irregular_forms"):
            lemmas_by_form.setdefault((row["form"], row["word_class"]), []).append(
                row["lemma"]
            )
        return lemmas_by_form

    @cached_property
    def _classes(self):
        class_by_prefix = {"J": "a", "V": "v", "R": "r"}
        return {
            row["token"]: class_by_prefix.get((row["tag"] or "")[:1], "n")
            for row in self.table("token_tags")
        }


def fit_idf(bags, vocab_size=None):
    """Return the smoothed IDF of the most frequent terms, sorted by term."""
    term_freq, doc_freq = Counter(), Counter()
    for bag in bags:
        term_freq.update(bag)
        doc_freq.update(bag.keys())
    vocabulary = sorted(
        sorted(term_freq, key=lambda term: (-term_freq[term], term))[:vocab_size]
    )
    return {
        term: math.log((1 + len(bags)) / (1 + doc_freq[term])) + 1
        for term in vocabulary
    }


class SparseMatrix:
    """A sparse feature matrix with a final column of ones for the intercept."""

    def __init__(self, bags, idf, weighting):
        term_index = {term: i for i, term in enumerate(idf)}
        entries = []
        for i, bag in enumerate(bags):
            weights = {term: count for term, count in bag.items() if term in idf}
            if weighting == "sublinear":
                weights = {term: 1 + math.log(count) for term, count in weights.items()}
            if weighting in ("tfidf", "sublinear"):
                weights = {term: value * idf[term] for term, value in weights.items()}
            norm = 1 if weighting == "count" else math.hypot(*weights.values())
            entries += [
                (i, term_index[term], value / norm) for term, value in weights.items()
            ]
            entries.append((i, len(idf), 1.0))
        self.rows, self.columns, self.values = map(np.array, zip(*entries))
        self.width = len(idf) + 1

    def times(self, coefs):
        """Return ``X @ coefs``, the margin of each row."""
        return np.bincount(self.rows, self.values * coefs[self.columns])

    def transposed_times(self, row_weights):
        """Return ``X.T @ row_weights``, the weighted sum of the rows."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )


def objective(matrix, y, coefs, classifier, penalty=1.0):
    """Return the training objective, its gradient and a Hessian-vector product function."""
    penalties = np.full(matrix.width, penalty)
    signed_margins = y * matrix.times(coefs)
    if classifier == "Logistic Regression":
        penalties[-1], error_prob = 0, np.exp(-np.logaddexp(0, signed_margins))
        loss, derivative, curvature = (
            np.logaddexp(0, -signed_margins),
            -error_prob,
            error_prob * (1 - error_prob),
        )
    else:
        hinge = np.maximum(0, 1 - signed_margins)
        loss, derivative, curvature = hinge**2, -2 * hinge, 2.0 * (hinge > 0)
    return (
        loss.sum() + (penalties * coefs**2).sum() / 2,
        matrix.transposed_times(y * derivative) + penalties * coefs,
        lambda direction: matrix.transposed_times(curvature * matrix.times(direction))
        + penalties * direction,
    )


def exact_fit(matrix, y, classifier, penalty=1.0, smoothing=1.0):
    """Fit in closed form (naive Bayes) or by Newton's method and return the coefficients, intercept last."""
    if classifier == "Multinomial Naive Bayes":
        class_totals = [matrix.transposed_times(1.0 * (y == sign)) for sign in (-1, 1)]
        negative, positive = (
            np.append(
                (total[:-1] + smoothing) / (total[:-1] + smoothing).sum(), total[-1]
            )
            for total in class_totals
        )
        return np.log(positive / negative)
    coefs = np.zeros(matrix.width)
    while True:
        loss, gradient, hessian = objective(matrix, y, coefs, classifier, penalty)
        if (gradient**2).sum() < 1e-9:
            return coefs
        step = _conjugate_gradient(hessian, -gradient)
        while objective(matrix, y, coefs + step, classifier, penalty)[0] > loss:
            step /= 2
        coefs = coefs + step


def solve_svc_dual(matrix, y):
    """Return the SVC coefficients using an active-set method on the dual, which is exact for any row norms."""
    signed_rows = np.zeros((len(y), matrix.width))
    signed_rows[matrix.rows, matrix.columns] = matrix.values * y[matrix.rows]
    gram = signed_rows @ signed_rows.T + np.eye(len(y)) / 2
    active = np.ones(len(y), bool)
    for _ in range(100):
        multipliers = np.zeros(len(y))
        multipliers[active] = np.linalg.solve(
            gram[active][:, active], np.ones(active.sum())
        )
        next_active = np.where(active, multipliers > 0, gram @ multipliers < 1 - 1e-9)
        if (next_active == active).all():
            return multipliers @ signed_rows
        active = next_active
    raise ArithmeticError("The active set does not settle.")


def _conjugate_gradient(hessian, rhs):
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = rhs.copy()
    while (residual_norm_sq := (residual**2).sum()) > 1e-3 * (rhs**2).sum():
        hessian_product = hessian(direction)
        step_size = residual_norm_sq / (direction * hessian_product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual**2).sum() / residual_norm_sq * direction
    return solution


def accuracy(matrix, y, coefs):
    """Return the fraction of rows classified correctly."""
    return float(np.mean((matrix.times(coefs) > 0) == (y > 0)))
