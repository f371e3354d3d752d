"""Masking, normalising and tokenising message text.

Letters, digits and whitespace follow their Unicode definitions throughout. Java's shorthand character classes are
ASCII-only, so the classes are defined explicitly.
"""

import sys
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    reflect,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    substring,
    transform,
    trim,
    when,
)

SPACE_CHARS = r"\p{Z}\t-\r\x1C-\x1F\x85"
WORD_CHARS = r"\p{L}\p{N}_"
SPACE = f"[{SPACE_CHARS}]"
NON_SPACE = f"[^{SPACE_CHARS}]"
WORD = f"[{WORD_CHARS}]"
SYMBOL = f"[^{WORD_CHARS}{SPACE_CHARS}]"
DIGIT = r"\p{Nd}"
EMOJI = r"[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}]"
COMBINING_MARK = rf"(?=\p{{M}})[{''.join(filter(unicodedata.combining, map(chr, range(sys.maxunicode + 1))))}]"
# Matches text made up only of ASCII words, precomposed Hangul syllables and spaces, which has no accents to strip.
_WITHOUT_ACCENTS = r"\A[가-힣 0-9a-zA-Z_]*\z"

# Patterns for URLs, email addresses and phone numbers. The lookbehinds don't affect the matches; they keep the
# search linear on long runs of non-whitespace characters.
URL = rf"(?:https?://|www\.){NON_SPACE}+"
URL_HINT = r"(?i)http|www|\.com|\.kr|\.net"
EMAIL_LIKE = f"(?<!{NON_SPACE}){NON_SPACE}+@{NON_SPACE}+"
EMAIL_ADDRESS = r"@(?<=[a-zA-Z0-9._%+-]@)[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
PHONE = f"{DIGIT}{{2,4}}[-{SPACE_CHARS}]?{DIGIT}{{3,4}}[-{SPACE_CHARS}]?{DIGIT}{{4}}"

# Mask names and their patterns, in the order they are applied.
MASKS = {"URL": f"(?i){URL}", "EMAIL": EMAIL_LIKE, "PHONE": PHONE}

# Korean and English stop words excluded by the boosted model.
STOP_WORDS = ("이", "그", "및", "를", "로", "수", "at", "in", "is", "the")


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all non-overlapping matches from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def match_count(text: Column | str, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words; null on null input."""
    return match_count(text, f"{NON_SPACE}+")


def is_blank(text: Column | str) -> Column:
    return ~or_empty(text).rlike(NON_SPACE)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_extract(text, f"(?s){NON_SPACE}(?:.*{NON_SPACE})?", 0)


def parse_integer(value: Column) -> Column:
    """Parse a value of any type as an integer, accepting forms such as 1 and 1.0; null otherwise."""
    return regexp_extract(value.cast("string"), r"\A(-?[0-9]+)(?:\.0*)?\z", 1).try_cast(
        "int"
    )


def excerpt(text: Column | str, length: int) -> Column:
    """Truncate text for display, always appending an ellipsis."""
    return concat(substring(or_empty(text), 1, length), lit("..."))


def mask(text: Column | str, name: str) -> Column:
    """Replace matches of the named mask's pattern with the placeholder `[name]`."""
    return regexp_replace(text, MASKS[name], f"[{name}]")


def _lowercase_and_mask(text: Column | str) -> Column:
    without_urls = regexp_replace(lower(or_empty(text)), URL, "[URL]")
    # The email regex is the most expensive, and most messages can skip it.
    without_emails = when(
        or_empty(text).contains("@"), mask(without_urls, "EMAIL")
    ).otherwise(without_urls)
    return mask(without_emails, "PHONE")


def normalize(text: Column | str) -> Column:
    """Normalise text to single-spaced lowercase words with URL, EMAIL and PHONE placeholders. Never returns null."""
    return trim(regexp_replace(_lowercase_and_mask(text), f"[^{WORD_CHARS}]+", " "))


def tokens(text: Column | str) -> Column:
    """Tokenise text into normalised words longer than one character."""
    return extract_matches(_lowercase_and_mask(text), f"{WORD}{{2,}}")


def plain_words(text: Column | str) -> Column:
    """Extract lowercase words longer than one character, without masking."""
    return extract_matches(lower(or_empty(text)), f"{WORD}{{2,}}")


def _normalize_unicode(method: str, text: Column | str, compatible: bool) -> Column:
    """Apply Unicode normalisation through the bundled ICU library, since Spark has no built-in function for it."""
    return reflect(
        lit("com.ibm.icu.text.Normalizer"), lit(method), or_empty(text), lit(compatible)
    )


def decompose(text: Column | str) -> Column:
    """Normalise to NFKD, decomposing accents and Hangul syllables and mapping wide and styled characters to plain."""
    return _normalize_unicode("decompose", text, compatible=True)


def compose(text: Column | str) -> Column:
    """Normalise to NFC."""
    return _normalize_unicode("compose", text, compatible=False)


def strip_accents(text: Column | str) -> Column:
    return regexp_replace(decompose(text), COMBINING_MARK, "")


def folded_words(normalized_text: Column | str) -> Column:
    """Extract all words from normalised text, lowercased and with accents stripped."""
    return extract_matches(strip_accents(lower(normalized_text)), f"{WORD}+")


def folded_text(normalized_text: Column) -> Column:
    """Join `folded_words` with single spaces, in NFC form. Most texts take a fast path that skips decomposition."""
    recomposed = compose(array_join(folded_words(normalized_text), " "))
    return when(
        normalized_text.rlike(_WITHOUT_ACCENTS), lower(normalized_text)
    ).otherwise(recomposed)


def mask_numbers(text: Column | str) -> Column:
    """Lowercase text, remove symbols, and replace each run of digits with NUM. Never returns null."""
    return regexp_replace(
        regexp_replace(lower(or_empty(text)), SYMBOL, ""), f"{DIGIT}+", "NUM"
    )


def content_words(text: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Split on whitespace and remove stop words, preserving order and duplicates."""
    return F.filter(
        extract_matches(text, f"{NON_SPACE}+"),
        lambda word: ~word.isin(list(stop_words)),
    )


def ngrams(words_col: str, max_n: int) -> Column:
    """Generate all space-joined n-grams of 1 to `max_n` words from the array column `words_col`."""

    def build_ngrams(n: int) -> Column:
        first_words = F.slice(words_col, 1, greatest(size(words_col) - (n - 1), lit(0)))
        return transform(
            first_words,
            lambda word, i: concat_ws(
                " ", word, *(get(words_col, i + offset) for offset in range(1, n))
            ),
        )

    return concat(words_col, *(build_ngrams(n) for n in range(2, max_n + 1)))
