"""A lightweight, rule-based Korean stemmer that needs no dictionary.

It splits particles from nouns and lemmatises predicates using suffix rules alone. The rules operate on
decomposed Hangul, because an ending can begin inside a syllable (멈춥니다 is 멈추 + ㅂ니다) and a particle's
form depends on whether a consonant precedes it. Irregular verbs and rare endings are left unchanged.

Several single-syllable particles also end common nouns (한도, 문의, 결과). These boundaries are only marked as
ambiguous here; `operators.language` resolves them from how the word is used elsewhere.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    lit,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

from msgscan.functions import text

PREDICATE_TAG = "/V"
PARTICLE_TAG = "/J"
AMBIGUOUS_BOUNDARY = "|"
HANGUL = r"\p{IsHangul}"

_VOWEL = r"[\u1161-\u1175]"
_FINAL = r"[\u11A8-\u11C2]"
_JAMO = r"[\u1100-\u11FF]"
_TWO_SYLLABLES = f"{_VOWEL}{_JAMO}{{1,2}}{_VOWEL}"
_WORD_END = "(?![^ ])"
# Marks a split within a word. It is replaced by a space last, so no rule mistakes a stem for the end of a word.
_MORPHEME_BOUNDARY = "~"

# Copula forms, and final and connective predicate endings. ᆸ and ᆻ are syllable-final consonants.
_COPULAS = "입니다|입니까|이에요|예요|이며|이었습니다"
_ENDINGS = "습니다|습니까|ᆸ니다|ᆸ니까|어요|아요|네요|지만|는데|거나|으면|(?:으)?(?:십시오|세요|려면|면서|시면|셔서)"
_PLAIN_ENDINGS = "다|고|어|던|음|으며|으나|으니|는지"
_TENSES = "(?:(?:으)?(?:셨|시))?(?:았|었|였)?(?:겠)?"
# Particle groups: two-syllable particles; single-syllable ones that rarely end a noun; and ambiguous ones that
# follow a consonant, a vowel, or either.
_LONG_PARTICLES = "에서|에게|한테|께서|까지|부터|보다|처럼|으로|마다"
_UNAMBIGUOUS_PARTICLES = (
    f"(?<={_FINAL})을|(?<={_VOWEL})를|(?<={_JAMO})에(?:는|도)?|(?<={_TWO_SYLLABLES})는"
)
_AFTER_CONSONANT = "이|은|과"
_AFTER_VOWEL = "가|와"
_AFTER_EITHER = "의|도|만"
# Maps contracted stem endings to their base forms. ᅧ, ᅪ and ᅯ are medial vowels.
_CONTRACTIONS = {
    "했|해": "하",
    "됐|돼": "되",
    "ᅧᆻ?": "ᅵ",
    "ᅪᆻ?": "ᅩ",
    "ᅯᆻ?": "ᅮ",
    "(?<=[ᅡᅥᅢ])ᆻ": "",
}

_PREDICATE = f"다{PREDICATE_TAG}"
_PARTICLE = f"{_MORPHEME_BOUNDARY}$0{PARTICLE_TAG}"
_REWRITES = (
    (f"(?<={_JAMO})(?=[0-9A-Za-z])|(?<=[0-9A-Za-z])(?={_JAMO})", " "),
    (f"(?:{_COPULAS}){_WORD_END}", f"{_MORPHEME_BOUNDARY}이{_PREDICATE}"),
    (
        f"(?<={_JAMO}){_TENSES}(?:{_ENDINGS}){_WORD_END}|(?<=[ᅧᅪᅯ]|해|돼)요{_WORD_END}",
        _PREDICATE,
    ),
    (
        f"(?:(?<={_JAMO})(?:았|었|였)|(?<=[ᅡᅥᅢᅧᅪᅯᅫ]ᆻ))(?:{_PLAIN_ENDINGS}){_WORD_END}",
        _PREDICATE,
    ),
    (
        f"(?<={_TWO_SYLLABLES}{_FINAL}?)(하|되)(?:는|고|여|어|면|며|기|게){_WORD_END}",
        f"$1{_PREDICATE}",
    ),
    *(
        (f"(?:{contraction})(?={_PREDICATE})", stem)
        for contraction, stem in _CONTRACTIONS.items()
    ),
    (
        f"(?=(?:하|되|드리){_PREDICATE})(?<={_TWO_SYLLABLES}{_FINAL}?)",
        _MORPHEME_BOUNDARY,
    ),
    (
        f"(?<={_JAMO})(?:{_LONG_PARTICLES})(?:는|도|만|의)?(?![^ {_MORPHEME_BOUNDARY}])",
        _PARTICLE,
    ),
    (f"(?:{_UNAMBIGUOUS_PARTICLES}){_WORD_END}", _PARTICLE),
    (
        f"(?=(?:{_AFTER_CONSONANT}|{_AFTER_EITHER}){_WORD_END})(?<={_TWO_SYLLABLES}{_FINAL})",
        AMBIGUOUS_BOUNDARY,
    ),
    (
        f"(?=(?:{_AFTER_VOWEL}|{_AFTER_EITHER}){_WORD_END})(?<={_TWO_SYLLABLES})",
        AMBIGUOUS_BOUNDARY,
    ),
    (f"(?=로{_WORD_END})(?<={_TWO_SYLLABLES}ᆯ?)", AMBIGUOUS_BOUNDARY),
    (_MORPHEME_BOUNDARY, " "),
)


def tag_morphemes(message: Column | str) -> Column:
    """Normalise text into space-separated morphemes, tagging predicates, particles and ambiguous boundaries."""
    tagged_text = text.decompose(text.normalize(message))
    for pattern, replacement in _REWRITES:
        tagged_text = regexp_replace(
            tagged_text,
            unicodedata.normalize("NFD", pattern),
            unicodedata.normalize("NFD", replacement),
        )
    return text.compose(tagged_text)


def resolve_ambiguous_boundaries(
    tagged_text: Column | str, confirmed_splits: Column | str
) -> Column:
    """Split the ambiguous words listed in the `confirmed_splits` array and remove the marker from the rest."""

    def resolve_word(word: Column) -> Column:
        split_word = concat(translate(word, AMBIGUOUS_BOUNDARY, " "), lit(PARTICLE_TAG))
        return when(array_contains(confirmed_splits, word), split_word).otherwise(
            translate(word, AMBIGUOUS_BOUNDARY, "")
        )

    return array_join(transform(split(tagged_text, " "), resolve_word), " ")


def morphemes(tagged_text: Column | str) -> Column:
    """Extract morphemes longer than one character from disambiguated text. Words matching no rule are not split."""
    return text.extract_matches(tagged_text, "[^ /]{2,}")
