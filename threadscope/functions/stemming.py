"""English Porter2 stemmer for lowercase words without apostrophes."""

import re

# Word lists and suffix tables from the published algorithm.
_IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT_WORDS = frozenset("sky news howe atlas cosmos bias andes".split())
_INVARIANT_SINGULARS = frozenset(
    "inning outing canning herring earring proceed exceed succeed".split()
)
_DOUBLE_CONSONANTS = tuple("bb dd ff gg mm nn pp rr tt".split())
_STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
_VALID_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

# A "y" that acts as a consonant is marked as "Y" during stemming.
_CONSONANT_Y_PATTERN = re.compile(r"(^|[aeiouy])y")
_VOWEL_PATTERN = re.compile(r"[aeiouy]")
_REGIONS_PATTERN = re.compile(
    r"(gener|commun|arsen|[^aeiouy]*[aeiouy]*.?)([^aeiouy]*[aeiouy]*.?)"
)
_SHORT_SYLLABLE_PATTERN = re.compile(r"[^aeiouy][aeiouy][^aeiouywxY]|[aeiouy][^aeiouy]")
_PARTICIPLE_PATTERN = re.compile(r"(eed|ed|ing)(?:ly)?$")
_MAX_SUFFIX_LENGTH = max(map(len, _STEP_2_SUFFIXES))

# Suffixes that the stemming rules can introduce, which may not appear in the original word.
_REWRITTEN_SUFFIX_PATTERN = re.compile(r"(?:(?<=b)le?|(?<=^[dlt])ie|(?<=.)[eiy])$")


def stem(word: str) -> str:
    if len(word) <= 2 or word in _INVARIANT_WORDS:
        return word
    if word in _IRREGULAR_STEMS:
        return _IRREGULAR_STEMS[word]
    if "y" in word:
        word = _CONSONANT_Y_PATTERN.sub(r"\1Y", word)
    r1, r2 = _REGIONS_PATTERN.match(word).span(2)
    word = _strip_plural_suffix(word)
    if word in _INVARIANT_SINGULARS:
        return word
    word = _strip_participle_suffix(word, r1)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in "aeiouy":
        word = word[:-1] + "i"
    word = _replace_suffix(word, _STEP_2_SUFFIXES, r1)
    word = _replace_suffix(word, _STEP_3_SUFFIXES, r2 if word.endswith("ative") else r1)
    word = _replace_suffix(word, _STEP_4_SUFFIXES, r2)
    return _strip_final_letter(word, r1, r2).replace("Y", "y")


def get_surface_prefix(word_stem: str) -> str:
    """Return the prefix shared by all words with this stem, e.g. "happ" for "happi", the stem of "happy"."""
    return _REWRITTEN_SUFFIX_PATTERN.sub("", word_stem, count=1)


def _ends_with_short_syllable(word: str) -> bool:
    return _SHORT_SYLLABLE_PATTERN.fullmatch(word[-3:]) is not None


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if word.endswith("s") and word[-2] not in "us" and _VOWEL_PATTERN.search(word[:-2]):
        return word[:-1]
    return word


def _strip_participle_suffix(word: str, r1: int) -> str:
    suffix_match = _PARTICIPLE_PATTERN.search(word)
    if not suffix_match:
        return word
    base = word[: suffix_match.start()]
    if suffix_match[1] == "eed":
        return base + "ee" if len(base) >= r1 else word
    if not _VOWEL_PATTERN.search(base):
        return word
    if base.endswith(_DOUBLE_CONSONANTS):
        return base[:-1]
    if base.endswith(("at", "bl", "iz")) or (
        len(base) == r1 and _ends_with_short_syllable(base)
    ):
        return base + "e"
    return base


def _replace_suffix(word: str, replacements: dict[str, str], region_start: int) -> str:
    """Replace the longest matching suffix if it lies within the region. Shorter matches are not tried."""
    for start in range(max(len(word) - _MAX_SUFFIX_LENGTH, 0), len(word) - 1):
        suffix = word[start:]
        if suffix in replacements:
            should_replace = start >= region_start and (
                suffix not in _VALID_PRECEDING_LETTERS
                or word[start - 1] in _VALID_PRECEDING_LETTERS[suffix]
            )
            return word[:start] + replacements[suffix] if should_replace else word
    return word


def _strip_final_letter(word: str, r1: int, r2: int) -> str:
    base = word[:-1]
    if word.endswith("e") and (
        len(base) >= r2 or (len(base) >= r1 and not _ends_with_short_syllable(base))
    ):
        return base
    return base if word.endswith("ll") and len(base) >= r2 else word
