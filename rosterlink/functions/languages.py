"""Estimate a word's likelihood in each of several languages from its non-ASCII characters."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, regexp_count, regexp_replace, translate


@dataclass(frozen=True)
class Language:
    """A language's most frequent non-ASCII letters and the charsets used to encode it."""

    name: str
    common_letters: str
    charsets: tuple[str, ...]


def _decode_two_byte_range(charset: str, first_lead: int, last_lead: int) -> str:
    """Return the letters in a lead-byte range. CJK charsets store common letters contiguously."""
    leads = range(first_lead, last_lead + 1)
    byte_pairs = (bytes([lead, trail]) for lead in leads for trail in range(0x40, 0xFF))
    chars = (pair.decode(charset, "replace") for pair in byte_pairs)
    return "".join(char for char in chars if len(char) == 1 and char.isalpha())


_WESTERN_CHARSETS = ("windows-1252", "cp850", "macintosh")
_CENTRAL_EUROPEAN_CHARSETS = ("windows-1250", "iso-8859-2", "cp852")
_JAPANESE_LETTERS = _decode_two_byte_range(
    "euc-jp", 0xA4, 0xA5
) + _decode_two_byte_range("euc-jp", 0xB0, 0xCF)

# Ties are broken by list order: first by language, then by charset within the language.
LANGUAGES = (
    Language("Spanish", "áéíñóúü", _WESTERN_CHARSETS),
    Language("French", "àâçèéêëîïôùû", _WESTERN_CHARSETS),
    Language("German", "äöüß", _WESTERN_CHARSETS),
    Language("Portuguese", "àáâãçéêíóôõú", _WESTERN_CHARSETS),
    Language("Scandinavian", "åäæéöø", _WESTERN_CHARSETS),
    Language("Polish", "ąćęłńóśźż", _CENTRAL_EUROPEAN_CHARSETS),
    Language("Czech", "áčďéěíňřšťůýž", _CENTRAL_EUROPEAN_CHARSETS),
    Language("Hungarian", "áéíóöőúüű", _CENTRAL_EUROPEAN_CHARSETS),
    Language("Turkish", "çğıİöşü", ("windows-1254",)),
    Language("Baltic", "āąčēėęģīįķļņšūųž", ("windows-1257",)),
    Language(
        "Russian", "авдеиклмнопрстуя", ("windows-1251", "koi8-r", "cp866", "iso-8859-5")
    ),
    Language("Greek", "αάεέηήιίκλμνοόπρσςτυ", ("windows-1253", "iso-8859-7")),
    Language("Hebrew", "אבדהוילמםנןרשת", ("windows-1255",)),
    Language("Arabic", "ابةحدرسعلمنوي", ("windows-1256",)),
    Language("Korean", _decode_two_byte_range("euc-kr", 0xB0, 0xC8), ("euc-kr",)),
    Language("Japanese", _JAPANESE_LETTERS, ("shift_jis", "euc-jp")),
    Language(
        "Simplified Chinese", _decode_two_byte_range("gb2312", 0xB0, 0xD7), ("gbk",)
    ),
    Language(
        "Traditional Chinese", _decode_two_byte_range("big5", 0xA4, 0xC6), ("big5",)
    ),
)

# Typical mojibake patterns, mapped to their log probability in correctly decoded text.
_ANOMALY_PENALTIES = {
    r"[\x{FFFD}\p{Cc}\p{Co}]": -12,
    r"\p{Ll}\p{Lu}": -5,
    r"[A-Za-z][\pL&&\P{IsLatin}]|[\pL&&\P{IsLatin}][A-Za-z]": -8,
    r"[\p{IsLatin}&&\P{ASCII}](?=[\p{IsLatin}&&\P{ASCII}])": -2,
    r"\pL[^\pL\p{ASCII}\xa0’–](?=\pL)": -4,
    r"[^\pL\p{ASCII}\xa0](?=[^\pL\p{ASCII}])": -4,
}

# Log probabilities of a common punctuation mark and of any other non-letter character.
_PUNCTUATION = r"[\xa0‘’“”–—…€]"
_PUNCTUATION_LOG_PROB = -3.5
_OTHER_LOG_PROB = -9.0

# Log-probability penalties for a letter that is rare in the language, or uppercase mid-word.
_RARE_LETTER_PENALTY = -3.0
_CAPITAL_PENALTY = -0.5


def shape_log_prob(word: Column) -> Column:
    """Return the language-independent component of a word's log probability."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(word, lit(pattern))

    return (
        sum(
            count_matches(pattern) * penalty
            for pattern, penalty in _ANOMALY_PENALTIES.items()
        )
        + count_matches(r"(?<=\pL)[\p{Lu}&&\P{ASCII}]") * _CAPITAL_PENALTY
        + count_matches(_PUNCTUATION) * _PUNCTUATION_LOG_PROB
        + count_matches(rf"(?!{_PUNCTUATION})[^\pL\p{{ASCII}}]") * _OTHER_LOG_PROB
    )


def letters_log_prob(word: Column, language: Language) -> Column:
    """Return the language-specific component: the log probability of the non-ASCII letters."""
    letters = regexp_replace(word, r"[\PL\p{ASCII}]", "")
    rare_letters = translate(
        letters, language.common_letters + language.common_letters.upper(), ""
    )
    letter_log_prob = -math.log(len(language.common_letters))
    return (
        length(letters) * letter_log_prob + length(rare_letters) * _RARE_LETTER_PENALTY
    )
