"""Normalisation and matching of manually entered text."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    initcap,
    lit,
    lower,
    regexp_replace,
    translate,
    trim,
    when,
)

# The characters with Unicode's White_Space property.
UNICODE_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The four ASCII separator characters are also trimmed from labels and headers.
TRIM_CHARS = UNICODE_WHITESPACE + "\x1c\x1d\x1e\x1f"

_ACCENTED_CHARS = "".join(
    letter
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
)
_ASCII_WORDS_PATTERN = r"^[A-Za-z]++(?: [A-Za-z]++)*+\z"
_CLEAN_LABEL_PATTERN = r"^[A-Z][a-z]*+(?:[ -][A-Z][a-z]*+)*+\z"


def strip(text: Column, characters: str = TRIM_CHARS) -> Column:
    """Trim ``characters`` from both ends. Spark's ``trim`` only removes plain spaces by default."""
    return btrim(text, lit(characters))


def clean_label(text: Column) -> Column:
    """Trim a label and convert it to title case: ``' on-hold'`` becomes ``'On-Hold'``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before
    each sequence of letters. Most labels are already clean and skip this step.
    """
    spaced = regexp_replace(strip(text), r"\p{L}+", " $0")
    title_cased = regexp_replace(initcap(spaced), r" (?=\p{L})", "")
    return when(text.rlike(_CLEAN_LABEL_PATTERN), text).otherwise(title_cased)


def loose_form(name: Column) -> Column:
    """Lowercase a name and normalise its whitespace so that spelling variants match."""
    return trim(regexp_replace(lower(name), f"[{UNICODE_WHITESPACE}]+", " "))


def bare_form(name: Column) -> Column:
    """Normalise like ``loose_form``, also stripping Latin accents, apostrophes and other punctuation."""
    base_chars = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_CHARS
    )
    unaccented = translate(lower(name), _ACCENTED_CHARS, base_chars)
    without_marks = regexp_replace(
        unaccented, r"[\p{InCombiningDiacriticalMarks}'’]", ""
    )
    normalised = loose_form(regexp_replace(without_marks, r"\p{P}", " "))
    return when(name.rlike(_ASCII_WORDS_PATTERN), lower(name)).otherwise(normalised)


def contains_text(
    text: Column, substring: str | Column, ignore_case: bool = False
) -> Column:
    """Check whether ``text`` contains ``substring``. Returns false for null input."""
    if ignore_case:
        text = lower(text)
        substring = lower(lit(substring))
    return coalesce(text.contains(substring), lit(False))


def in_list(value: Column, allowed: Iterable[str | Column]) -> Column:
    """Check exact membership. Never returns null, so a negated filter keeps null values."""
    return coalesce(value.isin(*allowed), lit(False))
