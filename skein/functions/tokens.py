"""Tokenizer rules as JVM-side regular expressions.

Four rules are supported; they give different answers on the same text and all four are
kept because different word-count jobs rely on each:

* ``raw``        maximal runs of non-white-space characters, kept as they are
* ``lower``      the ``raw`` tokens, lower-cased
* ``word``       lower-case the text, then take runs of letters, numbers and underscore
* ``apostrophe`` runs of letters, numbers, underscore and the ASCII apostrophe, then
                 lower-case each token

White space is Unicode white space as Python's ``str.split()`` understands it, which adds
the information separators U+001C..U+001F to Java's ``\\s``. Lower-casing uses Spark's
``lower``, the Unicode default, locale-independent mapping (final sigma included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters that separate raw tokens: tab, line feed, vertical tab,
# form feed, carriage return, U+001C..U+001F, space, U+0085, no-break space U+00A0,
# U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITE_SPACE_CLASS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

RAW_TOKEN = f"[^{WHITE_SPACE_CLASS}]+"
WORD_TOKEN = r"[\p{L}\p{N}_]+"
APOSTROPHE_TOKEN = r"[\p{L}\p{N}_']+"

MODES = ("raw", "lower", "word", "apostrophe")


def _all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def tokens(text: Column | str, mode: str = "raw") -> Column:
    """Array of the tokens of ``text`` under one tokenizer rule, in text order."""
    text = F.col(text) if isinstance(text, str) else text
    if mode == "raw":
        return _all(text, RAW_TOKEN)
    if mode == "lower":
        # Lower-casing never creates or removes white space, and the final-sigma rule
        # does not look across white space, so lower-casing the line is the same as
        # lower-casing each token, and cheaper.
        return _all(F.lower(text), RAW_TOKEN)
    if mode == "word":
        return _all(F.lower(text), WORD_TOKEN)
    if mode == "apostrophe":
        return F.transform(_all(text, APOSTROPHE_TOKEN), lambda t: F.lower(t))
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")


def strip_non_ascii(word: Column | str) -> Column:
    """Remove every character above U+007F."""
    word = F.col(word) if isinstance(word, str) else word
    return F.regexp_replace(word, r"[^\x{00}-\x{7F}]", "")
