"""Normalize text obfuscated with homoglyphs, accents or leetspeak."""

import re
import unicodedata

# Upper- and lowercase Cyrillic, Greek and phonetic homoglyphs for each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒЬ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏł",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟø",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Digits and symbols used as letters. "1" can mean "i" or "l"; see ``expand_leet_variants``.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_TO_LATIN = {
    ord(glyph): latin for latin, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_TO_LETTERS = str.maketrans(LEET_SUBSTITUTIONS)
_ACCENT = re.compile("[\u0300-\u036f]")
# Treat a word's trailing symbols and leading exclamation marks as punctuation, not leetspeak.
_PUNCTUATION = re.compile(r"[@$!](?:(?<!\w.)(?<=!)!*|(?<![@$!].)[@$!]*+(?!\w))")
_LEET_CHARS = re.compile("[0-9@$!]+")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first use."""

    def __missing__(self, codepoint: int) -> str:
        normalized = unicodedata.normalize("NFKD", chr(codepoint).translate(_TO_LATIN))
        normalized = _ACCENT.sub("", normalized.translate(_TO_LATIN).casefold())
        self[codepoint] = "".join(map(self._kept, normalized))
        return self[codepoint]

    @staticmethod
    def _kept(character: str) -> str:
        category = unicodedata.category(character)
        if category == "Cf":
            return ""
        return (
            character
            if category[0] in "LMN" or character in LEET_SUBSTITUTIONS
            else " "
        )


_NORMALIZATION_TABLE = _LazyTranslationTable()


def normalize_text(text: str) -> str:
    """Return deobfuscated lowercase words, separated and surrounded by single spaces."""
    text = _PUNCTUATION.sub(" ", f" {text.translate(_NORMALIZATION_TABLE)} ")
    return f" {' '.join(_LEET_CHARS.sub(_decode_leet, text).split())} "


def expand_leet_variants(normalized_text: str) -> set[str]:
    """Return variants of the text with every ``1`` replaced by ``i``, or every ``1`` by ``l``."""
    return {normalized_text.replace("1", "i"), normalized_text.replace("1", "l")}


def _decode_leet(run: re.Match) -> str:
    """Decode a run of leetspeak characters only if it is adjacent to a letter."""
    in_word = run.string[run.start() - 1] != " " or run.string[run.end()] != " "
    return run[0].translate(_TO_LETTERS) if in_word else run[0]
