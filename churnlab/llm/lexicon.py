"""Match words, stems and phrases in obfuscated text with a single Aho-Corasick automaton."""

import re
import unicodedata
from collections import Counter
from collections.abc import Sequence
from functools import cached_property

import ahocorasick

# Upper- and lowercase Cyrillic, Greek and phonetic homoglyphs of Latin letters.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒЬ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕΕε",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙıӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Leetspeak substitutions. "1" can mean "i" or "l", so all three normalize to "i".
SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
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

# The soft hyphen, the zero-width spaces and joiners, and the byte order mark.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

_TO_LATIN = {
    ord(glyph): letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_TO_LATIN |= dict.fromkeys(map(ord, INVISIBLE), "")
_HOMOGLYPH_PATTERN = re.compile(f"[{''.join(map(chr, _TO_LATIN))}]+")
_TO_LETTERS = str.maketrans(SUBSTITUTIONS)

# Match up to three digits or two symbols next to a letter, and "!" only inside a word. Every
# branch starts by consuming one such character, so the regex engine skips plain text quickly.
_LETTER = r"[^\W\d_]"
_LEETSPEAK_PATTERN = re.compile(
    rf"[0-9@$!](?:(?<={_LETTER}!)(?={_LETTER})"
    rf"|(?<!!)(?<![0-9@$].)(?:[0-9@$][0-9]?)?(?={_LETTER})"
    rf"|(?<={_LETTER}[^!])(?:[0-9@$][0-9]?)?(?![0-9@$]))"
)
_SEPARATORS = re.compile(r"[^\w ]+")


def normalize_words(text: str) -> list[str]:
    """Split text into words after normalizing case, homoglyphs and leetspeak."""
    text = unicodedata.normalize("NFKC", text)
    text = _HOMOGLYPH_PATTERN.sub(
        lambda match: match[0].translate(_TO_LATIN), text
    ).casefold()
    text = _LEETSPEAK_PATTERN.sub(lambda match: match[0].translate(_TO_LETTERS), text)
    return _SEPARATORS.sub(" ", text).replace("_", " ").replace("l", "i").split()


def normalize_term(term: str) -> str:
    """Return a term's normalized search key. A trailing ``*`` matches any word suffix."""
    return " " + " ".join(normalize_words(term)) + ("" if term.endswith("*") else " ")


class TermMatcher:
    """Counts the ``terms`` in a text, except where they overlap one of the ``exceptions``."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._numbers = {
            normalize_term(term): term_index for term_index, term in enumerate(terms)
        }
        self._numbers |= {normalize_term(phrase): None for phrase in exceptions}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for key, term_index in self._numbers.items():
            if key.strip():
                automaton.add_word(key, (term_index, len(key), len(key.strip())))
        automaton.make_automaton()
        return automaton

    def count(self, text: bytes) -> tuple[int, Counter]:
        """Return the word count and the term frequencies, keyed by term index."""
        words = normalize_words(text.decode(errors="replace"))
        normalized = f" {' '.join(words)} "
        hits = []
        exception_mask = bytearray(len(normalized))
        matches = self._automaton.iter(normalized) if len(self._automaton) else ()
        for last_index, (term_index, key_length, term_length) in matches:
            start = last_index - key_length + 2
            if term_index is None:
                exception_mask[start : start + term_length] = b"\1" * term_length
            else:
                hits.append((term_index, start, start + term_length))
        matched_terms = (
            term_index
            for term_index, start, end in hits
            if not any(exception_mask[start:end])
        )
        return len(words), Counter(matched_terms)
