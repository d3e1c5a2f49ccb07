"""Normalise obfuscated spellings, such as homoglyphs and leetspeak, used to evade word filters."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from shoptrail.llm import arrays
from shoptrail.llm.words import pad_with_spaces, to_code_points

# Maps Cyrillic and Greek homoglyphs to their Latin equivalents.
_HOMOGLYPHS = str.maketrans(
    "авеіјкмнорсѕтух" "αβεικνορτυχ", "abeijkmhopcstyx" "abeikvoptux"
)

# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_MAP = dict(zip("0134578@$!", "oieastbasi", strict=True))

_BLANK, _INVISIBLE, _NOT_SEEN = ord(" "), 0, 1


def _fold_character(character: str) -> int:
    if character in _LEETSPEAK_MAP:
        return ord(character)
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return _INVISIBLE
    base_char = unicodedata.normalize("NFKD", character)[0].lower()[0]
    if not (base_char.isalnum() or unicodedata.category(base_char) == "Mc"):
        return _BLANK
    # "1" and "I" can both substitute for "l", so all three fold to "i".
    return ord(base_char.translate(_HOMOGLYPHS).replace("l", "i"))


@cache
def _get_fold_table() -> np.ndarray:
    """Return the lazily populated lookup table from code point to folded code point."""
    return np.full(sys.maxunicode + 1, _NOT_SEEN, np.uint32)


def _replace_leetspeak(code_points: np.ndarray) -> None:
    """Replace leetspeak digits and symbols in place, within words that contain a letter.

    Trailing symbols, and leading symbols other than $, are treated as punctuation.
    """
    candidates = np.flatnonzero((code_points > _BLANK) & (code_points < ord("a")))
    run_starts, lengths = arrays.find_runs(candidates - np.arange(len(candidates)))
    after_letter = np.repeat(code_points[candidates[run_starts] - 1] != _BLANK, lengths)
    before_letter = np.repeat(
        code_points[candidates[run_starts] + lengths] != _BLANK, lengths
    )
    chars = code_points[candidates]
    is_digit = (chars >= ord("0")) & (chars <= ord("9"))
    replacements = np.arange(ord("a"))
    replacements[list(map(ord, _LEETSPEAK_MAP))] = list(
        map(ord, _LEETSPEAK_MAP.values())
    )
    code_points[candidates] = np.select(
        [
            is_digit & (after_letter | before_letter),
            is_digit,
            before_letter & (after_letter | (chars == ord("$"))),
        ],
        [replacements[chars], chars, replacements[chars]],
        _BLANK,
    )


def fold_texts(texts: pa.Array) -> list[str]:
    """Normalise each text to lowercase words, with exactly one space before and after each word.

    Strips accents and invisible characters, maps styled letters and homoglyphs to Latin letters,
    and decodes leetspeak. Standalone numbers are unchanged.
    """
    code_points, lengths = to_code_points(pad_with_spaces(texts))
    fold_table = _get_fold_table()
    if (unseen := (folded := fold_table[code_points]) == _NOT_SEEN).any():
        for code_point in np.unique(code_points[unseen]).tolist():
            fold_table[code_point] = _fold_character(chr(code_point))
        folded = fold_table[code_points]
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    invisible = np.flatnonzero(folded == _INVISIBLE)
    folded = np.delete(folded, invisible)
    starts = starts - np.searchsorted(invisible, starts)
    _replace_leetspeak(folded)
    keep_mask = (folded != _BLANK) | arrays.run_start_mask(folded)
    keep_mask[starts], folded[starts] = True, ord("\n")
    lines = str(folded[keep_mask].data, "utf-32-le").split("\n")
    return [" " + line for line in lines[1:]]
