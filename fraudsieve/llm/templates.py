"""Canonical text templates: case-folded tokens without punctuation, with typed slots for numbers, units and names."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fraudsieve.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    ranges,
    rolling_hash,
)
from fraudsieve.llm.words import as_strings, code_points

WORD, NUMBER, UNIT, NAME = range(4)

# English number words and common unit names. A unit name is tagged as a unit only when it follows a number.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
dozen"""
UNIT_WORDS = """mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
kilometre kilometres inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms oz ounce
ounces lb lbs pound pounds ton tons ml l liter liters litre litres cup cups gallon gallons ms sec second seconds min
minute minutes h hr hour hours day days week weeks month months year years mph kph cent cents dollar dollars euro euros
usd eur gbp percent degree degrees kb mb gb tb watt watts volt volts"""
UNIT_SIGNS = "%‰°"

# Character classes. Characters with class >= _LOWER belong to tokens; those >= _ALONE are single-character tokens.
_UNSEEN, _GAP, _POINT, _LOWER, _UPPER, _DIGIT, _ALONE, _SIGN = range(8)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Sc" or character in UNIT_SIGNS:
        return _SIGN
    if category[0] in "LM":
        is_ideograph = (
            category == "Lo" and unicodedata.east_asian_width(character) == "W"
        )
        return _ALONE if is_ideograph else _UPPER if character.isupper() else _LOWER
    return _DIGIT if category == "Nd" else _POINT if character in ".," else _GAP


@dataclass(frozen=True)
class Tokens:
    """Token hashes and kinds for a batch of texts, with the token offsets of each text."""

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def templates(
        self, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the windows at up to three masking levels: literal, numbers and units masked, and names masked too.

        Each level yields window start indices, window hashes and a mask of slot tokens, omitting windows unchanged
        from the previous level. Capitalization is only a heuristic for names, so no single level is sufficient.
        """
        starts = ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )
        previous_hashes = None
        for max_kind in (WORD, UNIT, NAME):
            is_slot = (self.kinds > WORD) & (self.kinds <= max_kind)
            if previous_hashes is None or is_slot.any():
                masked_values = self.values.copy()
                masked_values[is_slot] = mix64(self.kinds[is_slot].astype(np.uint64))
                hashes = rolling_hash(masked_values, width)[starts]
                is_new = (
                    slice(None)
                    if previous_hashes is None
                    else hashes != previous_hashes
                )
                yield starts[is_new], hashes[is_new], is_slot
                previous_hashes = hashes


class Tokenizer:
    """Splits texts into letter sequences, numbers and single symbols. Character classes are cached on first use."""

    def __init__(self) -> None:
        self._classes = np.zeros(sys.maxunicode + 1, np.uint8)
        self._folded = np.zeros(sys.maxunicode + 1, np.uint64)
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)
        self._number_words, self._unit_words = (
            self._split([words])[0] for words in (NUMBER_WORDS, UNIT_WORDS)
        )
        self._may_be_listed = np.zeros(1 << 16, bool)
        self._may_be_listed[
            np.concatenate([self._number_words, self._unit_words]).astype(np.uint16)
        ] = True

    def _classify(self, codes: np.ndarray) -> np.ndarray:
        classes = self._classes[codes]
        if classes.all():
            return classes
        for code in np.unique(codes[classes == _UNSEEN]).tolist():
            self._classes[code] = char_class = _classify_character(chr(code))
            self._folded[code] = ord(chr(code).casefold()[0]) * (char_class >= _LOWER)
        return self._classes[codes]

    def _split(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return token hashes, the classes of each token's first two characters, and each text's token offsets."""
        texts = [
            f" {unicodedata.normalize('NFKC', text).replace('ß', 'ss')} "
            for text in texts
        ]
        codes = code_points(texts)
        classes = self._classify(codes)
        separators = np.flatnonzero(classes == _POINT)
        classes[
            separators[
                (classes[separators - 1] == _DIGIT)
                & (classes[separators + 1] == _DIGIT)
            ]
        ] = _DIGIT
        caseless_classes = classes - (classes == _UPPER)
        is_start = (classes[1:] >= _LOWER) & (
            (caseless_classes[1:] != caseless_classes[:-1]) | (classes[1:] >= _ALONE)
        )
        starts = np.flatnonzero(is_start) + 1

        if len(codes) > len(self._powers):
            factors = (
                np.full(
                    len(codes) * 5 // 4,
                    pow(GOLDEN_RATIO_64, exponent, 1 << 64),
                    np.uint64,
                )
                for exponent in (1, -1)
            )
            self._powers, self._inverse_powers = map(np.cumprod, factors)
        sums = np.add.reduceat(self._folded[codes] * self._powers[: len(codes)], starts)
        bounds = np.searchsorted(starts, lengths_to_offsets(list(map(len, texts))))
        return (
            mix64(sums * self._inverse_powers[starts]),
            classes[starts],
            classes[starts + 1],
            bounds,
        )

    def tokens(self, texts: pa.Array) -> Tokens:
        hashes, first_class, second_class, bounds = self._split(as_strings(texts))
        kinds = ((first_class == _UPPER) & (second_class == _LOWER)) * np.uint8(NAME)
        kinds[first_class == _DIGIT], kinds[first_class == _SIGN] = NUMBER, UNIT
        candidates = np.flatnonzero(self._may_be_listed[hashes.astype(np.uint16)])
        kinds[candidates[np.isin(hashes[candidates], self._number_words)]] = NUMBER
        unit_indices = candidates[
            np.isin(hashes[candidates], self._unit_words) & ~np.isin(candidates, bounds)
        ]
        kinds[unit_indices[kinds[unit_indices - 1] == NUMBER]] = UNIT
        return Tokens(hashes, kinds, bounds)
