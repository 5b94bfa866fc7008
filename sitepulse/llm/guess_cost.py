"""Estimate password guessing cost by minimum-cost segmentation into patterns (Wheeler, 2016).

Costs are in bits (log2 of the number of guesses), so segment costs are additive.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

# Common passwords and placeholder words, most likely first.
COMMON_WORDS = """
    password admin secret changeme example test default root user guest letmein welcome login master
    pass token key api your my here none null true false dummy sample demo placeholder redacted
    insert replace change value string hidden private public access required optional undefined
    empty todo foo bar hello iloveyou love monkey dragon football baseball sunshine princess shadow
    superman batman trustno hunter freedom whatever computer internet summer winter spring autumn
    correct horse battery staple local dev prod database server postgres mysql oracle
""".split()
# QWERTY rows as (unshifted, shifted); each row is offset half a key further right.
KEYBOARD = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
# Leetspeak characters and the letters they can replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

PATTERN_CHOICE_BITS = 2.0
MAX_REPEAT_UNIT_LENGTH = 32

_KEY_POSITIONS = {
    key: (2 * column + row, row)
    for row, layers in enumerate(KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
_ADJACENT_KEY_OFFSETS = {(-2, 0), (2, 0), (-1, -1), (1, -1), (-1, 1), (1, 1)}
_SHIFTED = frozenset("".join(shifted for _, shifted in KEYBOARD))
_ALPHABET_SIZES = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^a-zA-Z0-9]": 33}
_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DATE_GUESSES = {
    _YEAR: 200,
    rf"{_YEAR}([-./_]?){_MONTH}\2{_DAY}": 200 * 366,
    rf"{_DAY}([-./_]?){_MONTH}\2(?:19|20)?[0-9]{{2}}": 200 * 366,
    rf"{_MONTH}([-./_]?){_DAY}\2(?:19|20)?[0-9]{{2}}": 200 * 366,
}
_MAX_SUBRUN_LENGTH = 12


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    """Model an attacker who tries ranked ``words``, dates, repeats, sequences and keyboard walks."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS) -> None:
        self.ranks = {}
        for rank, word in enumerate(words, start=1):
            for variant, guesses in (word.lower(), rank), (
                word.lower()[::-1],
                2 * rank,
            ):
                self.ranks[variant] = min(guesses, self.ranks.get(variant, guesses))
        self.prefixes = {
            word[:end] for word in self.ranks for end in range(1, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        return sum(segment.bits for segment in self.segments(value))

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``, in time linear in its length."""
        matches_by_end = defaultdict(list)
        for match in self.matches(value):
            matches_by_end[match.end].append(match)
        bits_per_char = character_bits(value)
        costs, last_segment = [0.0], [None]
        for end in range(1, len(value) + 1):
            options = [
                Segment("brute_force", end - 1, end, bits_per_char),
                *matches_by_end.pop(end, ()),
            ]
            last_segment.append(
                min(options, key=lambda option: costs[option.start] + option.bits)
            )
            costs.append(costs[last_segment[end].start] + last_segment[end].bits)

        backtrace, end = [], len(value)
        while end:
            segment = last_segment[end]
            end = last_segment[end].start
            if backtrace and segment.pattern == backtrace[-1].pattern == "brute_force":
                next_segment = backtrace.pop()
                segment = next_segment._replace(
                    start=end, bits=next_segment.bits + segment.bits
                )
            backtrace.append(segment)
        return backtrace[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Yield every pattern match in ``value``, adding the cost of choosing the pattern."""
        for matcher in (
            self._words,
            self._repeats,
            _match_dates,
            _match_sequences,
            _match_keyboard_walks,
        ):
            for match in matcher(value):
                yield match._replace(bits=match.bits + PATTERN_CHOICE_BITS)

    def _words(self, value: str) -> Iterator[Segment]:
        for start in range(len(value)):
            candidates, end = {"": 0}, start
            while candidates and end < len(value):
                char, end = value[end].lower(), end + 1
                candidates = {
                    prefix + letter: n_substitutions + (letter != char)
                    for prefix, n_substitutions in candidates.items()
                    for letter in (char, *LEET_SUBSTITUTIONS.get(char, ""))
                    if prefix + letter in self.prefixes
                }
                for word, n_substitutions in candidates.items():
                    if word in self.ranks:
                        case_bits = _shift_variant_bits(
                            [c.isupper() for c in value[start:end]]
                        )
                        bits = math.log2(self.ranks[word]) + n_substitutions + case_bits
                        yield Segment("word", start, end, bits)

    def _repeats(self, value: str) -> Iterator[Segment]:
        for period in range(1, min(MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1):
            for start, end in _find_true_ranges(
                a == b for a, b in zip(value, value[period:])
            ):
                unit = value[start : start + period]
                n_repeats = (end - start) // period + 1
                if n_repeats > 1 and (unit + unit).index(unit, 1) == period:
                    bits = self.bits(unit) + math.log2(n_repeats)
                    yield Segment("repeat", start, start + n_repeats * period, bits)


def character_bits(value: str) -> float:
    """Return the brute-force cost per character, given the character classes in ``value``."""
    return math.log2(
        max(
            1, sum(n for regex, n in _ALPHABET_SIZES.items() if re.search(regex, value))
        )
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, guesses in _DATE_GUESSES.items():
        for match in re.finditer(f"(?=({pattern}))", value):
            yield Segment("date", *match.span(1), math.log2(guesses))


def _match_sequences(value: str) -> Iterator[Segment]:
    for step in 1, -1:
        for start, end in _find_runs(
            (ord(b) - ord(a) == step for a, b in pairwise(value)), shortest=3
        ):
            bits = character_bits(value[start]) + math.log2(2 * (end - start))
            yield Segment("sequence", start, end, bits)


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    positions = [_KEY_POSITIONS.get(char) for char in value]
    steps = [a and b and (b[0] - a[0], b[1] - a[1]) for a, b in pairwise(positions)]
    for start, end in _find_runs(
        (step in _ADJACENT_KEY_OFFSETS for step in steps), shortest=4
    ):
        n_directions = 1 + sum(a != b for a, b in pairwise(steps[start : end - 1]))
        bits = math.log2(
            len(_KEY_POSITIONS) / 2 * (end - start)
        ) + n_directions * math.log2(len(_ADJACENT_KEY_OFFSETS))
        shift_bits = _shift_variant_bits(
            [char in _SHIFTED for char in value[start:end]]
        )
        yield Segment("keyboard_walk", start, end, bits + shift_bits)


def _shift_variant_bits(shifted: list[bool]) -> float:
    """Return the extra cost of shifted characters, if any.

    Shifting only the first character or all of them costs one bit; other combinations cost one bit
    per character in the segment.
    """
    if not any(shifted):
        return 0.0
    return 1.0 if all(shifted) or not any(shifted[1:]) else float(len(shifted))


def _find_true_ranges(flags: Iterable[bool]) -> Iterator[tuple[int, int]]:
    end = 0
    for flag, run in groupby(flags):
        start, end = end, end + sum(1 for _ in run)
        if flag:
            yield start, end


def _find_runs(valid_steps: Iterable[bool], shortest: int) -> Iterator[tuple[int, int]]:
    """Yield the character spans of maximal runs of valid steps, and of their short subruns."""
    for first, last in _find_true_ranges(valid_steps):
        if last + 1 - first > _MAX_SUBRUN_LENGTH:
            yield first, last + 1
        for start in range(first, last):
            ends = range(
                start + shortest, min(start + _MAX_SUBRUN_LENGTH, last + 1) + 1
            )
            yield from ((start, end) for end in ends)
