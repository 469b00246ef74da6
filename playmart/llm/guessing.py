"""Estimate the guesses needed to crack a password from its minimum-cost segmentation into common patterns.

This follows Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are log10 guesses, so they
are additive.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, chain, groupby, pairwise
from math import inf, log10
from typing import NamedTuple

# The most common passwords in published leaks, in descending order of frequency.
COMMON_PASSWORDS = (
    "123456 password 123456789 12345678 qwerty abc123 111111 iloveyou admin welcome monkey letmein dragon football "
    "baseball sunshine princess master shadow superman trustno1 hunter root login secret changeme"
).split()

# The rows of a US keyboard, without and with the shift key.
KEY_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED_KEY_ROWS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")

# Maps leetspeak digits and symbols to the letters they replace.
LEET_SUBSTITUTIONS = str.maketrans("@43!10$57", "aaeiiosst")

# Cost per additional segment: an attacker must guess that another pattern follows, and its type.
SEGMENT_PENALTY = log10(5)
WORD_LENGTHS = range(3, 25)

_KEY_POSITIONS = {
    key: (row, column)
    for rows in (KEY_ROWS, SHIFTED_KEY_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
_DIRECTIONS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DAY_OF_YEAR = f"(?:{_DAY}[-/._]?{_MONTH}|{_MONTH}[-/._]?{_DAY})"
_DATE_FORMAT_GUESSES = {
    _YEAR: 200,
    f"{_YEAR}[-/._]?{_DAY_OF_YEAR}": 200 * 366,
    f"{_DAY_OF_YEAR}[-/._]?{_YEAR}": 200 * 366,
    f"{_DAY_OF_YEAR}[-/._]?[0-9]{{2}}": 100 * 366,
}
_DATE_PATTERNS = [
    (re.compile(f"(?=({regex}))"), log10(guesses))
    for regex, guesses in _DATE_FORMAT_GUESSES.items()
]
_REPEAT_PATTERN = re.compile(r"(.{1,24}?)\1+", re.DOTALL)


class Segment(NamedTuple):
    """A span of the input and its pattern type: ``word``, ``date``, ``repeat``, ``walk`` or ``random``."""

    pattern: str
    start: int
    end: int
    cost: float


def build_word_ranks(words: Iterable[str]) -> dict[str, int]:
    """Rank words in guessing order: common passwords first, then the given lowercase ``words``."""
    return {
        word: rank
        for rank, word in enumerate(dict.fromkeys(chain(COMMON_PASSWORDS, words)), 1)
    }


def find_min_cost_segmentation(
    value: str, ranks: Mapping[str, int]
) -> tuple[float, list[Segment]]:
    """Return the minimum cost of ``value`` in log10 guesses, and its segments. Runs in time linear in its length."""
    segments_by_end = defaultdict(list)
    for segment in find_patterns(value, ranks):
        segments_by_end[segment.end].append(segment)

    prefix_costs = [0.0, *accumulate(map(character_cost, value))]
    min_costs = [-SEGMENT_PENALTY]
    last_segments = [None]
    best_start = (inf, 0)
    for end in range(1, len(value) + 1):
        # Track the best start for a brute-force segment as a running minimum of (cost, index).
        best_start = min(best_start, (min_costs[-1] - prefix_costs[end - 1], end - 1))
        brute_force = Segment(
            "random",
            best_start[1],
            end,
            prefix_costs[end] - prefix_costs[best_start[1]],
        )
        last_segments.append(
            min(
                [*segments_by_end.pop(end, ()), brute_force],
                key=lambda s: min_costs[s.start] + s.cost,
            )
        )
        min_costs.append(
            min_costs[last_segments[end].start]
            + SEGMENT_PENALTY
            + last_segments[end].cost
        )

    segments, end = [], len(value)
    while end:
        segments.append(last_segments[end])
        end = last_segments[end].start
    return max(min_costs[-1], 0.0), segments[::-1]


def character_cost(character: str) -> float:
    """Return the cost of brute-forcing one character, based on its character class."""
    if character.isdigit():
        return 1.0
    return log10(26 if character.islower() else 52 if character.isupper() else 33)


def find_patterns(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Find the dictionary words, dates, repeats and keyboard walks in ``value``."""
    return chain(
        _match_words(value, ranks),
        _match_dates(value),
        _match_repeats(value, ranks),
        _match_keyboard_walks(value),
    )


def generate_candidate_words(value: str) -> Iterator[str]:
    """Yield every alphabetic string that :func:`find_min_cost_segmentation` may look up, possibly with duplicates."""
    for variant in _spellings(value):
        for length in WORD_LENGTHS:
            substrings = (
                variant[start : start + length]
                for start in range(len(value) - length + 1)
            )
            yield from filter(str.isalpha, substrings)


def _spellings(value: str) -> Iterable[str]:
    lowercase = "".join(character.lower()[0] for character in value)
    return dict.fromkeys([lowercase, lowercase.translate(LEET_SUBSTITUTIONS)])


def _match_words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for variant in _spellings(value):
        for length in WORD_LENGTHS:
            for start in range(len(value) - length + 1):
                if rank := ranks.get(word := variant[start : start + length]):
                    original = value[start : start + length]
                    num_edits = (
                        1
                        if original == word.upper() != word
                        else sum(a != b for a, b in zip(original, word))
                    )
                    yield Segment(
                        "word",
                        start,
                        start + length,
                        log10(rank) + num_edits * log10(2),
                    )


def _match_dates(value: str) -> Iterator[Segment]:
    return (
        Segment("date", *match.span(1), cost)
        for regex, cost in _DATE_PATTERNS
        for match in regex.finditer(value)
    )


def _match_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for match in _REPEAT_PATTERN.finditer(value):
        unit_cost, _ = find_min_cost_segmentation(match[1], ranks)
        yield Segment(
            "repeat", *match.span(), unit_cost + log10(len(match[0]) / len(match[1]))
        )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield prefixes and suffixes, at least three keys long, of each maximal keyboard walk. Each turn adds cost."""
    positions = [_KEY_POSITIONS.get(character, (inf, inf)) for character in value]
    moves = (
        (row - prev_row, column - prev_column)
        for (prev_row, prev_column), (row, column) in pairwise(positions)
    )
    start = 0
    for is_adjacent, run in groupby(moves, _DIRECTIONS.__contains__):
        run = list(run)
        if is_adjacent:
            turns = [
                0,
                *accumulate(prev_move != move for prev_move, move in pairwise(run)),
            ]
            max_step = len(run) - 1
            for first, last in chain(
                ((0, i + 1) for i in range(max_step)),
                ((i, max_step) for i in range(1, max_step)),
            ):
                cost = log10(len(_KEY_POSITIONS) * (last - first)) + (
                    1 + turns[last] - turns[first]
                ) * log10(len(_DIRECTIONS))
                yield Segment("walk", start + first, start + last + 2, cost)
        start += len(run)
