"""Front-coded sorted runs of suffixes and their merge.

In a front-coded run every string is stored as the length of the prefix it shares with
the string before it, and the rest. The merge keeps, for the head of each run, how many
bytes it shares with the last string given out. Heads that share different lengths are
in order without a look at their bytes; others are compared only beyond that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def shared_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree on the first ``known`` bytes."""
    size = min(len(one), len(other))
    if one[known:size] == other[known:size]:
        return size
    different = int.from_bytes(one[known:size]) ^ int.from_bytes(other[known:size])
    return size - (different.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> dict[str, bytes]:
    """A sorted run as shared lengths, rest lengths (16 bits each) and the rests, end to end."""
    shared = [0, *map(shared_prefix, strings, strings[1:])][: len(strings)]
    rests = [text[n:] for text, n in zip(strings, shared)]
    lengths = np.array([shared, list(map(len, rests))], np.uint16)
    return {"shared": lengths[0].tobytes(), "rest_sizes": lengths[1].tobytes(), "rests": b"".join(rests)}


def decode_run(shared: bytes, rest_sizes: bytes, rests: bytes) -> tuple[list[int], list[bytes]]:
    """Shared lengths and full strings of a front-coded run."""
    common = np.frombuffer(shared, np.uint16).tolist()
    texts, last, at = [], b"", 0
    for size, kept in zip(np.frombuffer(rest_sizes, np.uint16).tolist(), common):
        last = last[:kept] + rests[at : at + size]
        at += size
        texts.append(last)
    return common, texts


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a tree of losers.

    Gives, in sorted order, the number of the run that comes next and how many bytes its
    string shares with the string before.
    """
    width = 1 << max(len(runs) - 1, 0).bit_length()
    head = [texts[0] if texts else None for _, texts in runs] + [None] * (width - len(runs))
    common, at = [0] * width, [0] * width

    def play(one: int, other: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length is then that with the winner."""
        if head[other] is None:
            return one, other
        if head[one] is None:
            return other, one
        known = common[one]
        if known != common[other]:
            return (one, other) if known > common[other] else (other, one)
        both = shared_prefix(head[one], head[other], known)
        winner, loser = (one, other) if head[one][both:] <= head[other][both:] else (other, one)
        common[loser] = both
        return winner, loser

    losers, level = [0] * width, list(range(width))
    first = width
    while len(level) > 1:
        first //= 2
        games = [play(level[n], level[n + 1]) for n in range(0, len(level), 2)]
        level = [winner for winner, _ in games]
        losers[first : first + len(games)] = [loser for _, loser in games]
    winner = level[0]
    while head[winner] is not None:
        yield winner, common[winner]
        at[winner] += 1
        lengths, texts = runs[winner]
        if at[winner] < len(texts):
            head[winner], common[winner] = texts[at[winner]], lengths[at[winner]]
        else:
            head[winner] = None
        node = (winner + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
