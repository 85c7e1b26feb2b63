"""Runs in made-up sequences against a search over all periods."""

import random

import numpy as np

from bidscope.llm.periodic_runs import find_runs


def expected(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def test_all_runs_are_found():
    rng = random.Random(8)
    for _ in range(3000):
        unit = "".join(rng.choices(["a", "ab", "abb", "aab"], k=rng.randint(1, 9)))
        text = rng.choice(["", "b", "ca"]) + unit * rng.randint(1, 4) + "".join(rng.choices("ab", k=rng.randint(0, 9)))
        least = rng.choice([2, 12])
        numbers = np.array([*map(ord, text), 999])
        start, length, period = find_runs(numbers, np.zeros(len(numbers), int), least)
        assert list(zip(start.tolist(), period.tolist(), length.tolist(), strict=True)) == expected(text, least)
