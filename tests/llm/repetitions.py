"""Brute-force reference for periodic run detection that checks every period at every word."""

from itertools import groupby


def find_periodic_runs(
    words: list[str], min_words: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each run, sorted by start and then period."""
    min_period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(map(str.__eq__, words, words[period:])):
            length = len(list(group))
            if is_match and length + period >= max(min_words, 2 * period):
                min_period_by_span.setdefault((start, length + period), period)
            start += length
    runs = [(*span, period) for span, period in min_period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for n, word in enumerate(words) if n not in dropped_indices)
