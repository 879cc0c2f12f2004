"""Pure-Python reference implementations of the operators, for (doc_id, text) rows with unique IDs."""

import re
from collections import Counter, defaultdict
from itertools import combinations

WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize_lowercase(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def sliding_windows(items, size: int) -> list[tuple]:
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def maximal_runs(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def repeated_lines(rows: list[tuple], window_size: int = 3) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed = [] if text is None else text.split("\n"), set()
        for start, window in enumerate(sliding_windows(lines, window_size)):
            if window in seen and re.search(WHITESPACE_WORD_PATTERN, "".join(window)):
                removed.update(range(start, start + window_size))
            seen.add(window)
        kept_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        result[doc_id] = (
            len(lines),
            sorted(removed),
            None if text is None else kept_text,
        )
    return result


def repeated_substrings(rows: list[tuple], length: int = 100) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed.update(range(start, start + length))
            seen.add(data[start : start + length])
        kept_bytes = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        result[doc_id] = (len(data), len(removed), maximal_runs(removed), kept_bytes)
    return result


def rule_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = re.findall(WHITESPACE_WORD_PATTERN, text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(WHITESPACE_WORD_PATTERN, line)
    ]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def contamination(rows: list[tuple], items: list[tuple], ngram_size: int = 10) -> dict:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_lowercase(text, ALPHANUMERIC_WORD_PATTERN)
        for ngram in (
            sliding_windows(words, min(ngram_size, len(words))) if words else []
        ):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    result = {}
    for doc_id, text in rows:
        words = tokenize_lowercase(text, ALPHANUMERIC_WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = (
            len(words),
            len(hit_positions),
            maximal_runs(hit_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return result


def shingle_set(text: str | None) -> set[tuple]:
    words = tokenize_lowercase(text, WHITESPACE_WORD_PATTERN)
    return set(sliding_windows(words, min(5, len(words)))) if words else set()


def near_duplicates(rows: list[tuple]) -> dict:
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[left_id]), len(shingles[right_id])))
        if (
            min_size
            and 4 * min_size >= 3 * max_size
            and clusters[left_id] is not clusters[right_id]
        ):
            n_shared = len(shingles[left_id] & shingles[right_id])
            if 100 * n_shared >= 75 * (min_size + max_size - n_shared):
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return {
        i: (len(shingles[i]), min(clusters[i]), i == min(clusters[i])) for i in shingles
    }


def numerical_derivative(loss_fn, values, index, step: float = 1e-6) -> float:
    """Differentiate ``loss_fn()`` with respect to ``values[index]`` using central differences."""
    original = values[index]
    values[index] = original + step
    loss_plus = loss_fn()
    values[index] = original - step
    loss_minus = loss_fn()
    values[index] = original
    return (loss_plus - loss_minus) / (2 * step)
