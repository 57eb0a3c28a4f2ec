"""Brute-force reference implementations of the operators, used to compute expected test results."""

import os
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import groupby
from pathlib import Path

from tokenizers import Tokenizer

from tests.llm.corpus import Rows

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def compute_repetition_stats(text: str | None, width: int = 5) -> dict[str, int]:
    words = tuple(split_words(text))
    ngram_counts = Counter(sliding_windows(words, width))
    starts = [
        pos
        for pos, ngram in enumerate(sliding_windows(words, width))
        if ngram_counts[ngram] > 1
    ]
    covered = {pos + offset for pos in starts for offset in range(width)}
    low, high = 0, len(covered)
    while low < high:
        mid = (low + high + 1) // 2
        ngrams = [words[pos : pos + mid] for pos in starts if pos + mid <= len(words)]
        low, high = (mid, high) if len(set(ngrams)) < len(ngrams) else (low, mid - 1)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "repeat_chars": sum(len(words[pos]) for pos in covered),
        "longest_repeat": low,
    }


def remove_duplicate_substrings(rows: Rows, width: int) -> list[tuple]:
    """Return (ID, size in bytes, removed spans, remaining bytes) for each document."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        window for text in texts for window in sliding_windows(text, width)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for pos, window in enumerate(sliding_windows(text, width)):
            if window_counts[window] > 1:
                mask[pos : pos + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, removed in zip(text, mask) if not removed),
            )
        )
    return results


def find_jaccard_clusters(rows: Rows, width: int, threshold: str) -> list[tuple]:
    """Return (ID, shingle count, minimum ID in the connected component, degree) for each document."""
    sets, inverted_index = [], defaultdict(list)
    for i, (_, text) in enumerate(rows):
        words = tuple(
            split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
        )
        sets.append(
            set(sliding_windows(words, min(width, len(words)))) if words else set()
        )
        for shingle in sets[-1]:
            inverted_index[shingle].append(i)
    neighbors, min_jaccard = [], Fraction(threshold)
    for i, shingles in enumerate(sets):
        overlaps = Counter(
            j for shingle in shingles for j in inverted_index[shingle] if j != i
        )
        neighbors.append(
            {
                j
                for j, n in overlaps.items()
                if n >= min_jaccard * (len(shingles) + len(sets[j]) - n)
            }
        )
    results = []
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while (
            frontier := set().union(*(neighbors[node] for node in frontier)) - visited
        ):
            visited |= frontier
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        results.append(
            (doc_id, len(sets[i]), min(ids, default=None), len(neighbors[i]))
        )
    return results


def find_overlaps(
    rows: Rows,
    items: Rows,
    window: int = 13,
    substitutions: int = 2,
    min_words: int = 8,
) -> list[tuple]:
    """Return (ID, contamination flag, overlapping item IDs, overlapping word count) for each document."""
    postings, lengths = defaultdict(list), []
    for item, (_, text) in enumerate(items):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        lengths.append(len(words))
        for pos, word in enumerate(words if len(words) >= min_words else []):
            postings[word].append((item, pos))
    results = []
    for doc_id, text in rows:
        words, matched_ids, covered = (
            re.findall(r"[^\W_]+", (text or "").lower()),
            set(),
            set(),
        )
        hits = sorted(
            (item, pos - item_pos, item_pos)
            for pos, word in enumerate(words)
            for item, item_pos in postings[word]
        )
        for (item, shift), matches in groupby(hits, lambda match: match[:2]):
            positions, width = [match[2] for match in matches], min(
                window, lengths[item]
            )
            min_matches = width - substitutions * (width == window)
            last_start = min(lengths[item], len(words) - shift) - width
            for start in (
                range(max(0, -shift), last_start + 1)
                if len(positions) >= min_matches
                else []
            ):
                if (
                    sum(start <= pos < start + width for pos in positions)
                    >= min_matches
                ):
                    matched_ids.add(items[item][0])
                    covered.update(range(start + shift, start + shift + width))
        results.append(
            (
                doc_id,
                bool(matched_ids),
                tuple(sorted(matched_ids - {None})),
                len(covered),
            )
        )
    return results


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn = sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
