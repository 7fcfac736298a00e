"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(words) - size + 1)) if words else ()
    return frozenset(tuple(words[start : start + size]) for start in starts)


def find_jaccard_components(
    texts: dict, percent: int = 80, shingle_size: int = 5
) -> dict:
    """Map each document ID to its shingle count, component ID (minimum member ID) and degree."""
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()}
    adjacency = defaultdict(list)
    for left, right in combinations(sets, 2):
        if 100 * min(len(sets[left]), len(sets[right])) < percent * len(sets[left]):
            continue
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= percent * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            adjacency[left].append(right)
            adjacency[right].append(left)
    component_ids = {}
    for root_id in sorted(sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += adjacency[doc_id]
    return {i: (len(sets[i]), component_ids[i], len(adjacency[i])) for i in sets}


def remove_repeated_substrings(
    texts: list, length: int = 200
) -> list[tuple[list, bytes]]:
    """Return the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(b[i : i + length]) for b in encoded for i in range(len(b) - length + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[hash(data[start : start + length])] > 1:
                mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(data, mask) if not removed))
        )
    return results


def find_secrets_by_rules(text: str | None) -> list[tuple[str, int, int]]:
    keyword_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def compute_quality_counts(text: str | None) -> dict:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(len(list(group)) - 1 for _, group in groupby(sorted(lines))),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def substring_edit_distance(pattern: list, text: list) -> int:
    """Return the pattern's minimum edit distance to any substring, by full dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)
