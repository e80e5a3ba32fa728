"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_shingles(text: str | None, size: int = 5) -> set[tuple]:
    tokens = split_words((text or "").lower())
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    }


def links(
    texts: list[str | None], threshold: float = 0.8
) -> dict[tuple[int, int], float]:
    """Return the pairwise Jaccard similarities at or above the threshold, keyed by the indices of the two texts."""
    shingle_sets = [word_shingles(text) for text in texts]
    inverted_index = defaultdict(list)
    for index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    similarities = {
        (a, b): overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def duplicate_clusters(rows: list[tuple], threshold: float = 0.8) -> list[tuple]:
    """Cluster near-duplicate `(doc_id, text)` rows and return `(doc_id, class_id, n_links)` for each row."""
    clusters = [{index} for index in range(len(rows))]
    degrees = Counter()
    for a, b in links([text for _, text in rows], threshold):
        degrees.update((a, b))
        if clusters[a] is not clusters[b]:
            clusters[a] |= clusters[b]
            for index in clusters[a]:
                clusters[index] = clusters[a]
    cluster_ids = [
        min(
            (rows[member][0] for member in cluster if rows[member][0] is not None),
            default=None,
        )
        for cluster in clusters
    ]
    return [
        (doc_id, cluster_ids[index], degrees[index])
        for index, (doc_id, _) in enumerate(rows)
    ]


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def without_repeats(
    texts: list[str | None], size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """For each text, return the spans of `size`-byte substrings duplicated in the corpus, and the remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + size]
        for data in encoded
        for start in range(len(data) - size + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if counts[data[start : start + size]] > 1:
                duplicate_mask[start : start + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate lines, and words covered by repeated 8-grams."""
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def targets(sizes: dict, weights: dict, volume: Fraction, max_epochs: Fraction) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped, budget = {}, volume * sum(sizes.values())
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        allocations = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def maximal_segments(scores: list[int], offset: int = 0) -> list[tuple[int, int, int]]:
    """Find all maximal-scoring segments: take the highest-scoring one (shortest on ties) and recurse on both sides."""
    spans = combinations(range(len(scores) + 1), 2)
    best_score, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if best_score <= 0:
        return []
    left = maximal_segments(scores[:start], offset)
    right = maximal_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, best_score), *right]


def roc_auc(score_and_labels: list[tuple[float, int]]) -> float:
    """Compute the area under the ROC curve from `(score, label)` pairs with 0/1 labels."""
    u_statistic = negatives = positives = 0
    for _, tie_group in groupby(sorted(score_and_labels), key=lambda pair: pair[0]):
        labels = [label for _, label in tie_group]
        u_statistic += sum(labels) * (negatives + labels.count(0) / 2)
        negatives = negatives + labels.count(0)
        positives = positives + sum(labels)
    return u_statistic / (negatives * positives)
