"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def windows(words: list[str], width: int) -> set[tuple]:
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def smallest_reachable(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicates(texts: dict, min_similarity: str) -> list[dict]:
    shingle_sets = {
        doc_id: windows(tokenize_whitespace(text), 5) for doc_id, text in texts.items()
    }
    postings = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            postings[shingle].append(doc_id)
    candidates = {
        pair
        for ids in set(map(tuple, postings.values()))
        for pair in combinations(ids, 2)
    }
    intersection_sizes = {
        (a, b): len(shingle_sets[a] & shingle_sets[b]) for a, b in candidates
    }
    edges = [
        (a, b)
        for (a, b), count in intersection_sizes.items()
        if count
        >= Fraction(min_similarity)
        * (len(shingle_sets[a]) + len(shingle_sets[b]) - count)
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in smallest_reachable(texts, edges).items()
    ]


def similar_vectors(rows: list[tuple], min_cosine: float) -> list[dict]:
    """Cluster ``(id, vector, label)`` rows by cosine similarity within each label and dimension."""
    normalized = {
        vec_id: (np.array(vector) / np.linalg.norm(vector), (label, len(vector)))
        for vec_id, vector, label in rows
        if vector and label is not None and None not in vector
        if np.isfinite(vector).all() and any(vector)
    }
    edges = [
        (a, b)
        for a, b in combinations(normalized, 2)
        if normalized[a][1] == normalized[b][1]
        and normalized[a][0] @ normalized[b][0] >= min_cosine
    ]
    endpoints = [vec_id for edge in edges for vec_id in edge]
    return [
        {
            "vec_id": vec_id,
            "n_links": endpoints.count(vec_id),
            "component_id": root,
            "kept": vec_id == root,
        }
        for vec_id, root in smallest_reachable([row[0] for row in rows], edges).items()
    ]


def contamination(texts: dict, items: list[tuple], ngram_size: int = 10) -> dict:
    """Map each document ID to its word count, matched word positions and benchmark item IDs."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(tokenize_alphanumeric(text), ngram_size):
            items_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in items_by_ngram}
    results = {}
    for doc_id, text in texts.items():
        words = tokenize_alphanumeric(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in items_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_items |= items_by_ngram[ngram]
        results[doc_id] = (len(words), matched_positions, matched_items - {None})
    return results


def find_repeated_substrings(texts: dict, length: int) -> list[dict]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        mask = bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                mask[start : start + length] = b"\1" * length
        seen.update(substrings)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        deduplicated = b"".join(
            data[run.start() : run.end()] for run in re.finditer(b"\0+", mask)
        )
        rows.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "spans": spans,
                "kept": deduplicated,
            }
        )
    return rows


def jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def compute_mix_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining * weight / (sum(uncapped.values()) or 1)
            for name, weight in uncapped.items()
        }
        over_cap = [
            name
            for name, target in targets.items()
            if target > max_repeats * sizes[name]
        ]
        if not over_cap:
            return capped | targets
        capped |= {name: max_repeats * sizes[name] for name in over_cap}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def tokenize_cased(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def periodic_runs(words: list[str], min_words: int) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each periodic run by comparing words at every lag."""
    token_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        mismatches = np.flatnonzero(
            np.r_[True, token_ids[period:] != token_ids[:-period], True]
        )
        lengths = np.diff(mismatches) - 1 + period
        for run_index in np.flatnonzero(lengths >= max(min_words, 2 * period)):
            periods.setdefault(
                (int(mismatches[run_index]), int(lengths[run_index])), period
            )
    runs = [(start, length, period) for (start, length), period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def summarize_runs(words: list[str]) -> dict:
    runs = periodic_runs(words, 12)
    start, length, period = max(runs, key=lambda run: run[1], default=[None] * 3)
    return {
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": length and 1000 * length // period,
        "runs_sha256": text_digest(
            "".join(",".join(map(str, run)) + "\n" for run in runs)
        ),
        "collapsed_sha256": text_digest(collapsed(words, runs)),
    }


def text_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def bm25_top_k(documents: list[tuple], queries: list[tuple], k: int) -> list[dict]:
    """Return the top ``k`` BM25 hits per query. Documents and queries are ``(id, text)`` pairs."""
    doc_terms = [
        (doc_id, Counter(tokenize_alphanumeric(text))) for doc_id, text in documents
    ]
    doc_terms = [(doc_id, term_freqs) for doc_id, term_freqs in doc_terms if term_freqs]
    total_tokens = sum(term_freqs.total() for _, term_freqs in doc_terms)
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)

    def score(term_freqs: Counter, query_terms: list[str]) -> int:
        length_norm = 25 + 75 * term_freqs.total() * len(doc_terms) // total_tokens
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 8 * length_norm))
            for term in query_terms
            if term in term_freqs
        )

    hits = []
    for query_id, text in queries:
        query_terms = tokenize_alphanumeric(text)
        ranked = sorted(
            (-score(term_freqs, query_terms), key)
            for key, term_freqs in doc_terms
            if key is not None
        )
        hits += [
            {
                "query_id": query_id,
                "rank": rank,
                "doc_id": doc_id,
                "score": -negated_score,
            }
            for rank, (negated_score, doc_id) in enumerate(ranked[:k], 1)
            if negated_score
        ]
    return hits
