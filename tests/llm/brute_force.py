"""Brute-force reference implementations that compute the operators' expected results."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def build_shingles(text, width=5):
    tokens = words(text.translate(_LOWER))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(ids, edges):
    """Map each id to its component id (the smallest reachable id) and its degree."""
    component_ids = {i: i for i in ids}
    degree = Counter(node for edge in edges for node in edge)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return {i: (component_ids[i], degree[i]) for i in ids}


def jaccard_join(texts, percent=75, width=5):
    shingles = {i: build_shingles(text, width) for i, text in texts.items()}

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    return sorted(
        (i, len(shingles[i]), *node_info)
        for i, node_info in find_connected_components(shingles, edges).items()
    )


def deduplicate_passages(texts, window_size=50):
    """Map each id to its removed byte ranges and remaining bytes after passage deduplication."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        raw = text.encode()
        windows, removed_mask = [
            raw[i : i + window_size] for i in range(len(raw) - window_size + 1)
        ], bytearray(len(raw))
        for start, window in enumerate(windows):
            if window in seen:
                removed_mask[start : start + window_size] = b"\1" * window_size
        seen.update(windows)
        remaining_bytes = bytes(
            byte for byte, removed in zip(raw, removed_mask) if not removed
        )
        result[doc_id] = [
            run.span() for run in re.finditer(b"\1+", removed_mask)
        ], remaining_bytes
    return result


def deduplicate_lines(texts, min_chars=40, min_documents=5):
    def normalize(line):
        return line.strip(string.whitespace).translate(_LOWER)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            if len(normalize(line)) >= min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_doc_id_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def find_repeated_ngram_positions(tokens, n):
    ngrams = [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def compute_repetition_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    word_chars = sum(map(len, tokens))
    n_repeat_words = len(find_repeated_ngram_positions(tokens, 8))
    line_chars = sum(map(len, lines))
    return {
        "n_words": len(tokens),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens),
        "dup_line_char_share": (line_chars - sum(map(len, set(lines))))
        / max(line_chars, 1),
        **{
            f"dup_{n}gram_share": sum(
                len(tokens[i]) for i in find_repeated_ngram_positions(tokens, n)
            )
            / max(word_chars, 1)
            for n in (5, 10)
        },
    }


def _is_luhn_valid(digits):
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def _extract_digits(match):
    return re.sub("[^0-9]", "", match[0])


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda m: len(m[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m[0].split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 14 <= len(_extract_digits(m)) <= 19
        and _is_luhn_valid(_extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 10 <= len(_extract_digits(m)) <= 15,
    ),
}


def spans(text, patterns):
    matched_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(matched_spans, key=lambda span: span[1])


def build_span_report(doc_id, text, patterns):
    matched_spans = spans(text, patterns)
    counts = (sum(span[0] == kind for span in matched_spans) for kind in patterns)
    return (
        doc_id,
        *counts,
        sha256(",".join(":".join(map(str, span)) for span in matched_spans)),
    )
