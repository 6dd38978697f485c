"""Brute-force reference implementations of the text operators, favouring clarity over speed."""

import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence
from fractions import Fraction
from itertools import combinations

type Docs = Sequence[tuple[int | None, str | None]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def connected_components[T: Hashable](
    nodes: Iterable[T], edges: Iterable[tuple[T, T]]
) -> dict[T, set[T]]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a].update(components[b])
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def jaccard_classes(docs: Docs, width: int = 5, threshold_pct: int = 80) -> list[tuple]:
    """Return each row's id, shingle set size, component id and degree in the similarity graph."""

    def build_shingles(text: str | None) -> set[tuple[str, ...]]:
        tokens = words(ascii_lower(text))
        starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
        return {tuple(tokens[start : start + width]) for start in starts}

    def is_similar(a: set, b: set) -> bool:
        return bool(a) and 100 * (overlap := len(a & b)) >= threshold_pct * (
            len(a) + len(b) - overlap
        )

    shingles = [build_shingles(text) for _, text in docs]
    indices = range(len(docs))
    edges = [
        (a, b)
        for a, b in combinations(indices, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    components = connected_components(indices, edges)
    degree = Counter(i for edge in edges for i in edge)

    def get_component_id(i: int) -> int | None:
        return min(
            (docs[j][0] for j in components[i] if docs[j][0] is not None), default=None
        )

    return [
        (docs[i][0], len(shingles[i]), get_component_id(i), degree[i]) for i in indices
    ]


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (type, start, end) for each email, IP address, card and international phone number."""

    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(extract_digits(value)))
        )
        return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    def is_valid_ip(value: str) -> bool:
        return all(float(octet) <= 255 for octet in value.split("."))

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_valid_ip),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Count words, word characters, symbols, duplicate lines and repeated words; flag failures."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + k
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def source_targets[T](
    sizes: dict[T, int], weights: dict[T, int], epochs: int = 3
) -> dict[T, Fraction]:
    """Return each source's target word count, redistributing the excess from capped sources."""
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            s: Fraction(remaining * weight, sum(uncapped.values()))
            for s, weight in uncapped.items()
        }
        newly_capped = {
            s: epochs * sizes[s]
            for s, target in targets.items()
            if target > epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def contamination(docs: Docs, benchmark: Docs) -> list[tuple]:
    """Return each row's id, word count, contaminated word count and matching benchmark item ids."""

    def tokenise(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        item_tokens = tokenise(text)
        for start in range(max(len(item_tokens) - 9, 1) if item_tokens else 0):
            ngram_index[item_tokens[start : start + 10]].add(item_id)
    widths = {len(ngram) for ngram in ngram_index}

    def match_ngrams(tokens: tuple[str, ...]) -> tuple[int, int, list[str]]:
        spans = (
            (pos, pos + width)
            for width in widths
            for pos in range(len(tokens) - width + 1)
        )
        hits = [
            (start, end) for start, end in spans if tokens[start:end] in ngram_index
        ]
        ids = {
            item_id for start, end in hits for item_id in ngram_index[tokens[start:end]]
        } - {None}
        return (
            len(tokens),
            len({pos for hit in hits for pos in range(*hit)}),
            sorted(map(str, ids)),
        )

    return [(doc_id, *match_ngrams(tokenise(text))) for doc_id, text in docs]


def repeated_spans(docs: Docs, length: int) -> list[list[tuple[int, int]]]:
    """Return each row's byte spans covered by ``length``-byte substrings of a lower-id document."""
    encoded_docs = [
        (doc_id, (text or "").encode() * (doc_id is not None)) for doc_id, text in docs
    ]
    min_ids = {}
    for doc_id, data in encoded_docs:
        for pos in range(len(data) - length + 1):
            min_ids[data[pos : pos + length]] = min(
                doc_id, min_ids.get(data[pos : pos + length], doc_id)
            )

    def find_spans(doc_id: int, data: bytes) -> list[tuple[int, int]]:
        mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if min_ids[data[pos : pos + length]] < doc_id:
                mask[pos : pos + length] = b"x" * length
        return [match.span() for match in re.finditer(b"x+", mask)]

    return [find_spans(*doc) for doc in encoded_docs]


def maximal_repeats(
    fragments: Sequence[bytes], doc_ids: Sequence[int], length: int
) -> set[tuple]:
    """Return (length, offsets) of cross-document maximal repeats in the concatenated fragments."""
    occurrences, offset = defaultdict(list), 0
    for doc_id, data in zip(doc_ids, fragments):
        for start, end in combinations(range(len(data) + 1), 2):
            if end - start >= length:
                left = data[start - 1] if start else object()
                right = data[end] if end < len(data) else object()
                occurrences[data[start:end]].append(
                    (offset + start, doc_id, left, right)
                )
        offset += len(data)
    return {
        (len(substring), tuple(start for start, *_ in matches))
        for substring, matches in occurrences.items()
        if all(len(set(values)) > 1 for values in zip(*matches))
    }


def edit_distance(a: Sequence, b: Sequence) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]
