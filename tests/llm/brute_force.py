"""Brute-force reference implementations that compute the operators' expected results."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import combinations

type Texts = Mapping[int, str | None]


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens: Sequence[str], n: int) -> list[tuple[str, ...]]:
    """Return all n-grams of the tokens, in order."""
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def near_duplicates(texts: Texts) -> list[tuple[int, int, int]]:
    """Return (doc_id, shingle count, min doc_id in cluster) using all-pairs Jaccard similarity."""
    tokenized = {doc_id: words(lower(text)) for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(ngrams(tokens, min(len(tokens), 5) or 1))
        for doc_id, tokens in tokenized.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            if clusters[a] is not clusters[b]:
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in texts]


def compute_contamination(
    texts: Texts, items: Texts
) -> list[tuple[int, int, int, list[int], bool]]:
    """Return (doc_id, word count, matched word count, benchmark item IDs, contaminated)."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items.items():
        tokens = tokenize(text)
        for ngram in ngrams(tokens, min(len(tokens), 13) or 1):
            item_ids_by_ngram[ngram].add(item_id)
    rows = []
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        hits = set()
        item_ids = set()
        for n in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(ngrams(tokens, n)):
                if ngram in item_ids_by_ngram:
                    hits.update(range(start, start + n))
                    item_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (
                doc_id,
                len(tokens),
                len(hits),
                sorted(item_ids),
                20 * len(hits) >= max(len(tokens), 1),
            )
        )
    return rows


def find_high_confidence_secrets(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for assigned credentials, access keys and long hex strings."""
    keyword_pattern = "(?i)(password|passwd|secret|token|api_?key)"
    patterns = [
        ("assign", keyword_pattern + r"""["']? *[:=] *["']?([\w+/.=-]+)""", 6),
        ("access", "()(AKIA[A-Z0-9]+)", 20),
        ("hex", "()([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_match else 2))
        for kind, pattern, min_length in patterns
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[2]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Count words, word characters, symbols, duplicate lines and repeated words; flag failure."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(ngrams(tokens, 8))
    repeated_positions = {
        position
        for start, ngram in enumerate(ngrams(tokens, 8))
        if ngram_counts[ngram] > 1
        for position in range(start, start + 8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def without_repeats(
    texts: Texts, ngram_size: int = 20
) -> list[tuple[int, int, int, str]]:
    """Deduplicate n-grams in doc_id order; return (doc_id, word count, removed count, new text)."""
    seen, rows = set(), []
    for doc_id in sorted(texts):
        tokens, removed = words(texts[doc_id]), set()
        for start, ngram in enumerate(ngrams(tokens, ngram_size)):
            if ngram in seen:
                removed.update(range(start, start + ngram_size))
            seen.add(ngram)
        deduplicated = " ".join(
            word for position, word in enumerate(tokens) if position not in removed
        )
        rows.append((doc_id, len(tokens), len(removed), deduplicated))
    return rows


class AbsoluteDiscountingModel:
    """Interpolated absolute discounting over dictionaries of counts, without quantization."""

    def __init__(
        self, texts: Iterable[str | None], order: int = 3, discount: float = 0.75
    ):
        self.order, self.discount = order, discount
        self.following: dict[tuple, Counter] = defaultdict(Counter, {(): Counter()})
        for text in texts:
            for contexts, token in self._steps(text):
                for context in [(), *contexts]:
                    self.following[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.following.items()
        }

    def _steps(self, text: str | None) -> Iterator[tuple[list[tuple], str]]:
        tokens = ["\tstart", *words(lower(text)), "\tend"]
        for i in range(1, len(tokens)):
            lengths = range(1, min(i, self.order - 1) + 1)
            yield [tuple(tokens[i - length : i]) for length in lengths], tokens[i]

    def score(self, text: str | None) -> tuple[int, int, float, float]:
        """Return total and in-vocabulary token counts, then unigram and n-gram log10 likelihood."""
        unigrams, rows = self.following[()], []
        for contexts, token in self._steps(text):
            unigram_prob = (unigrams[token] + 0.1) / (
                self.totals[()] + 0.1 * (len(unigrams) + 1)
            )
            ngram_prob = unigram_prob
            for context in filter(self.totals.get, contexts):
                counts = self.following[context]
                backoff_mass = self.discount * len(counts) * ngram_prob
                discounted_count = max(counts[token] - self.discount, 0)
                ngram_prob = (discounted_count + backoff_mass) / self.totals[context]
            rows.append(
                (
                    1,
                    unigrams[token] > 0,
                    math.log10(unigram_prob),
                    math.log10(ngram_prob),
                )
            )
        return tuple(map(sum, zip(*rows, strict=True)))
