"""Text statistics and tokeniser fertility metrics for a batch of texts."""

import base64
import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor

from shoptrail.llm import arrays
from shoptrail.llm.batches import Columns
from shoptrail.llm.words import WHITESPACE, Words, to_code_points

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8

# Maximum tokens per entropy segment. Segmenting keeps entropy from growing with text length.
ENTROPY_TOKENS = 128

# Byte-level BPE merges only within runs of letters, digits or other symbols.
_BYTE_BPE_SPLIT_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = arrays.parent_indices(line_lists.value_lengths().to_numpy())
    non_blank = pc.match_substring_regex(lines, f"[^{WHITESPACE}]").to_numpy(
        zero_copy_only=False
    )
    line_keys = np.sort(
        (text_indices << 32 | lines.dictionary_encode().indices.to_numpy())[non_blank]
    )
    return np.bincount(
        line_keys[~arrays.run_start_mask(line_keys)] >> 32, minlength=len(texts)
    )


def _count_repeated_words(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the words covered by n-grams that repeat within each text, compared by 64-bit hash."""
    word_hashes = arrays.mix64(
        (arrays.parent_indices(counts) << 32 | codes).view(np.uint64)
        + arrays.GOLDEN_GAMMA
    )
    starts, _ = arrays.window_starts(counts, REPEAT_WORDS)
    ngram_hashes = arrays.window_hashes(word_hashes, REPEAT_WORDS)[starts]
    order = np.argsort(ngram_hashes)
    _, run_lengths = arrays.find_runs(ngram_hashes[order])
    repeat_starts = starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    return arrays.list_sums(
        arrays.coverage_mask(repeat_starts, repeat_starts + REPEAT_WORDS, len(codes)),
        counts,
    )


def _detect_dominant_scripts(
    vocab: pa.Array, codes: np.ndarray, counts: np.ndarray
) -> list[str | None]:
    """Return each text's most common script by word count (e.g. LATIN), or None if no letters."""
    code_points, lengths = to_code_points(vocab)
    char_counts = np.bincount(code_points)
    letters = [
        point for point in np.flatnonzero(char_counts).tolist() if chr(point).isalpha()
    ]
    scripts = [unicodedata.name(chr(point), "OTHER").split()[0] for point in letters]
    names, script_ids = np.unique(scripts, return_inverse=True)
    script_lookup = np.zeros(len(char_counts), np.int16)
    script_lookup[letters] = script_ids + 1
    word_scripts = np.maximum.reduceat(
        script_lookup[code_points], arrays.lengths_to_offsets(lengths)[:-1]
    )
    bins = arrays.parent_indices(counts) * (len(names) + 1) + word_scripts[codes]
    script_counts = np.bincount(bins, minlength=len(counts) * (len(names) + 1)).reshape(
        len(counts), -1
    )
    script_counts[:, 0] = 0
    return [
        str(names[script_id - 1]) if script_id else None
        for script_id in script_counts.argmax(axis=1)
    ]


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> pa.Array:
    is_zero = denominators == 0
    return pa.array(numerators / np.where(is_zero, 1, denominators), mask=is_zero)


def _normalised_entropy(tokens: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Return the entropy of each text's token segments as a fraction of the maximum possible."""
    n_segments = -(-counts // ENTROPY_TOKENS)
    text_indices = arrays.parent_indices(n_segments)
    segment_indices = arrays.concat_ranges(0, n_segments)
    sizes = (counts[text_indices] + segment_indices) // n_segments[text_indices]
    # Pad with distinct negative values, since values that occur once add no entropy loss.
    padded = np.tile(np.arange(-ENTROPY_TOKENS, 0, dtype=np.int32), (len(sizes), 1))
    padded[np.arange(ENTROPY_TOKENS) < sizes[:, None]] = tokens
    padded.sort(axis=1)
    rows, cols = np.nonzero(padded[:, 1:] == padded[:, :-1])
    run_starts, repeats = arrays.find_runs(rows, cols - np.arange(len(cols)))
    entropy_loss = np.bincount(
        text_indices[rows[run_starts]],
        (repeats + 1) * np.log2(repeats + 1),
        len(counts),
    )
    max_entropy = np.bincount(text_indices, sizes * np.log2(sizes), len(counts))
    return _safe_divide(max_entropy - entropy_loss, max_entropy)


@dataclass(frozen=True)
class Tokenisers:
    """A serialised SentencePiece model with byte fallback, and serialised byte-level BPE ranks."""

    piece_model: bytes
    byte_ranks: bytes

    @cached_property
    def _pieces(self) -> tuple[SentencePieceProcessor, np.ndarray]:
        processor = SentencePieceProcessor(model_proto=self.piece_model)
        return processor, np.array(
            [processor.is_byte(piece_id) for piece_id in range(len(processor))]
        )

    @cached_property
    def _byte_bpe(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        rows = map(bytes.split, self.byte_ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        is_word_start = np.zeros(max(ranks.values()) + 1, bool)
        is_word_start[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_BYTE_BPE_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return encoding, is_word_start

    def measure(self, texts: pa.Array) -> Columns:
        """Compute all text metrics, tokenising each distinct word once and skipping whitespace."""
        words = Words.of(texts)
        vocab, codes = words.distinct()

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return arrays.list_sums(word_values[codes], words.counts)

        (processor, is_byte), (encoding, is_word_start) = self._pieces, self._byte_bpe
        vocab_list = vocab.to_pylist()
        pieces = pa.array(
            processor.encode(vocab_list, num_threads=1), pa.list_(pa.int32())
        )
        piece_counts = pieces.value_lengths().to_numpy()
        fallback_counts = arrays.list_sums(
            is_byte[pieces.flatten().to_numpy()], piece_counts
        )
        bpe_ids = np.array(
            encoding.encode_ordinary(" ".join(["", *vocab_list])), np.int32
        )
        bpe_counts = np.diff(
            np.flatnonzero(is_word_start[bpe_ids]), append=len(bpe_ids)
        )

        data, offsets = arrays.get_binary_buffers(vocab)
        symbol_counts = arrays.list_sums(np.isin(data, list(SYMBOLS)), np.diff(offsets))
        n_chars = sum_per_text(pc.utf8_length(vocab).to_numpy())
        n_tokens = sum_per_text(piece_counts)
        return {
            "n_words": words.counts,
            "word_chars": n_chars,
            "n_symbols": sum_per_text(symbol_counts),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": _count_repeated_words(codes, words.counts),
            "script": _detect_dominant_scripts(vocab, codes, words.counts),
            "n_tokens": n_tokens,
            "chars_per_token": _safe_divide(n_chars, n_tokens),
            "chars_per_byte_token": _safe_divide(n_chars, sum_per_text(bpe_counts)),
            "byte_fallback_share": _safe_divide(
                sum_per_text(fallback_counts), n_tokens
            ),
            "token_entropy": _normalised_entropy(
                pieces.take(codes).flatten().to_numpy(), n_tokens
            ),
        }
