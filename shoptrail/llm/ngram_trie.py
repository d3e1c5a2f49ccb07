"""One shard of an n-gram model: an Elias-Fano encoded trie in a memory-mapped file.

See Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017). Each level
stores the last word id of its n-grams, grouped by parent and sorted. Ids are offset by the last
value of the preceding sibling group, which makes the whole level a monotonic sequence.
"""

import uuid
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

from shoptrail.llm import arrays
from shoptrail.llm.elias_fano import EliasFano, PackedIntegers


class Level(NamedTuple):
    """One trie level: each parent's child offset, and the children's word ids and packed values."""

    pointers: EliasFano
    words: EliasFano
    values: PackedIntegers

    @classmethod
    def of(
        cls, num_children: np.ndarray, words: np.ndarray, values: PackedIntegers
    ) -> "Level":
        """Encode sorted nodes, given the number of children of each node in the parent level."""
        pointers = arrays.lengths_to_offsets(num_children)
        gaps = np.diff(words, prepend=0)
        first_children = pointers[:-1][num_children > 0]
        gaps[first_children] = words[first_children] + 1
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(arrays.lengths_to_offsets(gaps)),
            values,
        )

    def children(
        self, parents: np.ndarray, indices: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return each word's node under ``parents[indices]``. A missing node or parent is -1."""
        starts = self.pointers[np.maximum(parents, 0)]
        ends = self.pointers[parents + 1]
        targets = self.words[starts].take(indices) + words + 1
        positions = self.words.successor(
            targets, starts.take(indices) + 1, ends.take(indices)
        )
        return np.where(self.words[positions] == targets, positions - 1, -1)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Trie(NamedTuple):
    """An n-gram trie with one level per order, starting with unigrams."""

    levels: list[Level]

    def walk(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per level, the prefix value of each n-gram (one per column), or 0 if missing."""
        nodes = np.zeros(1, np.int64)
        indices = np.zeros(ngrams.shape[1], np.int64)
        for level, words in zip(self.levels, ngrams, strict=True):
            if level is self.levels[-1]:
                nodes = level.children(nodes, indices, words)
                indices = slice(None)
            else:
                # Many n-grams share a prefix, so deduplicate prefixes before the lookup.
                radix = int(words.max(initial=0)) + 1
                indices, prefixes = pd.factorize(indices * radix + words)
                nodes = level.children(nodes, *np.divmod(prefixes, radix))
            yield np.where(nodes < 0, 0, level.values[np.maximum(nodes, 0)])[indices]

    def save(self, uri: str) -> int:
        """Write the trie as an Arrow file and return its size in bytes.

        Writes to a temporary path and then renames it, so a task can safely be killed or retried.
        """
        buffers = [
            array.tobytes()
            for pointers, words, values in self.levels
            for array in (
                pointers.low.words,
                pointers.high,
                words.low.words,
                words.high,
                values.words,
            )
        ]
        batch = pa.record_batch({"part": pa.array(buffers, pa.large_binary())})
        filesystem, path = _resolve_filesystem(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink:
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write_batch(batch)
        filesystem.move(temp_path, path)
        return batch.nbytes

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Memory-map a saved trie, or read it into memory if the filesystem is not local."""
        filesystem, path = _resolve_filesystem(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            column = pa.ipc.open_file(source).get_batch(0)["part"]
        buffers = [np.frombuffer(part.as_buffer(), np.uint64) for part in column]
        return cls(
            [
                Level(
                    EliasFano(PackedIntegers(pointers_low), pointers_high),
                    EliasFano(PackedIntegers(words_low), words_high),
                    PackedIntegers(values),
                )
                for pointers_low, pointers_high, words_low, words_high, values in batched(
                    buffers, 5
                )
            ]
        )
