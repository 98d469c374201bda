"""Vectorised tokenisation and word hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from offerloom.llm.arrays import expand_group_indices, mix64

# Byte class lookup tables: separator (0), word (1) or punctuation (2).
# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
WORD_BYTE_CLASSES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
WORD_AND_PUNCT_BYTE_CLASSES = bytes(
    cls or 2 * (byte > 32) for byte, cls in enumerate(WORD_BYTE_CLASSES)
)
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def chunk_texts(
    texts: Iterable[bytes], target_bytes: int = 2**20
) -> Iterator[list[bytes]]:
    """Yield whole texts in chunks of about ``target_bytes`` to limit a task's memory use."""
    chunk, chunk_bytes = [], 0
    for text in texts:
        chunk.append(text)
        chunk_bytes += len(text) + 64
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


class Words:
    """A tokenised batch of UTF-8 texts, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, belongs to text ``owners[i]``, and has the ASCII
    case-insensitive hash ``hashes[i]``. Text ``t`` has ``counts[t]`` words, starting at index ``firsts[t]``.
    """

    def __init__(self, texts: Sequence[bytes], class_table: bytes = WORD_BYTE_CLASSES):
        joined = b" ".join([b"", *texts, b" " * 8])
        self.data = np.frombuffer(joined, np.uint8)
        self._octets = np.ndarray(len(joined) - 7, "<u8", joined.lower(), strides=1)

        byte_classes = np.frombuffer(joined.translate(class_table), np.uint8)
        transitions = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_indices = np.flatnonzero(byte_classes[transitions])
        self.starts = transitions[start_indices]
        self.ends = transitions[start_indices + 1]

        bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self._hash_words()

    def lowered_bytes(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight lower-cased bytes from each offset in ``data`` into a uint64."""
        return self._octets[offsets] & _PREFIX_BYTE_MASKS[lengths]

    def gram_hashes(
        self, max_length: int, tokens: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length up to ``max_length`` with the rolling n-gram hashes of the words, or of ``tokens``.

        N-grams that cross text boundaries are included; use :meth:`within_one_text` to filter them out.
        """
        tokens = self.hashes if tokens is None else tokens
        hashes = tokens
        for length in range(1, max_length + 1):
            yield length, hashes
            hashes = hashes[:-1] * _HASH_MULTIPLIER + tokens[length:]

    def within_one_text(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return the start positions whose n-gram of ``length`` words does not cross a text boundary."""
        return positions[self.owners[positions] == self.owners[positions + length - 1]]

    def phrase_hashes(self) -> np.ndarray:
        """Hash each text as a single n-gram, matching :meth:`gram_hashes`. Texts must be only a few words long."""
        hashes = np.zeros(len(self.counts), np.uint64)
        for length, ngram_hashes in self.gram_hashes(int(self.counts.max(initial=0))):
            hashes[self.counts == length] = ngram_hashes[
                self.firsts[self.counts == length]
            ]
        return hashes

    def _hash_words(self) -> np.ndarray:
        block_counts = (self.ends - self.starts + 7) // 8
        word_indices, block_indices = expand_group_indices(block_counts)
        offsets = self.starts[word_indices] + 8 * block_indices
        blocks = self.lowered_bytes(
            offsets, np.minimum(self.ends[word_indices] - offsets, 8)
        )
        prefix_sums = np.cumsum(
            mix64(blocks + block_indices.astype(np.uint64) * _HASH_MULTIPLIER)
        )
        return np.diff(prefix_sums[np.cumsum(block_counts) - 1], prepend=np.uint64(0))
