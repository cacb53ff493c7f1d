"""Content-defined chunking of texts, and exact tokenization from per-chunk encodings."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from wagelens.llm.ragged import Ragged, lengths_to_offsets, span_indices
from wagelens.llm.rolling_hash import HASH_WINDOW, rolling_hashes
from wagelens.llm.subwords import SubwordEncoder


@dataclass(frozen=True)
class Chunks:
    """The chunks of a batch of texts. Text ``i`` spans chunks ``bounds[i]:bounds[i + 1]``."""

    pieces: Ragged
    bounds: np.ndarray
    digests: list[bytes]

    @classmethod
    def cut(cls, texts: Ragged, mean_bytes: int) -> "Chunks":
        """Split where the rolling hash is below a threshold, so equal content chunks the same way.

        Boundaries respect UTF-8 characters but not words. A boundary too close to the previous
        candidate, or to either end of its text, is skipped.
        """
        splits = np.flatnonzero(rolling_hashes(texts.values) < (1 << 32) // mean_bytes)
        rows = texts.row_at(splits)
        gap = max(HASH_WINDOW, mean_bytes // 8)
        is_interior = (splits - texts.offsets[rows] >= gap) & (
            texts.offsets[rows + 1] - splits >= gap
        )
        splits = splits[is_interior & (texts.values[splits] & 0xC0 != 0x80)]
        offsets = np.union1d(
            splits[np.diff(splits, prepend=-gap) >= gap], texts.offsets
        )
        chunks = Ragged(texts.values, offsets)
        digests = [
            hashlib.blake2b(chunk, digest_size=16).digest()
            for chunk in chunks.to_bytes()
        ]
        return cls(chunks, np.searchsorted(offsets, texts.offsets), digests)

    @property
    def owners(self) -> np.ndarray:
        """The index of each chunk's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class ChunkCodec:
    """Encodes texts chunk by chunk, given the contents of a byte-level tokenizer file."""

    def __init__(self, definition: str) -> None:
        self._encoder = SubwordEncoder(definition)
        self._spellings = self._encoder.spellings()
        self._widths = self._spellings.lengths
        self._stored_type = np.min_scalar_type(len(self._spellings)).newbyteorder("<")

    def encode_chunks(self, chunks: Ragged) -> list[bytes]:
        """Encode each chunk independently and serialize its token ids for ``assemble``."""
        return self._encoder.encode(chunks).astype(self._stored_type).to_bytes()

    def assemble(self, chunks: Chunks, cache: Mapping[bytes, bytes]) -> Ragged:
        """Return each text's exact token ids, encoding only chunks missing from ``cache``."""
        misses = {
            digest: i for i, digest in enumerate(chunks.digests) if digest not in cache
        }
        uncached = chunks.pieces.take(np.fromiter(misses.values(), np.int64))
        encoded = {
            **cache,
            **dict(zip(misses, self.encode_chunks(uncached), strict=True)),
        }
        ids = np.frombuffer(
            b"".join(map(encoded.get, chunks.digests)), self._stored_type
        )
        texts = chunks.pieces.merged(chunks.bounds)
        return self._repaired(
            texts, ids, np.setdiff1d(chunks.pieces.offsets, texts.offsets)
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of token ids. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._spellings))
        token_bytes = self._spellings.take(ids.values[in_vocab])
        texts = token_bytes.merged(lengths_to_offsets(in_vocab)[ids.offsets])
        return [text.decode(errors="replace") for text in texts.to_bytes()]

    def _repaired(
        self, texts: Ragged, ids: np.ndarray, boundaries: np.ndarray
    ) -> Ragged:
        """Re-encode word by word outwards from each chunk boundary until the result matches ``ids``.

        No token spans two words, so the per-chunk ids are exact beyond the first matching word.
        """
        words = Ragged(texts.values, self._encoder.word_bounds(texts))
        original = Ragged(
            ids, np.searchsorted(lengths_to_offsets(self._widths[ids]), words.offsets)
        )
        starts = original.offsets[:-1].copy()
        lengths = original.lengths
        buffers = [ids]
        visited = np.zeros(len(words), bool)
        frontier = np.unique(words.row_at(boundaries))
        while len(frontier):
            visited[frontier] = True
            reencoded = self._encoder.encode(words.take(frontier)).astype(ids.dtype)
            pairs = zip(
                reencoded.to_bytes(), original.take(frontier).to_bytes(), strict=True
            )
            mismatched = frontier[[new != old for new, old in pairs]]
            starts[frontier] = reencoded.offsets[:-1] + sum(map(len, buffers))
            lengths[frontier] = reencoded.lengths
            buffers.append(reencoded.values)
            neighbours = np.unique(
                np.clip([mismatched - 1, mismatched + 1], 0, len(words) - 1)
            )
            frontier = neighbours[~visited[neighbours]]
        repaired = Ragged(
            np.concatenate(buffers)[span_indices(starts, lengths)],
            lengths_to_offsets(lengths),
        )
        return repaired.merged(np.searchsorted(words.offsets, texts.offsets)).astype(
            np.int32
        )
