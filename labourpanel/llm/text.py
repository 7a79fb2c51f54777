"""Tokenise Arrow batches of text without creating a Python object per token."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text processed per chunk. Working arrays take tens of times this, regardless of Spark's batch size.
CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenisedTexts:
    """The concatenated tokens of several texts, dictionary-encoded as ``codes`` into the ``distinct`` tokens."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def spellings(self) -> list[str]:
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across processes."""
        encoded = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )[self.codes]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes``, excluding the last element of each, sum to less than ``limit``."""
    if len(sizes):
        splits = (
            np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
        ).tolist()
        yield from map(slice, [0, *splits], [*splits, len(sizes)])


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks that hold a bounded amount of ``text``."""
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            yield batch[chunk]


def _split_and_encode(texts: pa.Array) -> TokenisedTexts:
    trimmed = pc.ascii_trim_whitespace(texts)
    token_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = token_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(token_lists).fill_null(0).to_numpy().astype(np.int64)
    return TokenisedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def tokenise_whitespace(texts: pa.Array) -> TokenisedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. Null text has no tokens."""
    return _split_and_encode(pc.ascii_lower(texts))


def tokenise_words(texts: pa.Array) -> TokenisedTexts:
    """Split into lowercased runs of Unicode letters, marks and digits. Null text has no tokens."""
    return _split_and_encode(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " ")
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def hash_shingles(tokens: TokenisedTexts, width: int) -> list[np.ndarray]:
    """Hash every shingle of ``width`` tokens in each text. A shorter, non-empty text forms a single shingle."""
    # Zero-pad each text so that no shingle crosses into the next one.
    padded = np.zeros(len(tokens.codes) + width * (len(tokens.lengths) + 1), np.uint64)
    padded[np.arange(len(tokens.codes)) + width * tokens.owners()] = tokens.hashes()
    shingle_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingle_hashes *= np.uint64(0x9E3779B97F4A7C15)
        shingle_hashes += padded[offset : offset + len(shingle_hashes)]
    shingle_hashes = splitmix64(shingle_hashes)
    starts = np.cumsum(tokens.lengths + width) - (tokens.lengths + width)
    counts = np.maximum(tokens.lengths - width + 1, np.minimum(tokens.lengths, 1))
    return [
        shingle_hashes[start : start + count]
        for start, count in zip(starts.tolist(), counts.tolist())
    ]
