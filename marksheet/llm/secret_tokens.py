"""Batch tokenization and feature extraction for the secret tagger.

A token is a run of letters and digits, or any other single non-whitespace character. Shapes are computed once per
distinct token, and all operations are vectorised over the whole batch.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np

from marksheet.llm.arrays import (
    split_at_offsets,
    sizes_to_offsets,
    concat_ranges,
    hash_integers,
)
from marksheet.llm.crf import NUM_FEATURE_SLOTS

# Byte classes as bit flags. The bitwise OR of a token's flags is the main part of its shape.
_LOWER, _UPPER, _DIGIT, _BEYOND_HEX, _NON_ASCII, _SIGN, _SPACE = (
    1 << bit for bit in range(7)
)
_WORD_MASK = _LOWER | _UPPER | _DIGIT | _NON_ASCII
_BYTE_CLASS_MEMBERS = {
    _LOWER: string.ascii_lowercase.encode(),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _BEYOND_HEX: (string.ascii_lowercase[6:] + string.ascii_uppercase[6:]).encode(),
    _NON_ASCII: bytes(range(0x80, 0xFF)),
    _SPACE: string.whitespace.encode(),
}
_BYTE_CLASS_TABLE = bytes(
    sum(flag for flag, members in _BYTE_CLASS_MEMBERS.items() if byte in members)
    or _SIGN
    for byte in range(256)
)

# Texts are padded with enough marker tokens that no feature crosses a text boundary. This byte never occurs in UTF-8.
_BOUNDARY_MARKER = 0xFF
_CONTEXT_WINDOW = 4
_SEPARATOR = b"\n" + bytes([_BOUNDARY_MARKER]) * _CONTEXT_WINDOW + b"\n"

_LENGTH_BINS = (2, 3, 4, 6, 9, 13, 17, 24, 32, 48)
_SWITCH_BINS = (1, 2, 3, 5, 8, 12)
_PREFIX_BYTES = 4


class Tokens:
    """A tokenized batch. ``texts`` holds each token's text index; ``starts`` and ``ends`` are byte offsets in that text."""

    def __init__(self, texts: Sequence[bytes]):
        data = _SEPARATOR.join([b"", *texts, b""])
        classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
        in_word = (classes & _WORD_MASK) > 0
        starts = 1 + np.flatnonzero(
            (classes[1:] == _SIGN) | (in_word[1:] > in_word[:-1])
        )
        encoded = split_at_offsets(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        self._kinds = _TokenTypes(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        self._kind = np.asarray(encoded.indices).astype(np.intp)

        text_starts = sizes_to_offsets(
            np.fromiter(map(len, texts), np.int64) + len(_SEPARATOR)
        )[:-1]
        self._first_of_text = np.searchsorted(starts, text_starts)
        self._per_text = np.diff(self._first_of_text, append=len(starts))
        self.texts = np.repeat(np.arange(len(texts)), self._per_text)
        self.starts = starts - np.repeat(text_starts + len(_SEPARATOR), self._per_text)
        self.ends = self.starts + self._kinds.length[self._kind]
        self.is_marker = (self._kinds.first_byte == _BOUNDARY_MARKER)[self._kind]

    def templates(self) -> Iterator[np.ndarray]:
        """For each feature template, yield every token's hashed slot in the weight table."""
        for template_index, (values, value_indices) in enumerate(self._features()):
            slots = hash_integers(
                hash_integers(values) + np.uint64(template_index)
            ) % np.uint64(NUM_FEATURE_SLOTS)
            yield slots.astype(np.intp).take(value_indices)

    def _features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each feature template, yield its possible values and each token's index into them."""
        token_types, type_ids = self._kinds, self._kind
        yield token_types.classes, type_ids
        yield token_types.shape, type_ids
        yield token_types.shape << 4 | token_types.switches, type_ids
        yield token_types.word, type_ids
        yield token_types.prefix, type_ids
        for distance in (*range(1, _CONTEXT_WINDOW + 1), -1, -2):
            neighbour_ids = np.roll(type_ids, distance)
            yield token_types.word + token_types.followed_by.astype(
                np.uint64
            ), neighbour_ids
            if abs(distance) <= 2:
                yield token_types.shape << 2 | token_types.followed_by, neighbour_ids
        for context in (
            self._field_shapes(),
            self._file_traits() << 8 | token_types.classes[type_ids],
        ):
            yield np.arange(context.max() + 1), context

    def _field_shapes(self) -> np.ndarray:
        """Return the shape of the whitespace-delimited field that contains each token."""
        token_types, type_ids = self._kinds, self._kind
        field_starts = np.flatnonzero(
            np.roll((token_types.followed_by > 0)[type_ids], 1)
        )
        classes = np.bitwise_or.reduceat(token_types.classes[type_ids], field_starts)
        length = np.add.reduceat(token_types.length[type_ids], field_starts)
        return np.repeat(
            _encode_token_shape(classes, length),
            np.diff(field_starts, append=len(type_ids)),
        )

    def _file_traits(self) -> np.ndarray:
        """Return flags for each token's file, marking code-like rates of assignments, symbols, digits and newlines."""
        token_types = self._kinds
        trait_rules = (
            (np.isin(token_types.first_byte, list(b"=:")), 0.06),
            (token_types.classes == _SIGN, 0.35),
            ((token_types.classes & _DIGIT) > 0, 0.12),
            (token_types.followed_by == 2, 0.08),
        )

        def count_tokens(type_mask: np.ndarray | bool) -> np.ndarray:
            is_counted = type_mask & (token_types.first_byte != _BOUNDARY_MARKER)
            return np.add.reduceat(
                is_counted[self._kind], self._first_of_text, dtype=np.int64
            )

        total = count_tokens(True)
        traits = sum(
            (count_tokens(type_mask) > threshold * total) << bit
            for bit, (type_mask, threshold) in enumerate(trait_rules)
        )
        return np.repeat(traits, self._per_text)


class _TokenTypes:
    """Features of the distinct tokens. Each token includes its trailing whitespace."""

    def __init__(self, tokens: list[bytes]):
        data = b"".join(tokens)
        sizes = np.fromiter(map(len, tokens), np.int64)
        starts = sizes_to_offsets(sizes)[:-1]
        positions = concat_ranges(np.zeros_like(sizes), sizes)
        raw, lowercased, classes = (
            np.frombuffer(buffer, np.uint8)
            for buffer in (data, data.lower(), data.translate(_BYTE_CLASS_TABLE))
        )
        non_whitespace = classes != _SPACE

        def sum_per_token(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                values * non_whitespace,
                starts,
                dtype=np.promote_types(values.dtype, np.uint32),
            )

        self.first_byte = raw[starts]
        self.length = sum_per_token(non_whitespace).astype(np.int64)
        self.classes = np.bitwise_or.reduceat(classes * non_whitespace, starts).astype(
            np.int64
        )
        self.shape = _encode_token_shape(self.classes, self.length)
        is_class_change = (
            ((classes ^ np.roll(classes, 1)) & (_UPPER | _DIGIT)) > 0
        ) & (positions > 0)
        self.switches = np.searchsorted(
            _SWITCH_BINS, sum_per_token(is_class_change), "right"
        )
        byte_hashes = hash_integers(positions << 8 | lowercased)
        self.word = sum_per_token(byte_hashes)
        self.prefix = sum_per_token(byte_hashes * (positions < _PREFIX_BYTES))
        # followed_by is 0 for another token, 1 for a space and 2 for a line break.
        next_byte = raw[starts + np.minimum(self.length, sizes - 1)]
        self.followed_by = (self.length < sizes) * (
            1 + np.isin(next_byte, list(b"\r\n"))
        )


def _encode_token_shape(classes: np.ndarray, length: np.ndarray) -> np.ndarray:
    bin_by_length = np.searchsorted(
        _LENGTH_BINS, np.arange(_LENGTH_BINS[-1] + 1), "right"
    )
    return classes << 4 | bin_by_length[np.minimum(length, _LENGTH_BINS[-1])]
