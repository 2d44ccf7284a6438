"""Finds and redacts credentials in text.

Three regex patterns detect the simple cases, and their matches are always kept. A conditional random field (CRF)
then assigns each token a BIO (begin, inside, outside) tag based on its shape, its neighbours and the file type.
It adds what the patterns miss, such as vendor keys, bearer tokens and passwords in sentences or URLs.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.llm.arrays import release_memory, find_run_slices, batch_texts
from marksheet.llm.crf import BEGIN, INSIDE, OUTSIDE, CRFModel, train_crf
from marksheet.llm.rows import (
    bounded_sample,
    nest_input_columns,
    unnest_input_columns,
    sanitize_text,
)
from marksheet.llm.secret_examples import Example, generate_synthetic_examples
from marksheet.llm.secret_tokens import Tokens


class SecretPattern(NamedTuple):
    """Matches the prefix ``start`` plus ``least`` or more ``characters``, after a ``lead`` excluded from the secret."""

    lead: str
    start: str
    characters: str
    least: int


PATTERNS = {
    "assign": SecretPattern(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "",
        "A-Za-z0-9+/_.=-",
        6,
    ),
    "access": SecretPattern("", "AKIA", "A-Z0-9", 16),
    "hex": SecretPattern("", "", "0-9a-f", 24),
}
CRF_KIND = "crf"

_SECRET_KINDS = (*PATTERNS, CRF_KIND)
_SLICE_BYTES = 2 * 1024**2
_EXCERPT_CHARACTERS = 400


def train_secret_tagger(
    documents: DataFrame,
    *,
    max_documents: int = 2_000,
    examples: int = 4_000,
    epochs: int = 3,
    seed: int = 0,
    text_column: str = "text",
) -> CRFModel:
    """Train a tagger on ``examples`` short texts with injected synthetic secrets.

    One excerpt from each of at most ``max_documents`` texts, sampled by hash, provides background text typical
    of the corpus. If the corpus has no text, the tagger is trained on fully synthetic examples.
    """
    text = F.col("text")
    sample_hash = F.xxhash64("text", F.lit(seed))
    start = 1 + F.pmod(
        sample_hash, F.greatest(F.length(text) - _EXCERPT_CHARACTERS, F.lit(1))
    )
    excerpts = documents.select(sanitize_text(text_column).alias("text")).select(
        sample_hash.alias("lot"),
        F.substring(text, start.cast("int"), _EXCERPT_CHARACTERS).alias("excerpt"),
    )
    sample = bounded_sample(
        excerpts, F.col("lot"), documents.count(), max_documents, distinct=True
    )
    base_texts = [row.excerpt for row in sample.collect() if row.excerpt]
    return fit_tagger(
        generate_synthetic_examples(base_texts, examples, seed), epochs, seed
    )


def fit_tagger(examples: Iterable[Example], epochs: int = 3, seed: int = 0) -> CRFModel:
    """Fit a tagger on texts with labelled secret spans. Pattern matches are also labelled as secrets."""
    texts, labelled_spans = zip(*examples, strict=True)
    tokens = Tokens([text.encode() for text in texts])
    non_marker_indices = np.flatnonzero(~tokens.is_marker)
    text_offsets = np.searchsorted(
        tokens.texts[non_marker_indices], np.arange(len(texts) + 1)
    )
    tags = np.full(len(tokens.texts), OUTSIDE)
    for text_index, pattern_spans in enumerate(_find_pattern_spans(pa.array(texts))):
        token_indices, text = (
            non_marker_indices[text_offsets[text_index] : text_offsets[text_index + 1]],
            texts[text_index],
        )
        for span in [
            *((start, end) for start, _, end in pattern_spans),
            *labelled_spans[text_index],
        ]:
            start, end = (len(text[:position].encode()) for position in span)
            overlapping = token_indices[
                (tokens.ends[token_indices] > start)
                & (tokens.starts[token_indices] < end)
            ]
            tags[overlapping], tags[overlapping[:1]] = INSIDE, BEGIN
    slots = np.array([template.astype(np.uint16) for template in tokens.templates()])
    return train_crf(
        slots,
        tags,
        np.append(non_marker_indices, 0)[text_offsets[:-1]],
        np.diff(text_offsets),
        epochs,
        seed,
    )


def find_secrets(
    documents: DataFrame,
    tagger: CRFModel,
    *,
    whole_matches: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` array of spans, each with a ``kind``, ``start`` and exclusive ``end`` in code points.

    The kind is a key of ``PATTERNS``, or ``CRF_KIND`` for a span that the tagger found and no pattern covers.
    Each pattern matches from left to right without overlap, but different kinds may overlap. Spans are sorted by
    start, then by kind in the order above. An input column named ``secrets`` is replaced.

    An assignment's span covers its value. With ``whole_matches`` it begins at the name, as in ``token = value``.

    Null or empty text has no secrets. Texts are never truncated. Rows are scanned independently without a
    shuffle, so other columns do not affect the result and empty input gives empty output.
    """
    scanned = nest_input_columns(
        documents,
        _build_secrets_column(text_column, tagger, whole_matches=whole_matches).alias(
            "secrets"
        ),
    )
    return unnest_input_columns(scanned, secrets=F.col("secrets"))


def redact_secrets(
    documents: DataFrame,
    tagger: CRFModel,
    *,
    placeholder: str = "[REDACTED]",
    text_column: str = "text",
) -> DataFrame:
    """Replace the spans from ``find_secrets`` with ``placeholder``, merging overlapping or adjacent spans.

    All rows and other columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    text = sanitize_text(f"row.{text_column}")
    secrets = F.col("secrets")
    non_secret_segments = F.zip_with(
        F.array_prepend(secrets["end"], 0),
        F.array_append(secrets["start"], F.length(text)),
        lambda start, end: F.substring(text, start + 1, end - start),
    )
    redacted = F.when(
        F.size(secrets) > 0, F.array_join(non_secret_segments, placeholder)
    ).otherwise(F.col(f"row.{text_column}"))
    scanned = nest_input_columns(
        documents,
        _build_secrets_column(text_column, tagger, merged=True).alias("secrets"),
    )
    return unnest_input_columns(scanned, **{text_column: redacted})


def scan_texts(
    texts: pa.Array, tagger: CRFModel, whole_matches: bool = False
) -> Iterator[list[tuple[str, int, int]]]:
    """Yield the ``(kind, start, end)`` secret spans of each text. Texts must be non-null."""
    for batch in batch_texts(texts, _SLICE_BYTES):
        spans_by_text = _find_pattern_spans(batch, whole_matches)
        for text_index, tagged_spans in _find_tagged_spans(
            batch.cast(pa.binary()).to_pylist(), tagger
        ):
            spans_by_text[text_index] += _filter_uncovered_spans(
                tagged_spans, spans_by_text[text_index]
            )
        yield from (
            [
                (_SECRET_KINDS[kind_index], start, end)
                for start, kind_index, end in sorted(spans)
            ]
            for spans in spans_by_text
        )
    release_memory()


def _build_secrets_column(
    text_column: str,
    tagger: CRFModel,
    merged: bool = False,
    whole_matches: bool = False,
) -> Column:
    def scan_batch(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        return pa.array(
            map(
                _merge_spans if merged else list,
                scan_texts(texts, tagger, whole_matches),
            ),
            pa.list_(span_type),
        )

    # Marked nondeterministic so that a filter on the result does not make Spark scan every text twice.
    return F.arrow_udf(
        scan_batch, "array<struct<kind: string, start: int, end: int>>"
    ).asNondeterministic()(sanitize_text(text_column))


def _merge_spans(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    merged = []
    for kind, start, end in spans:
        if merged and start <= merged[-1][2]:
            merged[-1] = (*merged[-1][:2], max(end, merged[-1][2]))
        else:
            merged.append((kind, start, end))
    return merged


def _find_pattern_spans(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[tuple[int, int, int]]]:
    """Return each text's pattern matches as ``(start, kind_index, end)``, pre-filtering the texts with Arrow."""
    spans_by_text = [[] for _ in range(len(texts))]
    group = 0 if whole_matches else 1
    for kind_index, (left_context, prefix, characters, min_length) in enumerate(
        PATTERNS.values()
    ):
        pattern = re.compile(f"{left_context}({prefix}[{characters}]+)", re.ASCII)
        has_match = pc.match_substring_regex(
            texts, f"{left_context}{prefix}[{characters}]{{{min_length}}}"
        )
        for text_index in pc.indices_nonzero(has_match).to_pylist():
            matches = pattern.finditer(texts[text_index].as_py())
            spans_by_text[text_index] += [
                (match.start(group), kind_index, match.end())
                for match in matches
                if len(match[1]) >= len(prefix) + min_length
            ]
    return spans_by_text


def _find_tagged_spans(
    texts: Sequence[bytes], tagger: CRFModel
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield the index of each text in which the tagger finds secrets, with their spans in code points."""
    tokens = Tokens(texts)
    emissions = tagger.emissions(tokens.templates())
    emissions[tokens.is_marker] = -np.inf
    tags = tagger.decode(emissions)
    first_tokens = np.flatnonzero(
        (tags == BEGIN) | ((tags == INSIDE) & (np.roll(tags, 1) == OUTSIDE))
    )
    last_tokens = np.flatnonzero((tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE))
    text_indices = tokens.texts[first_tokens]
    byte_spans = np.column_stack(
        [tokens.starts[first_tokens], tokens.ends[last_tokens]]
    )
    for run in find_run_slices(text_indices):
        text = texts[text_indices[run.start]]
        byte_ranges = pairwise([0, *byte_spans[run].ravel().tolist()])
        char_offsets = list(
            accumulate(len(text[start:end].decode()) for start, end in byte_ranges)
        )
        yield text_indices[run.start], list(
            zip(char_offsets[::2], char_offsets[1::2], strict=True)
        )


def _filter_uncovered_spans(
    tagged_spans: list[tuple[int, int]], pattern_spans: list[tuple[int, int, int]]
) -> list[tuple[int, int, int]]:
    """Return the tagged spans that are not fully contained in a pattern match."""
    uncovered, max_end = [], 0
    for start, kind_index, end in sorted(
        [*pattern_spans, *((start, len(PATTERNS), end) for start, end in tagged_spans)]
    ):
        if kind_index == len(PATTERNS) and end > max_end:
            uncovered.append((start, kind_index, end))
        max_end = max(max_end, end)
    return uncovered
