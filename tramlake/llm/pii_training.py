"""Training the character tagger for personal data from labelled spans, and getting such labels from a corpus."""

import random
import re
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    greatest,
    length,
    lit,
    pmod,
    size,
    substring,
    xxhash64,
)

from tramlake.llm.frames import add_columns, map_rows, sample_per_group, text_or_empty
from tramlake.llm.pii_patterns import (
    PII_SPANS_SCHEMA,
    PII_TYPES,
    Span,
    find_standard_spans_batch,
    standard_spans,
)
from tramlake.llm.sequence_tagger import Tagger, init_tagger, train

MAX_PASSAGES = 20_000
PASSAGE_CHARS = 160
NUM_SYMBOLS = 128
PADDING = ord("\n")

_TRAINING_WINDOW = 64
_WINDOWS_PER_STEP = 48

# One symbol per code point: ASCII is lowercased, digits map to "0", and non-ASCII maps to the last symbol.
_BYTE_TO_SYMBOL = re.sub(rb"[0-9]", b"0", bytes(range(NUM_SYMBOLS)).lower()).ljust(
    256, bytes([NUM_SYMBOLS - 1])
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Templates for synthetic PII, mostly in formats the standard patterns miss. The None key holds hard negatives.
# Placeholders: "#" is a digit, "N" is one to three digits and "W" is a word.
_PII_TEMPLATES = {
    "email": (
        "W.W@W.com",
        "W [at] W [dot] com",
        "W.W[at]W.org",
        "W(at)W(dot)net",
        "W_W (at) W.com",
        "W at W dot com",
        "W at W dot org",
        "WN @ W.com",
    ),
    "ip": ("N.N.N.N", "N[.]N[.]N[.]N", "N.N.N[.]N", "N(.)N(.)N(.)N"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "#-###-###-####",
        "### #### ####",
        "##### ######",
        "## ## ## ## ##",
        "(+##) ## #### ####",
        "+## ### ### ####",
        "####/#######",
    ),
    None: (
        "####-##-##",
        "####-##-## ##:##:##",
        "##/##/####",
        "##.##.####",
        "N,###,###.##",
        "$N.##",
        "vN.N.N",
        "####",
        "N",
        "N%",
        "[N]",
        "(N)",
        "(W)",
        "W: W;",
        '"W?"',
        "W's W-W",
        "@W",
        "W.W",
        "W at W",
        "####-####",
        "#########",
    ),
}


def to_symbols(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES), np.uint8)


def _inject_synthetic_pii(passage: str) -> tuple[str, list[Span]]:
    """Insert synthetic PII or a hard negative between words. Return the text and its regex and synthetic spans."""
    rng = random.Random(passage)
    spans = standard_spans(passage)
    words = re.findall(r"[A-Za-z]{2,12}", passage) or ["name"]
    replacements = {"#": ["0"], "N": ["0", "00", "000"], "W": words}
    kind = rng.choice(list(_PII_TEMPLATES))
    value = re.sub(
        "[#NW]",
        lambda match: rng.choice(replacements[match[0]]),
        rng.choice(_PII_TEMPLATES[kind]),
    )
    inserted = value + rng.choice([" ", " ", " ", ", ", ". ", ".\n", "\n", "! ", "; "])

    starts = [0, *(space.end() for space in re.finditer(r"\s", passage))]
    pos = rng.choice(
        [
            start
            for start in starts
            if not any(span.start < start < span.end for span in spans)
        ]
    )
    shifts = [len(inserted) if span.start >= pos else 0 for span in spans]
    shifted = [
        Span(span.start + shift, span.end + shift, span.kind)
        for span, shift in zip(spans, shifts)
    ]
    return passage[:pos] + inserted + passage[pos:], shifted + (
        [Span(pos, pos + len(value), kind)] if kind else []
    )


def generate_weak_labels(docs: DataFrame, passages_per_class: int = 3000) -> DataFrame:
    """Generate ``(text, spans)`` training rows from an unlabelled corpus, using regex matches and synthetic PII.

    The sample is bounded: up to ``passages_per_class`` excerpts around PII, and up to as many without any.
    """
    texts = docs.select(text_or_empty().alias("text"))
    spans_df = add_columns(
        texts,
        col("text"),
        lambda batch: [find_standard_spans_batch(batch)],
        f"spans {PII_SPANS_SCHEMA}",
    )
    text_hash = xxhash64("text")
    sampled_span = get(
        "spans", pmod(text_hash, greatest(size("spans"), lit(1))).cast("int")
    )
    anchor_pos = coalesce(
        sampled_span.start, pmod(text_hash, length("text") + 1).cast("int")
    )
    excerpt = substring(
        "text", greatest(anchor_pos - PASSAGE_CHARS // 3, lit(0)) + 1, PASSAGE_CHARS
    )
    excerpts_df = spans_df.select(
        sampled_span.isNotNull().alias("personal"), excerpt.alias("text")
    )
    sample_df = sample_per_group(
        excerpts_df, "personal", "text", passages_per_class
    ).select("text")
    return add_columns(
        sample_df,
        col("text"),
        map_rows(_inject_synthetic_pii),
        f"text string, spans {PII_SPANS_SCHEMA}",
    )


def _tag_passages(text: str, spans: Sequence[dict] | None) -> tuple[list[bytes]]:
    """Split a text into passages encoded as interleaved symbol and tag bytes."""
    tagged = np.stack(
        [to_symbols(text.encode()), np.zeros(len(text), np.uint8)], axis=1
    )
    for span in spans or ():
        if span and span["kind"] in PII_TYPES and None not in span.values():
            tagged[span["start"] : span["end"], 1] = PII_TYPES.index(span["kind"]) + 1
    return (
        [
            tagged[start : start + 2 * PASSAGE_CHARS].tobytes()
            for start in range(0, len(text), 2 * PASSAGE_CHARS)
        ],
    )


def _sample_batches(
    tagged: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely, with half of each batch sampled around labelled spans."""
    max_start = len(tagged) - _TRAINING_WINDOW
    pii_positions = np.r_[0, np.flatnonzero(tagged[:, 1])]
    half = _WINDOWS_PER_STEP // 2
    while True:
        pii_starts = rng.choice(pii_positions, half) - rng.integers(
            _TRAINING_WINDOW // 4, 3 * _TRAINING_WINDOW // 4, half
        )
        starts = np.r_[
            pii_starts.clip(0, max_start), rng.integers(0, max_start + 1, half)
        ]
        windows = tagged[starts + np.arange(_TRAINING_WINDOW)[:, None]]
        yield windows[:, :, 0], windows[:, :, 1]


def fit_tagger(
    labelled_df: DataFrame,
    max_passages: int = MAX_PASSAGES,
    hidden_size: int = 10,
    steps: int = 700,
    seed: int = 0,
) -> Tagger:
    """Train on ``text`` and its ``spans`` of ``(start, end, kind)``, ignoring spans with nulls or unknown kinds.

    The sample is bounded: texts are split into passages of a few hundred characters, and at most ``max_passages``
    distinct passages are selected by hash and collected. Training is deterministic for the same rows and seed.
    """
    chunked_df = add_columns(
        labelled_df,
        text_or_empty(),
        map_rows(_tag_passages),
        "passages array<binary>",
        col("spans"),
    )
    passages_df = chunked_df.select(explode("passages").alias("passage")).distinct()
    sample = passages_df.orderBy(xxhash64("passage")).limit(max_passages).collect()
    separator = bytes([PADDING, 0]) * 4
    tagged = np.frombuffer(
        separator.join(
            [*(row.passage for row in sample), separator * _TRAINING_WINDOW]
        ),
        np.uint8,
    )
    rng = np.random.default_rng(seed)
    tagger = init_tagger(NUM_SYMBOLS, len(PII_TYPES) + 1, 5, hidden_size, rng)
    return train(tagger, _sample_batches(tagged.reshape(-1, 2), rng), steps)
