"""Exact token counts for texts of any length, computed from overlapping chunks.

Tokenizer memory use grows with input length, but chunking changes the tokens near chunk edges.
Long texts are therefore encoded in overlapping chunks, with offsets. Adjacent chunks are spliced
at a token boundary that occurs in both and is *stable*: the tokenizer splits there regardless of
the wider context. If an overlap has no such boundary, its size is doubled.
"""

import json
import os
from bisect import bisect_right
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cardsieve.llm.frames import to_utf8_bytes, with_arrow_columns

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128
MAX_MODEL_BYTES = 64 << 20


class SentencePieceEncoder:
    """Wrapper for a SentencePiece model that applies no normalization beyond escaping spaces."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.vocab_size())
        pieces = [self.model.id_to_piece(i) for i in ids if not self.model.is_byte(i)]
        self.inner_pairs = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }
        self.alphabet = {piece for piece in pieces if len(piece) == 1}
        probe = "A  ﬁé\t "
        if not self.model.normalize(probe).endswith(probe.replace(" ", "▁")):
            raise ValueError(
                "No cut is provably stable in a model that normalises text."
            )

    def count(self, text: str) -> int:
        return len(self.model.encode(text))

    def token_ends(self, text: str) -> list[int]:
        return [
            end
            for _, end in self.model.encode(text, out_type="offset_mapping")["offsets"]
        ]

    def is_stable(self, text: str, boundary: int) -> bool:
        """Check that no vocabulary piece contains the character pair spanning ``boundary``.

        At least one of the two must be in the vocabulary, since adjacent unknown characters may
        be merged into one token.
        """
        pair = text[boundary - 1 : boundary + 1].replace(" ", "▁")
        return pair not in self.inner_pairs and not self.alphabet.isdisjoint(pair)


class HuggingFaceEncoder:
    """Wrapper for a ``tokenizers`` model whose pre-tokenizer splits words on spaces."""

    def __init__(self, model: bytes):
        import tokenizers

        self.model = tokenizers.Tokenizer.from_buffer(model)
        self.model.no_truncation()
        self.model.no_padding()
        added_tokens = [
            token["content"] for token in json.loads(model).get("added_tokens", [])
        ]
        pre_tokenizer = self.model.pre_tokenizer
        splits_words = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("one two")) == 2
        )
        if not splits_words or any(" " in token.lstrip() for token in added_tokens):
            raise ValueError("No cut is provably stable if tokens may span words.")

    def count(self, text: str) -> int:
        return len(self.model.encode(text, add_special_tokens=False))

    def token_ends(self, text: str) -> list[int]:
        return [
            end for _, end in self.model.encode(text, add_special_tokens=False).offsets
        ]

    def is_stable(self, text: str, boundary: int) -> bool:
        """Check that ``boundary`` is at a single space between words, which merges never cross."""
        return (
            text[boundary] == " "
            and text[boundary - 1].isalnum()
            and text[boundary + 1 : boundary + 2].isalnum()
        )


Encoder = SentencePieceEncoder | HuggingFaceEncoder


class TokenCount(NamedTuple):
    tokens: int
    splices: int
    widenings: int


def count_text_tokens(
    encoder: Encoder, text: str, chunk: int, overlap: int
) -> TokenCount:
    """Count tokens chunk by chunk, giving the same result as encoding the whole text."""
    if len(text) <= chunk + overlap:
        return TokenCount(encoder.count(text), 0, 0)

    def get_token_ends(start: int, stop: int) -> list[int]:
        return [start + end for end in encoder.token_ends(text[start:stop])]

    tokens = splices = widenings = left_start = 0
    current_overlap = overlap
    left_ends = get_token_ends(0, chunk + overlap)
    right_start = chunk
    while right_start + current_overlap < len(text):
        next_start = right_start + max(chunk, current_overlap)
        right_ends = get_token_ends(right_start, next_start + overlap)
        overlap_ends = left_ends[
            bisect_right(left_ends, right_start) : bisect_right(
                left_ends, right_start + current_overlap - 2
            )
        ]
        common_ends = sorted(set(overlap_ends).intersection(right_ends))
        boundary = next(
            (offset for offset in common_ends if encoder.is_stable(text, offset)), None
        )
        if boundary is None:
            current_overlap = 2 * current_overlap
            widenings = widenings + 1
            left_ends = get_token_ends(left_start, right_start + current_overlap)
        else:
            # Up to the boundary, count the left chunk's tokens instead of the right chunk's.
            tokens += bisect_right(left_ends, boundary) - bisect_right(
                right_ends, boundary
            )
            left_start = right_start
            right_start = next_start
            current_overlap = overlap
            left_ends = right_ends
            splices = splices + 1
    return TokenCount(tokens + len(left_ends), splices, widenings)


def _count_batch_tokens(
    kind: type, model: Broadcast, loaded: list, sizes: tuple, texts: pa.Array
):
    if not loaded:
        loaded.append(kind(model.value))
    raw_texts = texts.to_pylist()
    counts = [
        count_text_tokens(loaded[0], text.decode(errors="replace"), *sizes)
        for text in raw_texts
    ]
    return [list(map(len, raw_texts)), *zip(*counts)]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def with_token_counts(
    docs_df: DataFrame,
    tokenizer_path: str,
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and the chunking metrics ``n_splices`` and ``n_widenings``.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file, which is
    read on the driver and broadcast. No special tokens are added and nothing is truncated.
    ``chunk`` and ``overlap`` are in characters and do not affect the token count. Tokenizer input
    is limited to roughly one chunk, or twice the longest span without a stable boundary.

    Each row is counted independently, regardless of its ID. Null text is treated as empty.
    """
    if chunk < 1 or overlap < 2:
        raise ValueError("Chunks need at least one character and overlaps two.")
    if os.path.getsize(tokenizer_path) > MAX_MODEL_BYTES:
        raise ValueError(f"{tokenizer_path} is too large for a tokenizer.")
    encoder_cls = (
        HuggingFaceEncoder if tokenizer_path.endswith(".json") else SentencePieceEncoder
    )
    model = Path(tokenizer_path).read_bytes()
    encoder_cls(model)
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    count_batch = partial(
        _count_batch_tokens, encoder_cls, broadcast_model, [], (chunk, overlap)
    )
    output_schema = "n_bytes long, n_tokens long, n_splices long, n_widenings long"
    return with_arrow_columns(docs_df, count_batch, output_schema, to_utf8_bytes())
