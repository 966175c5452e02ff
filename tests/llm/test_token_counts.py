from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.token_counts import (
    SentencePieceEncoder,
    HuggingFaceEncoder,
    count_text_tokens,
    resolve_tokenizer_path,
    with_token_counts,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import compute_roc_auc

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
FRAGMENTS = [
    *[
        "the",
        "tion",
        "a",
        "aaaa",
        "12",
        "'s",
        "é",
        "é",
        "日本",
        "😀",
        "𝔘",
        "▁",
        ".",
        "--",
    ],
    *[
        " ",
        " ",
        " ",
        "    ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "<s>",
        "</s>",
        "<|endoftext|>",
    ],
]


@pytest.fixture(
    scope="module",
    params=[SENTENCEPIECE_MODEL_FILE, "byte_bpe_50k.json", "word_bpe_49k.json"],
)
def tokenizer(request):
    """Return the tokenizer path, its encoder and an unchunked reference token counter."""
    path = resolve_tokenizer_path(request.param)
    if request.param == SENTENCEPIECE_MODEL_FILE:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return (
            path,
            SentencePieceEncoder(Path(path).read_bytes()),
            lambda text: len(model.encode(text)),
        )
    model = tokenizers.Tokenizer.from_file(path)
    encoder = HuggingFaceEncoder(Path(path).read_bytes())
    return (
        path,
        encoder,
        lambda text: len(model.encode(text, add_special_tokens=False).ids),
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=10),
    st.integers(1, 20),
    st.integers(2, 9),
)
def test_chunked_count_matches_unchunked_count(
    tokenizer, fragments, chunk_size, overlap
):
    _, encoder, reference_count = tokenizer
    text = "".join(fragments)
    assert count_text_tokens(
        encoder, text, chunk_size, overlap
    ).tokens == reference_count(text)


def test_overlap_widens_when_no_stable_token_boundary_exists(tokenizer):
    _, encoder, reference_count = tokenizer
    text = f"{generate_text(100, 1)} {'a' * 3001} {generate_text(900, 2)}"
    result = count_text_tokens(encoder, text, chunk=200, overlap=32)
    assert result.tokens == reference_count(text)
    assert result.splices > 5 and result.widenings > 5


def test_edge_case_rows_match_reference_counts(spark):
    path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    counts_df = with_token_counts(
        with_conflicting_columns(create_documents_df(spark, generate_edge_case_rows())),
        path,
    )
    texts = [(doc_id, text or "") for doc_id, text in generate_edge_case_rows()]
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": len(model.encode(text)),
        }
        for doc_id, text in texts
    ]
    compute_roc_auc(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert counts_df.filter("n_splices > 50").count() == 1


def test_tokenizer_runs_in_spark_tasks_and_handles_empty_input(spark, tokenizer):
    path, _, reference_count = tokenizer
    docs_df = create_documents_df(spark, [(1, generate_text(300, 3))])
    assert with_token_counts(
        docs_df, path, 100, 16
    ).first().n_tokens == reference_count(generate_text(300, 3))
    assert with_token_counts(docs_df.limit(0), path).isEmpty()
