import math
import random
from collections import Counter

import numpy as np
import pytest

from cardsieve.llm.class_model import (
    ClassModel,
    Contexts,
    fit_class_model,
    score_texts,
    get_word_classes,
)
from tests.llm.corpus import (
    create_documents_df,
    numbered,
    generate_edge_case_rows,
    with_conflicting_columns,
    generate_words,
)
from tests.support import compute_roc_auc, get_column_values, collect_rows

END_TOKEN = b""
PARTS_OF_SPEECH = [
    ["the", "a", "some"],
    generate_words(12, 1),
    generate_words(9, 2),
    ["here", "there", "away"],
]


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def generate_sentences(count: int, seed: int) -> list[str]:
    """Generate texts from a toy grammar that cycles through the parts of speech."""
    rng = random.Random(seed)
    return [" ".join(map(rng.choice, PARTS_OF_SPEECH * 5)) for _ in range(count)]


def test_counts_and_base_scores_match_brute_force_for_head_and_tail_words(spark):
    train_rows = (
        numbered(generate_sentences(50, 1))
        + generate_edge_case_rows()[:4]
        + generate_edge_case_rows()[5:]
    )
    rows = (
        train_rows
        + numbered(["The unseen ÉCOLE", "x" * 5000], 900)
        + generate_edge_case_rows()[4:5]
    )
    model = fit_class_model(
        with_conflicting_columns(create_documents_df(spark, train_rows)),
        4,
        1,
        head_words=10,
    )
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens(text)),
            "n_known": sum(token in counts for token in tokens(text)),
            "base_score": sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in tokens(text)
            ),
        }
        for doc_id, text in rows
    ]
    scored_rows = collect_rows(
        score_texts(with_conflicting_columns(create_documents_df(spark, rows)), model)
    )
    assert all(
        -math.inf < row.pop("score") < 0 < row.pop("perplexity") for row in scored_rows
    )
    compute_roc_auc(scored_rows, expected)


@pytest.fixture(scope="module")
def grammar_model(spark):
    return fit_class_model(
        create_documents_df(spark, numbered(generate_sentences(300, 2))),
        classes=8,
        steps=8,
    )


def test_classes_separate_parts_of_speech_and_outperform_unigrams_on_unseen_text(
    spark, grammar_model
):
    class_by_word = {
        row["word"]: row["word_class"]
        for row in collect_rows(get_word_classes(grammar_model))
    }
    classes_by_pos = [
        {class_by_word[word] for word in pos_words} for pos_words in PARTS_OF_SPEECH
    ]
    assert sum(map(len, classes_by_pos)) == len(set.union(*classes_by_pos))
    test_texts = generate_sentences(20, 3)
    reversed_texts = [" ".join(reversed(text.split())) for text in test_texts]
    scored_rows = collect_rows(
        score_texts(
            create_documents_df(spark, numbered(test_texts + reversed_texts)),
            grammar_model,
        )
    )
    assert all(
        (row["score"] > row["base_score"] + 5) == (row["doc_id"] < 20)
        for row in scored_rows
    )


def test_scores_use_normalized_transition_and_emission_probabilities(
    spark, grammar_model
):
    model = grammar_model
    vocab_rows = collect_rows(get_word_classes(grammar_model))
    vocab = {
        row["word"].encode(): (row["word_class"], row["count"]) for row in vocab_rows
    }
    vocab[END_TOKEN] = (0, model.texts)
    class_sequences = [
        [0, *(vocab[token][0] for token in tokens(text))]
        for text in generate_sentences(300, 2)
    ]
    bigram_counts = Counter(
        bigram for sequence in class_sequences for bigram in zip(sequence, sequence[1:])
    )
    context_counts = Counter(context for context, _ in bigram_counts.elements())
    assert model.transitions.sum(axis=1) == pytest.approx(1)
    for bigram, count in bigram_counts.items():
        assert model.transitions[bigram] == pytest.approx(
            count / context_counts[bigram[0]], abs=0.03
        )
    for word_class in context_counts:
        emission_mass = sum(
            count + 0.1 for class_id, count in vocab.values() if class_id == word_class
        )
        assert round(model.class_mass[word_class] - emission_mass, 6) in (0, 0.1)

    text = generate_sentences(1, 4)[0]
    prev_class_id = 0
    expected = 0.0
    for class_id, count in map(vocab.get, tokens(text)):
        emission = (count + 0.1) / model.class_mass[class_id]
        expected = expected + math.log10(
            model.transitions[prev_class_id, class_id] * emission
        )
        prev_class_id = class_id
    (scored_row,) = score_texts(
        create_documents_df(spark, [(1, text)]), model
    ).collect()
    assert scored_row.score == pytest.approx(expected)


def test_all_frequent_words_are_clustered_by_context(spark, tmp_path, either_plan):
    # All these words share a prefix and suffix, so only context distinguishes the two groups.
    word_groups = [[f"aa{n}zz" for n in range(parity, 18_000, 2)] for parity in (0, 1)]
    word_groups[1].append("aa" + "long" * 20 + "zz")
    phrases = [f"the {word} runs" for word in word_groups[0]] + [
        f"we {word} it" for word in word_groups[1]
    ]
    texts = [" ".join(phrases[start::100]) for start in range(100)] * 20 + [
        "aa8zz aa8zz once"
    ]
    fitted_model = fit_class_model(
        create_documents_df(spark, numbered(texts)), 16, 8, head_words=10_000
    )
    fitted_model.save(spark, f"{tmp_path}/model")
    model = ClassModel.load(spark, f"{tmp_path}/model")
    vocab_rows = collect_rows(get_word_classes(model))
    vocab = {
        row["word"].encode(): (row["word_class"], row["count"]) for row in vocab_rows
    }
    noun_classes, verb_classes = (
        {vocab[word.encode()][0] for word in group} for group in word_groups
    )
    assert not noun_classes & verb_classes

    vocab[END_TOKEN], bigram_counts = (0, len(texts)), np.zeros((16, 16))
    class_sequence = [0, *(vocab[token][0] for text in texts for token in tokens(text))]
    np.add.at(bigram_counts, (class_sequence[:-1], class_sequence[1:]), 1)
    smoothed_counts = bigram_counts + 16 * model.class_mass / model.class_mass.sum()
    assert model.transitions == pytest.approx(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )

    test_texts = [
        texts[0],
        None,
        f"aa998zz aa999zz once aa999zz aa999zz {word_groups[1][-1]}",
        texts[99],
    ]
    for row in score_texts(
        create_documents_df(spark, numbered(test_texts)), model
    ).collect():
        class_ids, counts = np.array(
            [vocab[token] for token in tokens(test_texts[row.doc_id])]
        ).T
        probabilities = (
            model.transitions[np.roll(class_ids, 1), class_ids]
            * (counts + 0.1)
            / model.class_mass[class_ids]
        )
        assert row.score == pytest.approx(np.log10(probabilities).sum())


def test_exchange_gain_equals_log_likelihood_change():
    rng = np.random.default_rng(5)
    units = rng.integers(0, 9, 400)
    class_by_unit = rng.integers(0, 4, 9)
    bigrams = list(zip(units, np.roll(units, -1)))

    def compute_log_likelihood(assignments) -> float:
        bigram_counts = Counter(
            (assignments[a], assignments[b]) for a, b in bigrams
        ).values()
        unigram_counts = Counter(assignments[units]).values()
        return sum(n * math.log(n) for n in bigram_counts) - 2 * sum(
            n * math.log(n) for n in unigram_counts
        )

    contexts = Contexts(np.zeros((9, 4)), np.zeros((9, 4)), np.zeros(9))
    for a, b in bigrams:
        contexts.repeats[a] += a == b
        contexts.after[a, class_by_unit[b]] += a != b
        contexts.before[b, class_by_unit[a]] += a != b
    gains = contexts.gains(
        class_by_unit, contexts.class_pairs(class_by_unit), np.arange(9)
    )
    for unit, target_class in np.ndindex(9, 4):
        new_assignments = np.where(np.arange(9) == unit, target_class, class_by_unit)
        gain = gains[unit, target_class] - gains[unit, class_by_unit[unit]]
        assert gain == pytest.approx(
            compute_log_likelihood(new_assignments)
            - compute_log_likelihood(class_by_unit),
            abs=1e-6,
        )


def test_model_fit_on_empty_input_treats_all_words_as_unknown(spark):
    model = fit_class_model(create_documents_df(spark, []))
    scored_rows = collect_rows(
        score_texts(create_documents_df(spark, [(1, "two words"), (2, None)]), model)
    )
    assert get_column_values(scored_rows, "n_known") == [0, 0]
    assert all(
        row["base_score"] == pytest.approx(0) and -9 < row["score"] < 0
        for row in scored_rows
    )
    assert score_texts(create_documents_df(spark, []), model).isEmpty()
