"""Tests for the string kernel against its definition, and for the classifier on unseen spellings of toxic words."""

from collections import Counter
from itertools import combinations, groupby, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from logloom.llm.spellings import normalize_texts
from logloom.llm.string_kernel import DECAY, ORDER, SPAN_LENGTH, WINDOW, Landmarks
from logloom.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
    sample_training_sentences,
)
from logloom.llm.toxicity_model import SUSPICIOUS_MARGIN, HALF_ALLOWANCE_LENGTH
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_prose,
    collect_dicts,
)

# Insults made up for these tests.
TOXIC_WORDS = ("grumphead", "snotwick", "blockwit")
SENTENCES_SCHEMA = "doc_id BIGINT, toxic INT, sentence STRING"
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def subsequence_weights(span: bytes) -> Counter:
    weights = Counter()
    for indices in combinations(range(len(span)), ORDER):
        if indices[0] < WINDOW and all(
            current - previous <= 2 for previous, current in pairwise(indices)
        ):
            subsequence = bytes(span[i] for i in indices)
            weights[subsequence] += DECAY ** (
                indices[-1] - indices[0] + 1 - ORDER
            ) * all(subsequence)
    return weights


def reference_kernel(left: Counter, right: Counter) -> float:
    return sum(weight * right[subsequence] for subsequence, weight in left.items())


def to_padded_array(*texts: bytes) -> np.ndarray:
    return np.array([list(text.ljust(SPAN_LENGTH, b"\0")) for text in texts], np.uint8)


@pytest.fixture(scope="module")
def model(spark):
    random = Random(0)
    rows = [
        (
            n,
            int(n % 4 == 0),
            f"{generate_prose(random, 5)} {random.choice(TOXIC_WORDS) * (n % 4 == 0)} {generate_prose(random, 5)}",
        )
        for n in range(400)
    ]
    return train_toxicity_model(make_df(spark, SENTENCES_SCHEMA, rows), landmarks=100)


def test_kernel_matches_gap_weighted_subsequence_definition():
    landmarks = [b"a banana band", b"cart", b"\xe9t\xe9 "]
    texts = [b"ban ana", b"bandana", b"c a r t", b"a", b"\xe9t\xe9s "]
    expected = [
        [
            reference_kernel(subsequence_weights(text), subsequence_weights(landmark))
            for landmark in landmarks
        ]
        for text in texts
    ]
    assert Landmarks(to_padded_array(*landmarks)).kernel(
        to_padded_array(*texts)
    ) == pytest.approx(np.array(expected), abs=1e-5)


def test_hard_margin_svm_places_support_vectors_on_margin():
    examples = to_padded_array(b"grump", b"grumble", b"table", b"stable")
    labels = np.array([1, -1, 1, -1])
    scorer = Landmarks(examples).fit(examples, labels, np.full(4, 1e4))
    assert scorer.margins(np.append(examples, to_padded_array(b"")))[
        :-SPAN_LENGTH:SPAN_LENGTH
    ] == pytest.approx(labels, abs=0.01)


def test_scores_match_explicit_landmark_kernel_sum_over_all_spans(model):
    scorer = model.scorer
    texts = ["a snot wick and a blockwit", "the dormil fe", "", "grump"]
    landmark_weights = [
        subsequence_weights(bytes(landmark)) for landmark in scorer.landmarks
    ]
    expected = []
    for text in texts:
        padded_text = bytes(WINDOW) + " ".join(["", *text.split(), ""]).encode()
        span_weights = [
            subsequence_weights(padded_text[pos : pos + SPAN_LENGTH])
            for pos in range(len(padded_text))
        ]
        kernel_matrix = np.array(
            [
                [reference_kernel(span, landmark) for landmark in landmark_weights]
                for span in span_weights
            ]
        )
        excess_margins = (
            kernel_matrix @ scorer.coefficients + scorer.bias - SUSPICIOUS_MARGIN
        )
        peaks = [
            max(run)
            for is_suspicious, run in groupby(excess_margins, lambda value: value > 0)
            if is_suspicious
        ]
        allowance = (
            model.allowance * (len(text) + 2) / (len(text) + 2 + HALF_ALLOWANCE_LENGTH)
        )
        expected.append(
            1
            / (
                1
                + np.exp(
                    -model.steepness
                    * (sum(peaks) - allowance if peaks else max(excess_margins))
                )
            )
        )
    assert model.scores(pa.array(texts)) == pytest.approx(expected, abs=1e-4)


def test_normalizes_case_symbols_repeats_and_spelled_out_words():
    chars, offsets = normalize_texts(
        pa.array(["Sn0t...W!ck!!\0 b-l-o-c-k, a b sooo", None, "\U0001f600"])
    )
    texts = [bytes(segment).strip(b"\0") for segment in np.split(chars, offsets[1:])]
    assert texts == [b" snot wick blockab soo ", b" ", b" "]


def test_detects_toxic_word_inside_token_of_any_length(model):
    tokens = [
        f"snotwick{('zq' * 50)[: length - 8]}" for length in (19, 20, 21, 22, 100)
    ]
    assert (model.scores(pa.array(tokens)) >= 0.5).all()


def test_detects_obfuscated_toxic_words_and_those_ending_long_texts(spark, model):
    random = Random(1)
    obfuscated_words = [
        "Snotwick!",
        "grumpxhead",
        "bloockwit",
        "s n o t w i c k",
        "b.l.o.c.k.w.i.t",
        "sn0tw1ck",
    ]
    obfuscated_words += ["grumphed", "you-blockwit", "grump-head", "blo\u200bckwit"]
    toxic_texts = [
        f"{generate_prose(random, 20)} {word}" for word in obfuscated_words
    ] + [f"{generate_prose(random, 30_000)} snotwick"]
    clean_texts = [generate_prose(random, n_words) for n_words in (1, 20, 300, 30_000)]
    rows = collect_sorted(
        score_toxicity(documents(spark, toxic_texts + clean_texts), model).select(
            "doc_id", "predicted", "score"
        )
    )
    assert [row[1] for row in rows] == [1] * len(toxic_texts) + [0] * len(clean_texts)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for _, predicted, score in rows
    )


def test_learns_toxic_sentences_from_document_level_labels(spark):
    random = Random(2)
    texts = [
        f"{generate_prose(random, 60)} {TOXIC_WORDS[n % 3] * (n % 5 == 0)} {generate_prose(random, 60)}"
        for n in range(150)
    ]
    texts += [texts[0]] * 30
    labels = [(n, int(n % 5 == 0 or n >= 150)) for n in range(180)] + [
        (None, 1),
        (3, None),
        (0, 0),
        (999, 1),
    ]
    model = train_toxicity_model(
        sample_training_sentences(
            documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
        ),
        100,
    )
    scores = model.scores(
        pa.array([*TOXIC_WORDS, texts[0].replace(TOXIC_WORDS[0], "")])
    )
    assert (scores >= 0.5).tolist() == [True, True, True, False]


def test_training_sentences_cover_full_text_and_respect_max_documents(spark):
    texts = ["One. Two!  Three\nfour", "endless " * 500, "x" * 2_000, None]
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, 0) for n in range(4)])
    sentences = collect_dicts(
        sample_training_sentences(documents(spark, texts), labels_df)
    )
    assert [row["sentence"] for row in sentences if row["doc_id"] == 0] == [
        "One.",
        "Two!",
        "Three",
        "four",
    ]
    assert max(len(row["sentence"]) for row in sentences) < 410
    assert (
        sum(len(row["sentence"].replace(" ", "")) for row in sentences)
        == 17 + 3_500 + 2_000
    )
    sample_df = sample_training_sentences(
        documents(spark, ["a"] * 4), labels_df, max_documents=3
    )
    assert sample_df.count() == 3


@pytest.mark.parametrize(
    "rows", [[], [(1, 0, "fine")], [(1, 1, "snotwick"), (2, 0, "..."), (3, 0, None)]]
)
def test_scores_zero_when_training_data_lacks_a_class(spark, rows):
    assert train_toxicity_model(make_df(spark, SENTENCES_SCHEMA, rows)).scores(
        pa.array(["snotwick"])
    ).tolist() == [0]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    non_toxic_rows = collect_dicts(
        drop_toxic(edge_case_documents(spark).selectExpr("*", "'mine' AS score"), model)
    )
    assert [row["score"] for row in non_toxic_rows] == ["mine"] * len(edge_case_rows())
    assert_extra_columns_preserved(non_toxic_rows)
    assert collect_dicts(score_toxicity(documents(spark, []), model)) == []
    null_score, empty_score, text_score = model.scores(pa.array([None, "", "anything"]))
    assert 0 < null_score == empty_score <= text_score
