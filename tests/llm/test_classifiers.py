"""Tests for the quality and toxicity classifiers. The low-quality text and insults are synthetic."""

import random
import zlib

import numpy as np
import pytest

from offerloom.llm import jobs, quality, recurrent, toxicity
from offerloom.llm.examples import collect_labelled_sample
from offerloom.llm.inputs import read_training_labels
from tests.helpers import create_df, collect_rows
from tests.llm.helpers import assert_extra_columns_preserved, generate_text, words

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
INSULTS = ["grumbix", "grumbixen", "grumbixy", "snarlop", "snarlops"]


def generate_toxic_text(rng: random.Random, num_clean_words: int) -> str:
    tokens = words(rng, num_clean_words) + rng.choices(INSULTS, k=2)
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.mark.parametrize(
    "job, label, threshold",
    [(jobs.quality_scores, "quality", 0.3), (jobs.toxicity_scores, "toxic", 0.5)],
)
def test_held_out_recall_is_high_for_both_classes(
    spark, large_sample, job, label, threshold
):
    rows = collect_rows(job(spark, large_sample.folder))
    assert sorted(row["doc_id"] for row in rows) == sorted(
        row["doc_id"] for row in large_sample.rows("documents")
    )
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    # Exclude noisy labels: low-quality documents in the sample often inherit the toxic label of the
    # text they replaced, but contain no detectable insult.
    reliable_labels = [
        row for row in large_sample.rows("labels") if row["quality"] or not row[label]
    ]
    ground_truth = {row["doc_id"]: row[label] for row in reliable_labels}
    for value in (0, 1):
        class_rows = [
            row
            for row in rows
            if row["held_out"] and ground_truth.get(row["doc_id"]) == value
        ]
        assert np.mean([row["predicted"] == value for row in class_rows]) >= 0.95
    positive_ids = {row["doc_id"] for row in large_sample.rows("labels") if row[label]}
    assert (
        np.mean(
            [
                row["predicted"]
                for row in rows
                if row["held_out"] and row["doc_id"] in positive_ids
            ]
        )
        >= 0.9
    )


def test_training_labels_exclude_held_out_documents(spark, sample):
    train_ids = {
        row.doc_id for row in read_training_labels(spark, sample.folder).collect()
    }
    assert train_ids == {
        row["doc_id"]
        for row in sample.rows("labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 5
    }


def test_labelled_sample_respects_limits_and_is_deterministic(spark, table):
    docs = table(
        [
            (doc_id, f"{doc_id:03d}" + "x" * (97 if doc_id % 2 else 7))
            for doc_id in range(400)
        ]
    )
    labels = create_df(
        spark,
        [(doc_id, doc_id % 2, None) for doc_id in range(400)] * 2 + [(None, 1, 1)],
        LABELS_SCHEMA,
    )
    texts, sampled_labels = collect_labelled_sample(
        docs, labels, "quality", rows_per_class=30, bytes_per_class=1_000
    )
    assert np.bincount(sampled_labels).tolist() == [30, 10]
    assert (
        texts
        == collect_labelled_sample(docs.repartition(5), labels, "quality", 30, 1_000)[0]
    )


@pytest.mark.parametrize(
    "train, score, unlabelled",
    [
        (quality.train_quality_model, quality.score_quality, 1.0),
        (toxicity.train_toxicity_model, toxicity.score_toxicity, 0.0),
    ],
)
def test_handles_edge_case_rows(spark, table, train, score, unlabelled):
    long_text = generate_text(random.Random(0), 200_000)
    docs = table(
        [
            (1, None),
            (2, ""),
            (3, "?!"),
            (None, "no id"),
            (5, "twice"),
            (5, "twice"),
            (6, "x" * 5_000),
            (7, long_text),
        ]
    )
    labels = create_df(
        spark,
        [
            (1, 0, 0),
            (3, 1, 1),
            (5, 1, 1),
            (5, 0, 0),
            (6, 0, 0),
            (7, None, None),
            (None, 1, 1),
            (99, 0, 1),
        ],
        LABELS_SCHEMA,
    )
    model = train(docs, labels)
    rows = collect_rows(score(docs, model))
    assert len(rows) == 8 and all(0 <= row["score"] <= 1 for row in rows)
    assert len({round(row["score"], 5) for row in rows if not row["text"]}) == 1
    assert_extra_columns_preserved(rows, but=("score",))
    assert score(table([]), model).isEmpty()
    assert {
        row.score for row in score(docs, train(table([]), labels.limit(0))).collect()
    } == {unlabelled}


def test_quality_model_generalizes_to_unseen_vocabulary(spark, table):
    rng = random.Random(0)
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: " ".join(f"{word} " * 9 for word in text.split()[:8]),
    ]
    texts = [generate_text(rng, rng.randrange(20, 200)) for _ in range(300)]
    docs = table(
        [
            (i, corruptions[i % 2](text) if i < 60 else text)
            for i, text in enumerate(texts)
        ]
    )
    model = quality.train_quality_model(
        docs,
        create_df(spark, [(i, int(i >= 60), 0) for i in range(300)], LABELS_SCHEMA),
    )
    oov_text = "every word of this plain sentence is one that our model has never met before in any text"
    unseen_docs = table(
        [
            (1, oov_text),
            (2, corruptions[0](oov_text)),
            (3, corruptions[1](oov_text)),
            (4, generate_text(rng, 30_000)),
        ]
    )
    filtered_rows = collect_rows(quality.filter_quality_documents(unseen_docs, model))
    assert sorted(row["doc_id"] for row in filtered_rows) == [1, 4]
    assert_extra_columns_preserved(filtered_rows)
    assert (
        model.score([generate_text(rng, 3).encode() for _ in range(2_000)]).min()
        >= quality.DEFAULT_THRESHOLD
    )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 4)).astype(np.float32)
    labels = np.where(features @ [1, -2, 0, 1] + rng.normal(size=60) > 0.5, 1, -1)

    def objective(params):
        return (
            params @ params / 2
            + 0.5 * (1 - labels * (features @ params[:4] + params[4])).clip(0).sum()
        )

    weights, bias = quality.fit_hinge(
        [np.arange(4)] * 60, list(features), labels, cost=0.5, tolerance=1e-5
    )
    solution = np.append(weights[:4], bias)
    assert all(
        objective(solution) <= objective(solution + delta) + 1e-3
        for delta in rng.normal(0, 0.02, (500, 5))
    )


def test_detects_insults_at_any_position_and_in_unseen_inflections():
    rng = random.Random(0)
    texts = [
        generate_toxic_text(rng, 60) if i % 4 == 0 else generate_text(rng, 60)
        for i in range(400)
    ]
    model = toxicity.fit_network(
        [text.encode() for text in texts],
        (np.arange(400) % 4 == 0).astype(int),
        steps=120,
    )
    clean = words(rng, 20_000)
    toxic_texts = [
        " ".join([*clean[:pos], "grumbix", *clean[pos:]])
        for pos in (0, 23, 24, 31, 32, 9_999, 20_000)
    ]
    scores = model.score(
        [
            text.encode()
            for text in (
                " ".join(clean),
                *toxic_texts,
                "ba grumbixes de",
                "ba harmless de",
            )
        ]
    )
    assert (
        scores[0] < 0.5 and (scores[1:-2] > 0.5).all() and scores[-2] > 10 * scores[-1]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(3, 2, rng, telling=[0])
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(6, 3))
    labels = np.array([0, 1, 1])
    windows = np.array([[0, 1, 2], [3, 4, 2], [1, 5, 0], [2, 5, 4]])

    def compute_loss():
        return np.logaddexp(
            0, (1 - 2 * labels) * recurrent.window_logits(weights, inputs, windows)
        ).mean()

    weight_grads, input_grads = recurrent.compute_gradients(
        weights, inputs, windows, labels
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-6
