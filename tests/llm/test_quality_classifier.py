"""Test the discriminant classifier against the textbook formula and check its accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playlake.llm import queries
from playlake.llm.quality_classifier import STATISTICS, Discriminant, score_quality
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_scores_match_regularized_discriminant_formula(spark):
    rng = np.random.default_rng(1)
    num_features = len(STATISTICS)
    classes = [
        rng.normal(0, 1.2, (300, num_features)),
        rng.normal(0.3, 1, (500, num_features)),
    ]
    examples = pa.table(
        {"statistics": np.concatenate(classes).tolist(), "label": [0] * 300 + [1] * 500}
    )
    model = Discriminant.fit(
        spark.createDataFrame(examples).repartition(3), pooling=0.3, shrinkage=0.2
    )
    class_covs = [np.cov(points.T, bias=True) for points in classes]
    pooled_cov = (300 * class_covs[0] + 500 * class_covs[1]) / 800
    test_points = rng.normal(0, 1, (20, num_features))
    densities = []
    for points, class_cov in zip(classes, class_covs):
        shrunk_cov = 0.8 * (0.7 * class_cov + 0.3 * pooled_cov) + 0.2 * np.diag(
            pooled_cov.diagonal()
        )
        centered = test_points - points.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
        )
        densities.append(
            (len(points) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert np.allclose(model.probabilities(test_points), densities[1] / sum(densities))


def test_edge_case_rows_and_labels(spark):
    # Odd-numbered IDs get deliberately corrupted text.
    texts = [
        (
            generate_text(n, 40 + n, 9).upper().replace(" ", "!! ")
            if n % 2
            else generate_text(n, 40 + n, 9)
        )
        for n in range(120)
    ]
    labels = [
        *((n, 1 - n % 2) for n in range(100)),
        (0, 1),
        (100, None),
        (101, 7),
        (None, 0),
        (5000, 1),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    scored = score_quality(
        documents(spark, rows), make_labels_df(spark, labels)
    ).collect()
    scores = dict(scored)
    assert (
        len(scored) == len(rows)
        and all(0 <= score <= 1 for _, score in scored)
        and scores[900] == scores[901]
    )
    assert all((scores[n] > 0.5) == (n % 2 == 0) for n in range(100, 120))


@pytest.mark.parametrize("labels, share", [([], 0.5), ([(1, 1)], 2 / 3)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, share):
    scored = score_quality(
        documents(spark, [(1, generate_text(1, 30)), (2, None)]),
        make_labels_df(spark, labels),
    )
    assert [row.score for row in scored.collect()] == pytest.approx([share, share])


def test_empty_input(spark):
    assert score_quality(
        documents(spark, []), make_labels_df(spark, [(1, 1)])
    ).isEmpty()


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, small_dir).collect()
    }
    labels = read_stored_rows(small_dir, "labels", ("doc_id", "quality"))
    flipped_labels = [
        {"doc_id": doc_id, "quality": quality ^ scored[doc_id].held_out}
        for doc_id, quality in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    for row in queries.quality_scores(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(scored[row.doc_id].score, abs=1e-9)


def test_quality_scores_query_is_accurate_on_held_out_labels(spark, large_dir):
    labels = dict(read_stored_rows(large_dir, "labels", ("doc_id", "quality")))
    rows = [
        row
        for row in queries.quality_scores(spark, large_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label, min_recall in ((0, 0.8), (1, 0.95)):
        assert (
            np.mean(
                [row.predicted == label for row in rows if labels[row.doc_id] == label]
            )
            > min_recall
        )
