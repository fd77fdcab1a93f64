"""Tests for data reuse across models fitted on the same training set. All test data is synthetic."""

from scoreloom.operators.models import newton, single_tree
from scoreloom.operators.models.families import MODEL_FAMILIES
from scoreloom.operators.models.training_set import TrainingSet


def test_linear_models_and_decision_trees_reuse_same_row_blocks(spark, monkeypatch):
    columns = (
        "id AS row_id",
        "int(id % 7 + id % 5 > 6) AS target",
        "array(id % 7 / 7, id % 3 / 3) AS features",
    )
    training_set = TrainingSet.of(spark.range(500).selectExpr(*columns), 2)
    scans = []
    original = newton.sum_over_blocks
    for module, family in (
        (newton, "logistic_regression"),
        (single_tree, "decision_tree"),
    ):
        previous_scan_count = len(scans)
        monkeypatch.setattr(
            module,
            "sum_over_blocks",
            lambda blocks, *args: scans.append(blocks) or original(blocks, *args),
        )
        MODEL_FAMILIES[family].fit(training_set)
        assert len(scans) > previous_scan_count
    assert all(blocks is scans[0] for blocks in scans)
