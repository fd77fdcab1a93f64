"""Preprocessing for ``model_train`` and ``model_test``: splitting, quality checks, imputation, scaling, resampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.sql import aliased_columns, text
from scoreloom.operators.core.frames import (
    materialize_summary,
    run_concurrently,
    union_all,
)
from scoreloom.operators.neighbours.search import nearest_neighbours
from scoreloom.operators.preparation import splits
from scoreloom.operators.preparation.resampling import Resampler
from scoreloom.operators.preparation.transforms import (
    Preparation,
    get_available_features,
    unpack_feature_array,
)
from scoreloom.operators.profiling.cleaning import nullify_non_finite, quality_report
from scoreloom.operators.profiling.correlation import compute_vif
from scoreloom.sources.store import Store
from scoreloom.sources.tables import MODEL_FEATURES, read_table
from scoreloom.sources.workspace import checkpoint

NEIGHBOUR_SLACK = 1.0

_LINEAGE_COLUMNS = ("row_id", "seed_row_id", "partner_row_id", "gap")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ``borrower_features`` rows to a stratified 80/20 train/test split, with five training folds."""
    return splits.with_split(
        read_table(spark, data_dir, "borrower_features").select("row_id", "target")
    )


def train_test_quality_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report missing values and constant or quasi-constant columns for the training and test sets.

    Writes ``checked_train`` and ``checked_test``, dropping columns that are constant in the training set
    and replacing NaN and infinite values with null.
    """
    store = Store.for_job(spark, output_dir, "quality-check")
    train = read_table(spark, data_dir, "model_train")
    test = read_table(spark, data_dir, "model_test")
    report = materialize_summary(quality_report(train, test))
    constant_columns = [row.column_name for row in report.collect() if row.dropped]
    run_concurrently(
        spark,
        lambda: store.write(
            "checked_train", nullify_non_finite(train.drop(*constant_columns))
        ),
        lambda: store.write(
            "checked_test", nullify_non_finite(test.drop(*constant_columns))
        ),
    )
    return report


def _load_training_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Preparation]:
    train = read_table(spark, data_dir, "model_train")
    return train, Preparation(get_available_features(train, MODEL_FEATURES))


def _transform_train_and_test(
    train: DataFrame, data_dir: str, preprocessor: Preparation, output_dir: str | None
) -> DataFrame:
    spark = train.sparkSession
    preprocessor.save(Store.for_job(spark, output_dir, "preparation"))
    datasets = {"train": train, "test": read_table(spark, data_dir, "model_test")}
    return union_all(
        [
            df.select(
                *aliased_columns(data_split=text(split)),
                "row_id",
                *aliased_columns(preprocessor.columns(df)),
                "target"
            )
            for split, df in datasets.items()
        ]
    )


def median_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values in train and test with the training medians, saved as ``preparation``."""
    train, preprocessor = _load_training_features(spark, data_dir)
    return _transform_train_and_test(
        train, data_dir, preprocessor.with_medians(train), output_dir
    )


def variance_inflation_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each imputed training feature's VIF to detect multicollinearity, which makes coefficients unreliable."""
    train, preprocessor = _load_training_features(spark, data_dir)
    return compute_vif(
        train.select(*aliased_columns(preprocessor.with_medians(train).columns(train))),
        preprocessor.features,
    )


def _scaled(
    spark: SparkSession, data_dir: str, output_dir: str | None, method: str
) -> DataFrame:
    train, preprocessor = _load_training_features(spark, data_dir)
    return _transform_train_and_test(
        train,
        data_dir,
        preprocessor.with_scaling(preprocessor.points(train), method),
        output_dir,
    )


def standard_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale train and test using the training mean and population standard deviation, saved as ``preparation``."""
    return _scaled(spark, data_dir, output_dir, "standard")


def minmax_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale train and test so the training range maps to [0, 1]; test values may fall outside it."""
    return _scaled(spark, data_dir, output_dir, "minmax")


def robust_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale train and test using the training median and interquartile range, which are robust to outliers."""
    return _scaled(spark, data_dir, output_dir, "robust")


def _build_resampler(spark: SparkSession, data_dir: str) -> tuple[Resampler, list[str]]:
    train, preprocessor = _load_training_features(spark, data_dir)
    return (
        Resampler(checkpoint(preprocessor.with_medians(train).points(train))),
        preprocessor.features,
    )


def _expand_features(
    points: DataFrame, features: Sequence[str], before: Sequence[str], *after: str
) -> DataFrame:
    return points.select(*before, *unpack_feature_array(features), "target", *after)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the imputed training set with SMOTE, interpolating synthetic minority rows between nearest neighbours."""
    resampler, features = _build_resampler(spark, data_dir)
    return _expand_features(resampler.smote(), features, _LINEAGE_COLUMNS)


def adasyn_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the imputed training set with ADASYN, favouring minority rows with more majority-class neighbours."""
    resampler, features = _build_resampler(spark, data_dir)
    return _expand_features(resampler.adasyn(), features, _LINEAGE_COLUMNS, "hardness")


def borderline_smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the imputed training set with Borderline-SMOTE, using only seed rows near the class boundary."""
    resampler, features = _build_resampler(spark, data_dir)
    return _expand_features(
        resampler.borderline(), features, _LINEAGE_COLUMNS, "in_danger"
    )


def _store_resampled_train(
    flagged_samples: DataFrame,
    features: Sequence[str],
    ids: Sequence[str],
    output_dir: str | None,
) -> DataFrame:
    flagged_samples = checkpoint(flagged_samples)
    store = Store.for_job(flagged_samples.sparkSession, output_dir, "resampling")
    store.write(
        "resampled_train",
        _expand_features(flagged_samples.filter("kept"), features, ids),
    )
    return flagged_samples


def tomek_link_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each training row's nearest neighbour and whether the row is retained in ``resampled_train``.

    A majority row is dropped if it forms a Tomek link, i.e. it and a minority row are mutual nearest neighbours.
    """
    resampler, features = _build_resampler(spark, data_dir)
    flagged_samples = _store_resampled_train(
        resampler.tomek(), features, ["row_id"], output_dir
    )
    return flagged_samples.select(
        "row_id", "target", "nearest_row_id", "distance", "in_link", "kept"
    )


def smote_enn_resample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all rows after SMOTE; write those whose three nearest neighbours share their class to ``resampled_train``."""
    resampler, features = _build_resampler(spark, data_dir)
    ids = ["sample_id", *_LINEAGE_COLUMNS]
    return _expand_features(
        _store_resampled_train(resampler.smote_enn(), features, ids, output_dir),
        features,
        ids,
        "kept",
    )


def smote_tomek_resample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all rows after SMOTE; write those that are not part of a Tomek link to ``resampled_train``."""
    resampler, features = _build_resampler(spark, data_dir)
    ids = ["sample_id", *_LINEAGE_COLUMNS]
    return _expand_features(
        _store_resampled_train(resampler.smote_tomek(), features, ids, output_dir),
        features,
        ids,
        "kept",
    )


def random_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly undersample the training set's majority class to the minority class size, leaving values unchanged."""
    train, preprocessor = _load_training_features(spark, data_dir)
    return splits.undersample(train.select("row_id", *preprocessor.features, "target"))


def approx_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each training borrower, using standardised features.

    All cells within the search radius are scanned, so regardless of dataset size each neighbour's distance is
    at most ``1 + NEIGHBOUR_SLACK`` times that of the exact neighbour of the same rank.
    """
    train, preprocessor = _load_training_features(spark, data_dir)
    imputer = preprocessor.with_medians(train)
    points = imputer.with_scaling(imputer.points(train)).points(train)
    neighbours = nearest_neighbours(points, 5, slack=NEIGHBOUR_SLACK)
    return neighbours.selectExpr(
        "row_id", "neighbour_rank", "neighbour_id AS neighbour_row_id", "distance"
    )
