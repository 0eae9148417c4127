"""Scoring, serving and tuning queries for the tree model and the hybrid predictor.

Queries that represent the production job, or evaluate or explain its predictions, use
``FULL_MODEL_SETTINGS``. Training of its 700 trees is pipelined, which takes 706 passes over the data
instead of 4,900. Queries that fit models only as an intermediate step use ``SMALL_MODEL_SETTINGS``:
40 sequentially trained trees, which achieve nearly all of the held-out improvement
(see :func:`model_learning_curve`).
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.boosting import BoostingSettings
from starcast.jobs.predict import run_prediction_job
from starcast.jobs.resumable import ScoringRun
from starcast.jobs.serving import ModelRegistry, save_predictor, score_delivered_files
from starcast.operators import tuning
from starcast.operators.evaluation import accuracy_report, calibration, filter_labelled
from starcast.operators.hybrid import (
    PREDICTORS,
    HybridPredictor,
    HybridSettings,
    TreePredictor,
    hybrid_predict,
)
from starcast.operators.ordering import add_row_number
from starcast.plans.features import build_feature_tables, training_features
from starcast.plans.ingest import ingest_pair_csv
from starcast.session import run_concurrently
from starcast.sources.data_folder import write_data_folder, write_rating_csv
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import (
    read_requests,
    read_side_inputs,
    read_table,
    read_tables,
)

FULL_MODEL_SETTINGS = BoostingSettings(overlap=7)
SMALL_MODEL_SETTINGS = BoostingSettings(n_trees=40)

_SCORED_COLUMNS = ("row_id", "user_id", "business_id", *PREDICTORS.values())


def _fit_tree_predictor(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> TreePredictor:
    return TreePredictor.fit(
        read_table(spark, data_dir, "ratings"),
        build_feature_tables(spark, data_dir),
        settings,
    )


def _fit_hybrid_predictor(spark: SparkSession, data_dir: str) -> HybridPredictor:
    ratings = read_table(spark, data_dir, "ratings")
    return HybridPredictor.fit(
        ratings, read_side_inputs(spark, data_dir), HybridSettings(SMALL_MODEL_SETTINGS)
    )


def _score_labelled_pairs(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> DataFrame:
    ratings, pairs = read_tables(spark, data_dir, "ratings", "score_pairs")
    return hybrid_predict(
        ratings,
        filter_labelled(pairs),
        read_side_inputs(spark, data_dir),
        HybridSettings(settings),
    )


def fit_and_save_predictor(spark: SparkSession, data_dir: str) -> str:
    """Fit a hybrid predictor, save it, and return its directory."""
    model_dir = new_scratch_path(spark, "predictor")
    save_predictor(spark, _fit_hybrid_predictor(spark, data_dir), model_dir)
    return model_dir


def hybrid_predict_job(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_MODEL_SETTINGS
) -> DataFrame:
    """Export the tables to files, run the batch prediction job on them, and return its predictions."""
    job_dir = new_scratch_path(spark, "prediction-job")
    ratings, pairs = read_tables(spark, data_dir, "ratings", "score_pairs")
    row_positions, *_ = run_concurrently(
        spark,
        lambda: add_row_number(pairs.select("row_id"), [], ["row_id"], "place"),
        lambda: write_rating_csv(pairs.orderBy("row_id"), f"{job_dir}/pairs.csv"),
        lambda: write_data_folder(
            ratings, read_side_inputs(spark, data_dir), f"{job_dir}/data"
        ),
    )
    paths = (f"{job_dir}/data", f"{job_dir}/pairs.csv", f"{job_dir}/predictions.csv")
    result = run_prediction_job(spark, *paths, HybridSettings(settings))
    # The CSV has no row IDs, so the job identifies pairs by position. Join on it to restore the original IDs.
    return (
        result.predictions.withColumnRenamed("row_id", "place")
        .join(row_positions, "place")
        .select(*_SCORED_COLUMNS)
    )


def boosted_model_predict(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_MODEL_SETTINGS
) -> DataFrame:
    """Fit boosted trees on the 20 features of all valid ratings and score each request."""
    return _fit_tree_predictor(spark, data_dir, settings).predict(
        read_requests(spark, data_dir)
    )


def hybrid_accuracy_report(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_MODEL_SETTINGS
) -> DataFrame:
    """Return the RMSE and error histogram for the blend and each of its two component predictors."""
    return accuracy_report(_score_labelled_pairs(spark, data_dir, settings), PREDICTORS)


def hybrid_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a scoring run after both predictors are persisted, resume it, and return its predictions."""
    run_dir = new_scratch_path(spark, "scoring-run")
    settings = HybridSettings(SMALL_MODEL_SETTINGS)
    inputs = (
        read_table(spark, data_dir, "ratings"),
        read_requests(spark, data_dir),
        read_side_inputs(spark, data_dir),
    )
    ScoringRun(spark, run_dir, settings).start(*inputs, should_stop=lambda: True)
    resumed_run = ScoringRun(spark, run_dir, settings)
    resumed_run.start(*inputs)
    return resumed_run.predictions().select(*_SCORED_COLUMNS)


def score_files_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a predictor, then score the pair files, writing one CSV per input file."""
    model_dir, pairs = run_concurrently(
        spark,
        lambda: fit_and_save_predictor(spark, data_dir),
        lambda: ingest_pair_csv(spark, data_dir),
    )
    pair_lines = read_table(spark, data_dir, "csv_lines").filter("file_kind = 'pairs'")
    return score_delivered_files(
        model_dir, pair_lines, pairs, new_scratch_path(spark, "scored-files")
    )


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the review feed and promote the new model only if it outperforms the current one."""
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    current_predictor = _fit_tree_predictor(spark, data_dir, SMALL_MODEL_SETTINGS)
    registry.retrain(
        current_predictor,
        *read_tables(spark, data_dir, "ratings", "rating_feed", "score_pairs"),
    )
    return registry.scoreboard().drop("saved_as")


def hybrid_rerank_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each user's recommendations by the hybrid model's predicted rating."""
    return _fit_hybrid_predictor(spark, data_dir).recommend(
        read_table(spark, data_dir, "business_profiles")
    )


def explain_model_predictions(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_MODEL_SETTINGS
) -> DataFrame:
    """Decompose each tree model prediction into the contributions of its 20 features."""
    return _fit_tree_predictor(spark, data_dir, settings).explain(
        read_requests(spark, data_dir)
    )


def hybrid_calibration(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_MODEL_SETTINGS
) -> DataFrame:
    """Report calibration (predicted versus actual stars) for the blend and its two component predictors."""
    return calibration(_score_labelled_pairs(spark, data_dir, settings), PREDICTORS)


def blend_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the weight of the neighbour predictor in the blend by held-out RMSE."""
    return tuning.blend_weight_sweep(
        _score_labelled_pairs(spark, data_dir, SMALL_MODEL_SETTINGS)
    )


def model_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and learning rate with three-fold cross-validation."""
    return tuning.parameter_search(
        training_features(spark, data_dir), SMALL_MODEL_SETTINGS
    )


def model_learning_curve(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_MODEL_SETTINGS
) -> DataFrame:
    """Return the training and held-out error after each tree, to help choose the number of trees."""
    predictor = _fit_tree_predictor(spark, data_dir, settings)
    return tuning.learning_curve(
        predictor, *read_tables(spark, data_dir, "ratings", "score_pairs")
    )


def feature_group_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy gain from each of the five side inputs by refitting without it (ablation)."""
    ratings, pairs = read_tables(spark, data_dir, "ratings", "score_pairs")
    return tuning.group_importance(
        build_feature_tables(spark, data_dir), ratings, pairs, SMALL_MODEL_SETTINGS
    )
