"""Model serving: predictor persistence, batch scoring and champion/challenger promotion."""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from starcast.boosting import BoostedModel
from starcast.functions.errors import error_of, rmse
from starcast.operators.evaluation import filter_labelled, aggregate_to_rows
from starcast.operators.features import FeatureTables
from starcast.operators.hybrid import (
    PREDICTORS,
    HybridPredictor,
    HybridSettings,
    TreePredictor,
)
from starcast.operators.index import RatingIndex
from starcast.operators.item_cf import NeighborModel
from starcast.operators.ratings import (
    PAIR_KEY,
    filter_valid_ratings,
    deduplicate_valid_reviews,
)
from starcast.session import run_concurrently
from starcast.sources.predictions import write_predictions_per_file
from starcast.sources.scratch import materialize
from starcast.sources.versions import SnapshotTable, VersionStore


def save_predictor(spark: SparkSession, predictor: HybridPredictor, path: str) -> None:
    """Save all scoring artifacts as a single version so that they stay consistent with each other."""
    tables = {
        "nodes": predictor.neighbors.index.nodes,
        "cells": predictor.neighbors.index.cells,
        "corated": predictor.neighbors.corated,
        "users": predictor.trees.features.users,
        "businesses": predictor.trees.features.businesses,
        "tips": predictor.trees.features.tips,
    }
    metadata = json.dumps(
        {
            "n_neighbors": predictor.settings.n_neighbors,
            "cf_weight": predictor.settings.cf_weight,
        }
    )
    with VersionStore(spark, path).writing("predictor", metadata) as version_path:
        run_concurrently(
            spark,
            partial(predictor.trees.model.save, spark, f"{version_path}/model"),
            *(
                partial(SnapshotTable(spark, f"{version_path}/{name}").replace, df)
                for name, df in tables.items()
            ),
        )


def load_predictor(spark: SparkSession, path: str) -> HybridPredictor:
    """Load the latest predictor saved under ``path`` without refitting or reading training data."""
    versions = VersionStore(spark, path)
    latest_version = versions.newest()

    def read_table(name: str) -> DataFrame:
        return SnapshotTable(spark, f"{latest_version.path}/{name}").read()

    model = BoostedModel.load(spark, f"{latest_version.path}/model")
    return HybridPredictor(
        NeighborModel(
            RatingIndex(read_table("nodes"), read_table("cells")), read_table("corated")
        ),
        TreePredictor(
            FeatureTables(
                read_table("users"), read_table("businesses"), read_table("tips")
            ),
            model,
        ),
        HybridSettings(model.settings, **json.loads(versions.note(latest_version))),
    )


def score_delivered_files(
    predictor_path: str, files: DataFrame, pairs: DataFrame, output_path: str
) -> DataFrame:
    """Score the accepted ``pairs`` with a saved predictor and write one CSV per ``file_name`` in ``files``."""
    predictor = load_predictor(pairs.sparkSession, predictor_path)
    columns = ["file_name", "pair_no", *PAIR_KEY]
    scored = materialize(
        predictor.predict(pairs.select(*columns)).select(
            *columns, *PREDICTORS.values()
        ),
        "scored",
    )
    write_predictions_per_file(scored, output_path, files)
    return scored


class ModelRegistry:
    """Stores named tree models and a scoreboard table that records their accuracy and flags the active model."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path
        self._scoreboard = SnapshotTable(spark, f"{path}/scoreboard")

    def scoreboard(self) -> DataFrame:
        return self._scoreboard.read()

    def in_service(self) -> BoostedModel:
        return self.load(self.scoreboard().filter("in_service").first().model_name)

    def load(self, model_name: str) -> BoostedModel:
        """Load a model listed in the current scoreboard."""
        entry = self.scoreboard().filter(col("model_name") == model_name).first()
        return BoostedModel.load(self._spark, f"{self._folder}/{entry.saved_as}")

    def retrain(
        self,
        champion: TreePredictor,
        ratings: DataFrame,
        feed: DataFrame,
        pairs: DataFrame,
    ) -> None:
        """Train a challenger on ``ratings`` plus ``feed`` and promote it only if its RMSE on ``pairs`` is lower."""
        all_ratings = filter_valid_ratings(ratings).union(
            deduplicate_valid_reviews(feed).select(*PAIR_KEY, "stars")
        )
        challenger = TreePredictor.fit(
            materialize(all_ratings, "ratings"),
            champion.features,
            champion.model.settings,
        )
        models = {"current": champion.model, "retrained": challenger.model}

        with VersionStore(self._spark, f"{self._folder}/models").writing(
            "contest"
        ) as version_path:
            for name, model in models.items():
                model.save(self._spark, f"{version_path}/{name}")

        predictions = (model.prediction().alias(name) for name, model in models.items())
        scored = champion.features.attach(filter_labelled(pairs)).select(
            "stars", *predictions
        )
        rmse_by_model = {name: rmse(error_of(name)) for name in models}
        should_promote = coalesce(
            rmse_by_model["retrained"] < rmse_by_model["current"], lit(False)
        )
        metrics = {
            name: [
                lit(model.n_rows).cast("long").alias("n_train"),
                count("*").alias("n_rows"),
                rmse_by_model[name].alias("rmse"),
                (should_promote == (name == "retrained")).alias("in_service"),
                lit(f"{version_path}/{name}".removeprefix(f"{self._folder}/")).alias(
                    "saved_as"
                ),
            ]
            for name, model in models.items()
        }
        self._scoreboard.replace(aggregate_to_rows(scored, "model_name", metrics))
