"""Streaming jobs that score records with previously fitted predictors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.errors import error_bucket, error_of
from starcast.functions.time import utc_day
from starcast.jobs.serving import load_predictor
from starcast.operators.hybrid import PREDICTORS
from starcast.operators.item_cf import NeighborModel
from starcast.operators.ratings import PAIR_KEY, deduplicate_valid_reviews
from starcast.sources.scratch import materialize
from starcast.sources.versions import BatchLog
from starcast.streaming.base import RunningTotals, StreamJob


class HybridScoring(StreamJob):
    """Scores a stream of requests and appends the predictions to a table exactly once.

    Each start loads the latest predictor saved in ``predictor_folder``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, predictor_folder: str, **options
    ):
        super().__init__(spark, folder, **options)
        self._predictor_folder = predictor_folder
        self._predictions = BatchLog(spark, f"{folder}/predictions", ["row_id"])

    def start(self, requests: DataFrame) -> list[StreamingQuery]:
        predictor = load_predictor(self.spark, self._predictor_folder)

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._predictions.append(
                predictor.predict(batch_df).select(
                    *batch_df.columns, *PREDICTORS.values()
                ),
                batch_id,
            )

        return [self._for_each_batch(requests.select("row_id", *PAIR_KEY), score_batch)]

    def read(self) -> DataFrame:
        return self._predictions.read()


class ErrorMonitor(StreamJob):
    """Tracks the neighbor model's accuracy on incoming reviews, grouped by the UTC date of ``rated_at``."""

    def __init__(
        self, spark: SparkSession, folder: str, model: NeighborModel, **options
    ):
        super().__init__(spark, folder, **options)
        self._model = model
        self._days = RunningTotals(spark, f"{folder}/days", "rated_on")

    def start(self, feed: DataFrame) -> list[StreamingQuery]:
        reviews = deduplicate_valid_reviews(feed).select(
            *PAIR_KEY, "stars", utc_day("rated_at").alias("rated_on")
        )
        return [self._for_each_batch(reviews, self._measure)]

    def read(self) -> DataFrame:
        metrics = (
            "n_rows",
            "n_cold",
            "sqrt(squared_errors / n_rows) AS rmse",
            "n_within_one",
        )
        return self._days.read().selectExpr("rated_on", *metrics)

    def _measure(self, reviews: DataFrame, batch_id: int) -> None:
        error = error_of("cf_prediction")
        daily_metrics_df = (
            self._model.predict(reviews)
            .groupBy("rated_on")
            .agg(
                count("*").alias("n_rows"),
                expr("count_if(route <> 'warm') AS n_cold"),
                F.sum(error * error).alias("squared_errors"),
                count_if(error_bucket(error) == 0).alias("n_within_one"),
            )
        )
        self._days.add(materialize(daily_metrics_df, "days"), batch_id)
