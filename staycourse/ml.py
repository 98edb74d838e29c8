"""Feature engineering and boosted trees as MLlib stages, for use in a ``Pipeline`` or a tuner."""

from dataclasses import asdict

from pyspark import ml
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from staycourse.functions.classes import class_code
from staycourse.model import Model
from staycourse.operators.boosting import fit_boosted
from staycourse.operators.features import strict_feature_vectors
from staycourse.operators.growing import BoostingParams
from staycourse.operators.scoring import with_predictions
from staycourse.sources.bundle import load_model, save_bundle, to_bundle


class FeatureBuilder(ml.Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Add ``features`` to raw records, and ``target_code`` if they have a ``target``.

    Invalid rows are not dropped: a missing flag or unknown label fails any query that uses it.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectors = strict_feature_vectors(dataset)
        if "target" not in dataset.columns:
            return vectors
        return vectors.withColumn("target_code", expr(class_code("target")))


def _make_param(name: str, doc: str) -> Param:
    is_int = isinstance(getattr(BoostingParams, name), int)
    converter = TypeConverters.toInt if is_int else TypeConverters.toFloat
    return Param(Params._dummy(), name, doc, converter)


class BoostedTreesClassifier(
    ml.Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Fit boosted trees to ``features`` and ``target_code``; see ``BoostingParams``."""

    key = Param(
        Params._dummy(),
        "key",
        "columns that identify a row",
        TypeConverters.toListString,
    )
    rounds = _make_param("rounds", "trees per class")
    max_depth = _make_param("max_depth", "most splits on a path")
    learning_rate = _make_param("learning_rate", "factor on every leaf value")
    row_share = _make_param("row_share", "share of the rows that each tree sees")
    feature_share = _make_param(
        "feature_share", "share of the features that each tree sees"
    )
    l2_penalty = _make_param("l2_penalty", "penalty on squared leaf values")
    min_child_cover = _make_param(
        "min_child_cover", "least cover on either side of a split"
    )
    max_bins = _make_param("max_bins", "most bins per feature")
    lookahead = _make_param(
        "lookahead", "later trees per class that may grow at the same time"
    )
    seed = _make_param("seed", "seed of the row and feature samples")

    def __init__(self, **kwargs: object):
        super().__init__()
        self._setDefault(key=["record_id"], **asdict(BoostingParams()))
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "BoostedTreesModel":
        params = {param.name: value for param, value in self.extractParamMap().items()}
        key_cols = params.pop("key")
        return BoostedTreesModel(
            fit_boosted(dataset, key_cols, BoostingParams(**params))
        )


class BoostedTreesModel(ml.Model, DefaultParamsReadable, DefaultParamsWritable):
    """Add the library's prediction columns, and MLlib's ``prediction`` and ``probability``.

    Saving the stage writes a standard model bundle to its ``bundle`` subdirectory.
    """

    def __init__(self, model: Model = Model()):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_predictions(dataset, self.model).withColumns(
            {
                "prediction": col("predicted_code").cast("double"),
                "probability": array_to_vector("probabilities"),
            }
        )

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the trees along with the stage."""
        return _BundleWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads the trees along with the stage."""
        return _BundleReader(cls)


class _BundleWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_bundle(to_bundle(self.sparkSession, self.instance.model), f"{path}/bundle")


class _BundleReader(DefaultParamsReader):
    def load(self, path: str) -> BoostedTreesModel:
        stage = super().load(path)
        stage.model = load_model(self.sparkSession, f"{path}/bundle")
        return stage
