"""Spark ML pipeline stages for the two learners.

``fit`` learns from the DataFrame it is given (one pass of class statistics
for Naive Bayes, one mini-batch step for k-means), and the fitted model
carries the estimator's parameters.  Models store their fitted state as a
small DataFrame, so the same model tables come out of batch fits and
streaming training.  Stages can be saved and loaded by themselves or inside a
``Pipeline``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader,
                             MLWritable, MLWriter)
from pyspark.ml.param.shared import (HasFeaturesCol, HasLabelCol, HasOutputCol, HasPredictionCol,
                                     HasProbabilityCol, HasRawPredictionCol, HasThresholds)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sqlexpr import finite_vector
from ..functions.vectors import bad_element, sparse_parts
from . import kmeans as km
from . import naive_bayes as nb


class _StateWriter(MLWriter):
    """Saves a stage's parameters, and its state as a table beside them."""

    def __init__(self, stage: "_SavedWithState") -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage._state_table(self.sparkSession).write.parquet(f"{path}/state")


class _StateReader(MLReader):
    def __init__(self, kind: type["_SavedWithState"]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> "_SavedWithState":
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self.kind()
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        stage._set_state(self.sparkSession.read.parquet(f"{path}/state"))
        return stage


class _SavedWithState(MLWritable, MLReadable):
    """A stage that is more than its parameters: it names the table that holds the rest."""

    def _state_table(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError

    def _set_state(self, state: DataFrame) -> None:
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _StateWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StateReader(cls)


def feature_array(dataset: DataFrame, column: str) -> Column:
    """The features as ``array<double>``: Spark ML vectors are converted, arrays stay."""
    if isinstance(dataset.schema[column].dataType, VectorUDT):
        return vector_to_array(F.col(column))
    return F.col(column).cast("array<double>")


def checked_counts(dataset: DataFrame, column: str, size: int) -> DataFrame:
    """Add the vectors as arrays, ``features_checked``; reading a row with an unusable vector fails.

    Usable vectors have ``size`` elements, none NULL, NaN, infinite or negative.
    """
    rows = dataset.withColumn("features_checked", feature_array(dataset, column))
    usable = F.expr(finite_vector("features_checked", size, allow_negative=False))
    failure = F.raise_error(F.lit(f"every row needs {size} finite, non-negative features in column {column}"))
    return rows.withColumn("features_checked", F.when(usable, F.col("features_checked")).otherwise(failure))


def checked_parts(dataset: DataFrame, column: str, size: int) -> DataFrame:
    """Add ``positions`` and ``values`` of every vector; reading a row with one that :func:`checked_counts` refuses fails."""
    length, positions, values = sparse_parts(column, dataset.schema[column].dataType)
    usable = F.coalesce((length == size) & ~F.exists(values, lambda x: bad_element(x) | (x < 0)), F.lit(False))
    failure = F.raise_error(F.lit(f"every row needs {size} finite, non-negative features in column {column}"))
    return dataset.withColumns({"positions": F.when(usable, positions).otherwise(failure), "values": values})


class _NaiveBayesParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol,
                        HasRawPredictionCol, HasThresholds):
    smoothing = Param(Params._dummy(), "smoothing", "additive smoothing, >= 0",
                      typeConverter=TypeConverters.toFloat)
    numFeatures = Param(Params._dummy(), "numFeatures", "length of every feature vector",
                        typeConverter=TypeConverters.toInt)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(smoothing=1.0, featuresCol="features", labelCol="label",
                         predictionCol="prediction", probabilityCol="probability",
                         rawPredictionCol="rawPrediction")

    def getSmoothing(self) -> float:
        return self.getOrDefault(self.smoothing)

    def getNumFeatures(self) -> int:
        return self.getOrDefault(self.numFeatures)


class StreamingNaiveBayes(Estimator, _NaiveBayesParams, DefaultParamsWritable, DefaultParamsReadable):
    """Multinomial Naive Bayes estimator over count vectors: Spark ML vectors or ``array<double>``."""

    @keyword_only
    def __init__(self, *, smoothing: float = 1.0, numFeatures: int | None = None,
                 featuresCol: str = "features", labelCol: str = "label",
                 predictionCol: str = "prediction", thresholds: list[float] | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def setSmoothing(self, value: float) -> "StreamingNaiveBayes":
        if value < 0:
            raise ValueError("smoothing must be >= 0")
        return self._set(smoothing=value)

    def _fit(self, dataset: DataFrame) -> "StreamingNaiveBayesModel":
        d = self.getOrDefault(self.numFeatures) if self.isDefined(self.numFeatures) else None
        label, column = F.col(self.getLabelCol()).cast("double").alias("label"), self.getFeaturesCol()
        if d is None:
            length, _, _ = sparse_parts(column, dataset.schema[column].dataType)
            first = dataset.select(length.alias("d")).where("d > 0").first()
            if first is None:
                raise ValueError("cannot fit: the input has no rows with features")
            d = int(first["d"])
        if d > nb.MAX_SUMMED_FEATURES:
            stats = nb.class_stats_by_position(checked_parts(dataset.select(label, column), column, d), d)
        else:
            rows = checked_counts(dataset, column, d)
            stats = nb.class_stats(rows.select(label, F.col("features_checked").alias("features_dense")), d)
        model = StreamingNaiveBayesModel(stats=stats, num_features=d)
        return self._copyValues(model)


class StreamingNaiveBayesModel(Model, _NaiveBayesParams, _SavedWithState):
    """A fitted Naive Bayes model: class statistics plus the derived parameters."""

    def __init__(self, stats: DataFrame | None = None, num_features: int | None = None) -> None:
        super().__init__()
        self._stats = stats
        if num_features is not None:
            self._set(numFeatures=num_features)
        self._params_cache: nb.NaiveBayesParams | None = None

    @property
    def stats(self) -> DataFrame:
        return self._stats

    def _state_table(self, spark: SparkSession) -> DataFrame:
        return self._stats

    def _set_state(self, state: DataFrame) -> None:
        self._stats = state

    @property
    def model_table(self) -> DataFrame:
        """(class_idx, label, log_prior, log_theta), one row per class."""
        return nb.model_from_stats(self._stats, self.getSmoothing())

    def fitted(self) -> nb.NaiveBayesParams:
        """Labels, log priors and log likelihoods, collected once."""
        if self._params_cache is None:
            self._params_cache = nb.NaiveBayesParams.from_model(self.model_table)
        return self._params_cache

    @property
    def numClasses(self) -> int:
        return self.fitted().num_classes

    def copy(self, extra=None) -> "StreamingNaiveBayesModel":
        that = super().copy(extra)
        that._stats = self._stats
        that._params_cache = None
        return that

    def _transform(self, dataset: DataFrame) -> DataFrame:
        thresholds = self.getThresholds() if self.isDefined(self.thresholds) else None
        made = {"rawPrediction": self.getRawPredictionCol(), "probability": self.getProbabilityCol(),
                "prediction": self.getPredictionCol()}
        taken = sorted(set(made.values()) & set(dataset.columns))
        if taken:
            raise ValueError(f"input already has columns named {taken}")
        made |= {c: c for c in ("predicted_label", "max_probability") if c not in dataset.columns}
        # The input travels as one struct, so that its own columns can have any name.
        params, column = self.fitted(), self.getFeaturesCol()
        if params.fits_in_literals(params.num_classes, params.num_features):
            rows = dataset.select(F.struct("*").alias("_row"), feature_array(dataset, column).alias("_features"))
            raw = None
        else:
            _, positions, values = sparse_parts(column, dataset.schema[column].dataType)
            rows = dataset.select(F.struct("*").alias("_row"), positions.alias("_at"), values.alias("_values"))
            raw = params.raw_from_parts(F.col("_at"), F.col("_values"))
        out = nb.predict(rows, params, features_col="_features", raw=raw, thresholds=thresholds, with_vectors=True)
        return out.select("_row.*", *[F.col(name).alias(chosen) for name, chosen in made.items()])


class _KMeansParams(HasFeaturesCol, HasPredictionCol):
    k = Param(Params._dummy(), "k", "number of clusters, >= 1", typeConverter=TypeConverters.toInt)
    tol = Param(Params._dummy(), "tol", "fit until a round moves no centre farther than this; if not set, fit is one step",
                typeConverter=TypeConverters.toFloat)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(k=1, featuresCol="features", predictionCol="prediction")

    def getK(self) -> int:
        return self.getOrDefault(self.k)


class StreamingKMeans(Estimator, _KMeansParams, _SavedWithState):
    """k-means from given centres over the whole input.

    ``fit`` is one mini-batch step, or with ``tol`` as many rounds as the centres take to stand still.
    """

    @keyword_only
    def __init__(self, *, k: int = 1, tol: float | None = None, featuresCol: str = "features",
                 predictionCol: str = "prediction") -> None:
        super().__init__()
        self._initial: km.Centers | None = None
        self._set(**self._input_kwargs)

    def setK(self, value: int) -> "StreamingKMeans":
        if value < 1:
            raise ValueError("k must be >= 1")
        return self._set(k=value)

    def setInitialCenters(self, centers: list[list[float]], weights: list[float]) -> "StreamingKMeans":
        self._initial = km.Centers.from_lists(centers, weights)
        return self._set(k=len(centers))

    def setRandomCenters(self, dim: int, weight: float, seed: int) -> "StreamingKMeans":
        self._initial = km.Centers.random(self.getK(), dim, weight, seed)
        return self

    @property
    def initial_centers(self) -> "km.Centers":
        if self._initial is None:
            raise ValueError("initial centres are not set: call setInitialCenters or setRandomCenters")
        return self._initial

    def _fit(self, dataset: DataFrame) -> "StreamingKMeansModel":
        start = self.initial_centers
        rows = dataset.select(feature_array(dataset, self.getFeaturesCol()).alias("features"))
        # The step itself passes over unusable rows, so they are looked for first.
        if not rows.where(~F.expr(finite_vector("features", start.dim))).isEmpty():
            raise ValueError(f"every row needs {start.dim} finite features in column {self.getFeaturesCol()}")
        updated = km.settle(start, rows, self.getOrDefault(self.tol)) if self.isDefined(self.tol) else km.step(start, rows)
        return self._copyValues(StreamingKMeansModel(updated))

    def _state_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([] if self._initial is None else self._initial.to_rows(), km.STATE_SCHEMA)

    def _set_state(self, state: DataFrame) -> None:
        self._initial = None if state.isEmpty() else km.Centers.from_df(state)

    def copy(self, extra=None) -> "StreamingKMeans":
        that = super().copy(extra)
        that._initial = self._initial
        return that


class StreamingKMeansModel(Model, _KMeansParams, _SavedWithState):
    """Centres and weights; ``transform`` appends the nearest cluster index."""

    def __init__(self, centers: "km.Centers | None" = None) -> None:
        super().__init__()
        self._centers = centers

    @property
    def centers(self) -> "km.Centers":
        return self._centers

    def _state_table(self, spark: SparkSession) -> DataFrame:
        return self._centers.to_df(spark)

    def _set_state(self, state: DataFrame) -> None:
        self._centers = km.Centers.from_df(state)

    def copy(self, extra=None) -> "StreamingKMeansModel":
        that = super().copy(extra)
        that._centers = self._centers
        return that

    def _transform(self, dataset: DataFrame) -> DataFrame:
        name = self.getPredictionCol()
        if name in dataset.columns:
            raise ValueError(f"input already has a column named {name!r}")
        rows = dataset.select(F.struct("*").alias("_row"), feature_array(dataset, self.getFeaturesCol()).alias("_features"))
        return km.predict(rows, self._centers, features_col="_features", prediction_col="_cluster").select(
            "_row.*", F.col("_cluster").alias(name))


class Standardizer(Estimator, HasFeaturesCol, HasOutputCol, DefaultParamsWritable, DefaultParamsReadable):
    """Learns the mean and the population standard deviation of every feature.

    Spark's ``StandardScaler`` divides by the sample deviation instead.
    """

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", outputCol: str = "standardized") -> None:
        super().__init__()
        self._setDefault(featuresCol="features", outputCol="standardized")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        values = dataset.select(F.posexplode(feature_array(dataset, self.getFeaturesCol())).alias("pos", "x"))
        rows = values.groupBy("pos").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("deviation")).sort("pos").collect()
        model = StandardizerModel()._set(means=[r["mean"] for r in rows], deviations=[r["deviation"] for r in rows])
        return self._copyValues(model)


class StandardizerModel(Model, HasFeaturesCol, HasOutputCol, DefaultParamsWritable, DefaultParamsReadable):
    """Appends the standardised features as an array; a feature without spread becomes 0."""

    means = Param(Params._dummy(), "means", "mean of every feature", typeConverter=TypeConverters.toListFloat)
    deviations = Param(Params._dummy(), "deviations", "standard deviation of every feature", typeConverter=TypeConverters.toListFloat)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(featuresCol="features", outputCol="standardized")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.getOutputCol() in dataset.columns:
            raise ValueError(f"input already has a column named {self.getOutputCol()!r}")
        x = feature_array(dataset, self.getFeaturesCol())
        learned = zip(self.getOrDefault(self.means), self.getOrDefault(self.deviations))
        return dataset.withColumn(self.getOutputCol(), F.array(*[(F.get(x, j) - m) / d if d else F.lit(0.0) for j, (m, d) in enumerate(learned)]))
