"""Preprocessing, class weights and the two delay classifiers.

Preprocessing is fitted with DataFrame aggregations (exact medians, modes,
population mean and deviation, sorted category vocabularies); only those
statistics reach the driver, where the fitted models hold a weight per
category anyway.  The models get sparse vectors, whose size does not grow
with the number of categories.
The boosted trees are in ``boosting``, logistic regression in ``logistic``; with very many categories
MLlib fits it.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import exact_median, modal_value
from ..session import materialize
from .boosting import Settings, Trees, fit_trees, score_trees
from .logistic import Logistic, fit_logistic, score_logistic

# Feature columns in the order the models list them.
BASE_FEATURES = ["promised_lead_days", "purchase_hour", "is_holiday", "is_weekend", "day_of_week",
                 "month", "customer_state"]
DISTANCE_FEATURES = ["distance_km", "proxy_seller_state", "distance_band", "route_pair",
                     "seller_state_match", "customer_lat", "customer_lng"]
FEATURE_SETS = {
    "Without Distance": BASE_FEATURES,
    "With Distance": BASE_FEATURES + DISTANCE_FEATURES,
}
NUMERIC_FEATURES = ["promised_lead_days", "purchase_hour", "is_holiday", "is_weekend",
                    "distance_km", "seller_state_match", "customer_lat", "customer_lng"]


def split_feature_types(columns: list[str]) -> tuple[list[str], list[str]]:
    """Numeric block first (in the fixed numeric order), then categorical columns."""
    numeric = [c for c in NUMERIC_FEATURES if c in columns]
    categorical = [c for c in columns if c not in NUMERIC_FEATURES]
    order = ["day_of_week", "month", "customer_state", "proxy_seller_state", "distance_band",
             "route_pair"]
    categorical = [c for c in order if c in categorical] + [c for c in categorical if c not in order]
    return numeric, categorical


LOGISTIC_MAX_ITER = 2000
# Most encoded features of a logistic regression whose second derivatives are solved on the driver.
NEWTON_SLOTS = 2048


@dataclass
class Preprocessor:
    """Fitted statistics: medians, modes, scaling and category vocabularies."""

    numeric: list[str]
    categorical: list[str]
    scale: bool
    medians: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    scales: dict = field(default_factory=dict)
    vocab: dict = field(default_factory=dict)

    # ----- application -------------------------------------------------
    def numeric_columns(self, scaled: bool | None = None) -> list[Column]:
        scaled = self.scale if scaled is None else scaled
        out = []
        for c in self.numeric:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.medians.get(c)).cast("double"))
            if scaled:
                x = (x - F.lit(self.means[c])) / F.lit(self.scales[c])
            out.append(x.alias(c))
        return out

    def categorical_columns(self) -> list[Column]:
        return [F.coalesce(F.col(c), F.lit(self.modes.get(c)).cast("string")).alias(c)
                for c in self.categorical]

    def slot_count(self) -> int:
        return len(self.numeric) + sum(len(v) for v in self.vocab.values())

    def coded(self, df: DataFrame, keep: list | None = None) -> DataFrame:
        """``keep``, then ``number_i`` for each numeric column and ``place_i`` for each categorical one.

        Numbers are imputed (and scaled if the models need it), places are positions in the column's
        vocabulary; an unseen category gets the place beyond the last.  Categorical columns without
        any category in training are left out.  A numeric column without any value in training has no
        median; its missing values are 0.
        """
        numbers = [F.coalesce(x, F.lit(0.0)).alias(f"number_{i}") for i, x in enumerate(self.numeric_columns())]
        coded = [c for c in self.categorical if self.vocab[c]]
        texts = dict(zip(self.categorical, self.categorical_columns()))
        rows = df.select(*(keep or []), *numbers, *[texts[c].alias(f"__text_{i}") for i, c in enumerate(coded)])
        if not coded:
            return rows
        names = [f"__text_{i}" for i in range(len(coded))]
        rows = StringIndexerModel.from_arrays_of_labels(
            [self.vocab[c] for c in coded], inputCols=names, outputCols=[f"place_{i}" for i in range(len(coded))],
            handleInvalid="keep").transform(rows)
        # The indexer describes every category in the columns' metadata, which no later step needs.
        for i in range(len(coded)):
            rows = rows.withMetadata(f"place_{i}", {})
        return rows.drop(*names)

    def transform(self, df: DataFrame, keep: list | None = None) -> DataFrame:
        """``keep`` and the sparse vector ``features``: the slots of ``assemble_features``, zeros left out."""
        rows = self.coded(df, keep)
        kept = rows.columns[:len(rows.columns) - len(self.numeric) - len(self.sizes())]
        blocks = [f"number_{i}" for i in range(len(self.numeric))]
        places = [f"place_{i}" for i in range(len(self.sizes()))]
        if places:
            flags = [f"__flags_{i}" for i in range(len(places))]
            for place, size in zip(places, self.sizes()):
                # The encoder needs the number of places only; it refuses an empty text as a name.
                rows = rows.withMetadata(place, {"ml_attr": {"type": "nominal", "num_vals": size}})
            rows = OneHotEncoder(inputCols=places, outputCols=flags, dropLast=True,
                                 handleInvalid="keep").fit(rows).transform(rows)
            blocks += flags
        rows = VectorAssembler(inputCols=blocks, outputCol="__features").transform(rows)
        # The new metadata replaces a description of every slot.
        features = F.col("__features").alias("features", metadata={"slots": self.slot_count()})
        return rows.select(*kept, features)

    def sizes(self) -> list[int]:
        """Number of categories of each categorical column that has any."""
        return [len(self.vocab[c]) for c in self.categorical if self.vocab[c]]

    def slot_names(self) -> list[str]:
        return list(self.numeric) + [f"{c}_{v}" for c in self.categorical for v in self.vocab[c]]

    def narrowed(self, features: list[str], scale: bool) -> Preprocessor:
        """The same statistics for some of the columns."""
        numeric, categorical = split_feature_types(features)

        def of(found: dict) -> dict:
            return {c: v for c, v in found.items() if c in features}

        return Preprocessor(numeric, categorical, scale, of(self.medians), of(self.modes), of(self.means) if scale else {},
                            of(self.scales) if scale else {}, of(self.vocab))

    # ----- persistence ---------------------------------------------------
    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Preprocessor:
        return cls(**json.loads(text))


def _categories(train: DataFrame, pre: Preprocessor) -> DataFrame:
    """``position, column, category``: each category of each categorical column, after imputation."""
    pairs = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column"), F.col(c).alias("category"))
             for i, c in enumerate(pre.categorical)]
    return (train.select(*pre.categorical_columns()).select(F.explode(F.array(*pairs)).alias("s")).select("s.*")
            .where(F.col("category").isNotNull()).distinct())


def category_table(train: DataFrame, pre: Preprocessor) -> DataFrame:
    """``column, category, name, offset``: the encoded slot of every category seen in ``train``, stored.

    Slots follow the numeric ones, column by column, categories in code-point order.
    """
    seen = materialize(_categories(train, pre), "categories")
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    starts = seen.groupBy("position").count().select(
        "position", (F.coalesce(F.sum("count").over(before), F.lit(0)) + len(pre.numeric)).alias("start"))
    place = F.row_number().over(Window.partitionBy("position").orderBy("category")) - 1
    return materialize(seen.withColumn("place", place).join(starts, "position").select(
        "column", "category", F.concat_ws("_", "column", "category").alias("name"),
        (F.col("start") + F.col("place")).cast("int").alias("offset")), "category_table")


def assemble_features(df: DataFrame, pre: Preprocessor, categories: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the array ``features``: imputed numbers, then a 0/1 slot per entry of ``categories``.

    Each categorical column looks its slot up by a join, so the plan is the same for any number of
    categories.  Unseen categories set no slot.
    """
    numbers = [F.col(f"number_{i}") for i in range(len(pre.numeric))]
    rows = df.select(*keep, *[x.alias(f"number_{i}") for i, x in enumerate(pre.numeric_columns())],
                     *[x.alias(f"text_{i}") for i, x in enumerate(pre.categorical_columns())])
    slots = []
    for i, c in enumerate(pre.categorical):
        own = categories.where(F.col("column") == c).select(F.col("category").alias(f"text_{i}"), F.col("offset").alias(f"slot_{i}"))
        rows = rows.join(own, f"text_{i}", "left")
        slots.append(F.col(f"slot_{i}"))
    first, size = len(numbers), categories.count()
    parts = [F.array(*numbers) if numbers else F.array().cast("array<double>")]
    if size:
        taken = F.array_compact(F.array(*slots))
        parts.append(F.transform(F.sequence(F.lit(first), F.lit(first + size - 1)),
                                 lambda slot: F.array_contains(taken, slot).cast("double")))
    return rows.select(*keep, F.concat(*parts).alias("features"))


def fit_preprocessor(train: DataFrame, numeric: list[str], categorical: list[str],
                     scale: bool, vocabulary: bool = True) -> Preprocessor:
    """Learn medians, modes, optional scaling and (unless told not to) vocabularies on ``train``."""
    pre = Preprocessor(numeric=list(numeric), categorical=list(categorical), scale=scale)
    if numeric:
        cast = train.select(*[F.col(c).cast("double").alias(c) for c in numeric])
        row = exact_median(cast, [], numeric).first()
        pre.medians = {c: row[f"{c}_median"] for c in numeric}
    for c in categorical:
        m = modal_value(train, [], c, "mode").first()
        pre.modes[c] = m["mode"] if m else None
    if scale and numeric:
        imputed = train.select(*pre.numeric_columns(scaled=False))
        stats = imputed.agg(*[F.avg(c).alias(f"m_{c}") for c in numeric],
                            *[F.stddev_pop(c).alias(f"s_{c}") for c in numeric]).first()
        for c in numeric:
            mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
            pre.means[c] = mean if mean is not None else 0.0
            pre.scales[c] = sd if sd else 1.0
    if categorical and vocabulary:
        vocab = {c: [] for c in categorical}
        for r in _categories(train, pre).collect():
            vocab[r["column"]].append(r["category"])
        # Code-point order, as Spark and Parquet compare strings.
        pre.vocab = {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in vocab.items()}
    return pre


def class_counts(train: DataFrame, label: str = "is_delayed") -> tuple[int, int]:
    row = train.agg(F.count_if(F.col(label) == 0).alias("n0"),
                    F.count_if(F.col(label) == 1).alias("n1")).first()
    return int(row["n0"]), int(row["n1"])


def boosting_positive_weight(n0: int, n1: int) -> float:
    return n0 / max(n1, 1)


def balanced_weights(n0: int, n1: int) -> dict[int, float | None]:
    n = n0 + n1
    return {0: (n / (2 * n0)) if n0 else None, 1: (n / (2 * n1)) if n1 else None}


def weight_column(label: str, w0: float | None, w1: float | None) -> Column:
    return F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0)).cast("double")


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


@dataclass
class Coded:
    """Rows coded once for models with different columns: ``label``, ``key`` and what ``pre.coded`` adds."""

    pre: Preprocessor
    rows: DataFrame

    def of(self, pre: Preprocessor) -> DataFrame:
        """``label``, ``key`` and the numbers and places that ``pre``, narrowed from this one, would give."""
        numbers = []
        for i, c in enumerate(pre.numeric):
            x = F.col(f"number_{self.pre.numeric.index(c)}")
            numbers.append(((x - F.lit(pre.means[c])) / F.lit(pre.scales[c]) if pre.scale else x).alias(f"number_{i}"))
        mine, theirs = ([c for c in p.categorical if p.vocab[c]] for p in (self.pre, pre))
        places = [F.col(f"place_{mine.index(c)}").alias(f"place_{i}") for i, c in enumerate(theirs)]
        return self.rows.select("label", "key", *numbers, *places)


def code_rows(data: DataFrame, features: list[str], label: str = "is_delayed") -> tuple[Preprocessor, Coded]:
    """Statistics of all ``features``, scaling too, and the coded rows, stored."""
    pre = fit_preprocessor(data, *split_feature_types(features), scale=True)
    plain = pre.narrowed(features, scale=False)
    keep = [F.col(label).cast("double").alias("label"), F.xxhash64(*data.columns).alias("key")]
    return pre, Coded(plain, materialize(plain.coded(data, keep), "coded_rows"))


def train_logistic(data: DataFrame, pre: Preprocessor, label: str = "is_delayed",
                   weights: dict | None = None, coded: Coded | None = None) -> Logistic | LogisticRegressionModel:
    """Class-balanced L2 logistic regression (C = 1, summed loss); ``coded`` holds the rows if they are coded already.

    With more than ``NEWTON_SLOTS`` encoded features, or one label only, MLlib fits the model.  It averages the weighted loss, so regParam = 1 / sum(weights) gives
    the objective 0.5 * ||w||^2 + sum_i w_i * logloss_i; features arrive
    already standardised, so MLlib's own standardisation is off.
    """
    n0, n1 = class_counts(data, label)
    weights = weights or balanced_weights(n0, n1)
    if n0 and n1 and pre.slot_count() <= NEWTON_SLOTS:
        if coded:
            rows = coded.of(pre)
        else:
            rows = materialize(pre.coded(data, [F.col(label).cast("double").alias("label")]), "logistic_rows")
        return fit_logistic(rows.withColumn("weight", weight_column("label", weights[0], weights[1])), pre.sizes(), len(pre.numeric))
    total = (weights[0] or 0.0) * n0 + (weights[1] or 0.0) * n1
    rows = pre.transform(data.withColumn("__w", weight_column(label, weights[0], weights[1])),
                         keep=[F.col(label).cast("double").alias("label"), "__w"])
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="__w",
                            regParam=1.0 / total if total else 0.0, elasticNetParam=0.0,
                            standardization=False, maxIter=LOGISTIC_MAX_ITER, tol=1e-10,
                            fitIntercept=True)
    return lr.fit(rows)


def train_boosted_trees(data: DataFrame, pre: Preprocessor, positive_weight: float,
                        label: str = "is_delayed", params: dict | None = None, coded: Coded | None = None) -> Trees:
    """Log-loss gradient-boosted trees with positives weighted by ``positive_weight``.

    ``params`` overrides single fields of ``boosting.Settings``; ``coded`` holds the rows if they are
    coded already.
    """
    if coded:
        rows = coded.of(pre)
    else:
        keep = [F.col(label).cast("double").alias("label"), F.xxhash64(*data.columns).alias("key")]
        rows = materialize(pre.coded(data, keep), "boosting_rows")
    rows = rows.withColumn("weight", weight_column("label", 1.0, positive_weight))
    return fit_trees(rows, pre.sizes(), len(pre.numeric), Settings(**(params or {})))


def score(model: Trees | Logistic | LogisticRegressionModel, pre: Preprocessor, df: DataFrame, keep: list[str]) -> DataFrame:
    """Rows of ``keep`` columns plus ``probability`` of delay."""
    if isinstance(model, Trees):
        return score_trees(pre.coded(df, keep), model, keep)
    if isinstance(model, Logistic):
        return score_logistic(pre.coded(df, keep), model, keep)
    out = model.transform(pre.transform(df, keep=keep))
    return out.select(*keep, positive_probability().alias("probability"))


def feature_importance(model: Trees, pre: Preprocessor) -> list[tuple[str, float]]:
    """Mean gain per encoded feature, normalised to sum 1, descending then by name."""
    return sorted(zip(pre.slot_names(), model.importances().tolist()), key=lambda p: (-p[1], p[0]))


MODEL_FILE = "preprocessor string, trees string, logistic string"


def save_model(spark, model: Trees | Logistic | LogisticRegressionModel, pre: Preprocessor, path: str) -> None:
    """Save the fitted model and its preprocessing statistics under ``path``."""
    trees = model.to_json() if isinstance(model, Trees) else None
    logistic = model.to_json() if isinstance(model, Logistic) else None
    if not (trees or logistic):
        model.write().overwrite().save(os.path.join(path, "model"))
    spark.createDataFrame([(pre.to_json(), trees, logistic)], MODEL_FILE) \
        .coalesce(1).write.mode("overwrite").json(os.path.join(path, "preprocessor"))


def load_model(spark, path: str) -> tuple[Trees | Logistic | LogisticRegressionModel, Preprocessor]:
    meta = spark.read.schema(MODEL_FILE).json(os.path.join(path, "preprocessor")).first()
    if meta["trees"]:
        model = Trees.from_json(meta["trees"])
    elif meta["logistic"]:
        model = Logistic.from_json(meta["logistic"])
    else:
        model = LogisticRegressionModel.load(os.path.join(path, "model"))
    return model, Preprocessor.from_json(meta["preprocessor"])
