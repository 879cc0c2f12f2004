"""Random forests trained on data pooled across all tickers."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, xxhash64

from barsmith.models import versions
from barsmith.models.columns import with_prediction
from barsmith.models.pooled import PooledTrees
from barsmith.operators.features import ANALYSIS_FEATURES, FEATURES
from barsmith.operators.metrics import CLASSES
from barsmith.operators.splits import SEED, class_counts
from barsmith.session import create_literal_df
from barsmith.sources import files

SCORE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ForestSpec:
    """Random forest training configuration. Class weights are always balanced.

    Pooled training uses every row unless ``max_training_rows`` is set, and per-ticker training is
    capped at ``max_ticker_rows``. Both limits sample by row hash. Train/test splitting and scoring
    always cover every row.
    """

    features: tuple[str, ...]
    n_trees: int
    max_depth: int
    min_leaf_rows: int
    test_share: Fraction
    min_rows: int
    max_bins: int = 32
    seed: int = SEED
    max_training_rows: int | None = None
    max_ticker_rows: int = 50_000

    @property
    def features_per_split(self) -> int:
        return math.isqrt(len(self.features))


# Production model: predicts whether the ticker's next close will be higher.
NEXT_DAY_FOREST = ForestSpec(
    FEATURES,
    n_trees=100,
    max_depth=10,
    min_leaf_rows=2,
    test_share=Fraction(3, 10),
    min_rows=100,
)

# Analysis model, not a forecast: its features include the return that the label is derived from
# (target leakage).
SAME_DAY_FOREST = ForestSpec(
    ANALYSIS_FEATURES,
    n_trees=300,
    max_depth=8,
    min_leaf_rows=1,
    test_share=Fraction(1, 5),
    min_rows=1,
    max_bins=64,
)


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and its manifest, which defines the feature order."""

    model: PooledTrees
    manifest: dict

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        spec: ForestSpec,
        class_sizes: Mapping[int, int] | None = None,
    ) -> "Forest":
        """Fit a forest to predict ``target`` from the spec's features. Training is deterministic.

        Pass ``class_sizes`` (row count per target), if already known, to avoid an extra scan.
        """
        if class_sizes is None:
            class_sizes = dict(class_counts(train_df).collect())
        n_rows = sum(class_sizes.values())
        if spec.max_training_rows is not None and n_rows > spec.max_training_rows:
            hash_bucket = pmod(xxhash64(*train_df.columns), lit(n_rows))
            train_df = train_df.where(hash_bucket < spec.max_training_rows)
            class_sizes = dict(class_counts(train_df).collect())
            n_rows = sum(class_sizes.values())
        sizes = {label: size for label, size in class_sizes.items() if size}
        if not sizes:
            raise ValueError("There are no rows to train on")
        if any(label not in CLASSES for label in sizes):
            raise ValueError("The target of every training row must be 0 or 1")
        weight_by_label = {
            label: n_rows / (len(sizes) * size) for label, size in sizes.items()
        }
        class_weights = np.array([weight_by_label.get(label, 0.0) for label in CLASSES])
        manifest = {
            "feature_columns": list(spec.features),
            "model_type": "RandomForestClassifier",
            "n_estimators": spec.n_trees,
            "max_depth": spec.max_depth,
            "class_weight": "balanced",
            "training_rows": n_rows,
        }
        return cls(PooledTrees.grow(train_df, n_rows, class_weights, spec), manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        folder, manifest = versions.get_current_version(spark, path)
        if files.exists(spark, f"{folder}/model"):
            n_features = len(manifest["feature_columns"])
            return cls(
                PooledTrees.load_spark_ml(spark, f"{folder}/model", n_features),
                manifest,
            )
        return cls(PooledTrees.load(spark, f"{folder}/nodes"), manifest)

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        return versions.is_stored(spark, path)

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish a new model version. The previous version stays current until this succeeds."""
        versions.publish_version(
            spark,
            path,
            self.manifest,
            lambda folder: self.model.save(spark, f"{folder}/nodes"),
        )

    @property
    def features(self) -> list[str]:
        return self.manifest["feature_columns"]

    def reduced(self, n_trees: int, max_depth: int) -> "Forest":
        """Return a forest with fewer or shallower trees, equivalent to a refit on the same rows."""
        params = {"n_estimators": n_trees, "max_depth": max_depth}
        if any(requested > self.manifest[name] for name, requested in params.items()):
            raise ValueError(f"This forest is too small to be reduced to {params}")
        return Forest(self.model.reduced(n_trees, max_depth), self.manifest | params)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and the class 1 ``probability``. Rows must have every feature."""
        return with_prediction(df, self.model.probability(self.features))

    def disagreement(self, other: "Forest", df: DataFrame) -> DataFrame:
        """Score with both forests and return a single row of compared and differing row counts."""
        baseline_df = self.score(df).withColumnsRenamed(
            {"prediction": "_call", "probability": "_chance"}
        )
        is_mismatch = (col("prediction") != col("_call")) | (
            F.abs(col("probability") - col("_chance")) > SCORE_TOLERANCE
        )
        return other.score(baseline_df).agg(
            count("*").alias("rows_compared"),
            count_if(is_mismatch).alias("rows_differing"),
        )

    def importances(self) -> dict[str, float]:
        """Return normalized impurity-based feature importances, highest first, then by name."""
        pairs = zip(self.features, self.model.importances().tolist(), strict=True)
        return dict(sorted(pairs, key=lambda pair: (-pair[1], pair[0])))

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """Return ``importances`` as a single-partition DataFrame, ranked from 1 in ``place``."""
        rows = [
            (*pair, rank)
            for rank, pair in enumerate(self.importances().items(), start=1)
        ]
        importance_df = create_literal_df(
            spark, rows, "feature string, importance double, place int"
        )
        return importance_df.coalesce(1)
