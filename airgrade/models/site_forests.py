"""One random forest per site letter, bundled with the metadata needed for inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airgrade.concurrency import run_in_parallel
from airgrade.layout import BAND_EDGES, FEATURES, SITES
from airgrade.models.batch_scoring import load_forest, scores_batches
from airgrade.models.features import LABELS, build_observed_examples
from airgrade.models.forests import SHALLOW, Forest, ForestSize, fit_per_target, predict
from airgrade.operators.imputation import Means
from airgrade.operators.sites import unpivot_sites
from airgrade.sources.store import get_latest_version, new_version, create_literal_df

_INPUTS_SCHEMA = """
    sites array<string>, features array<string>, edges array<double>,
    measures array<string>, means array<double>
"""


@dataclass(frozen=True)
class SiteForests:
    """Forests keyed by site letter, with their imputation means, features and band edges.

    A site with no training labels has no forest and gets null predictions.
    """

    forests: Mapping[str, Forest]
    means: Means
    features: Sequence[str] = FEATURES
    edges: Sequence[float] = BAND_EDGES

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        means: Means,
        size: ForestSize = SHALLOW,
        features: Sequence[str] = FEATURES,
    ) -> SiteForests:
        """Fit each site's forest on the rows of ``train_df`` that have a band for that site."""
        forests = fit_per_target(train_df, LABELS, size, features)
        forests_by_site = {
            SITES[LABELS.index(label)]: forest for label, forest in forests.items()
        }
        return cls(forests_by_site, means, features)

    def prepare(self, cleaned_df: DataFrame) -> DataFrame:
        """Prepare new rows for scoring, imputing missing values with the training means."""
        return build_observed_examples(cleaned_df, self.means, self.edges)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction_<site>`` and ``probability_<site>``. Supports streaming DataFrames."""
        if not df.isStreaming and not all(map(scores_batches, self.forests.values())):
            # After sorting, adjacent rows take the same branches, cutting MLlib's runtime by 20%.
            df = df.sortWithinPartitions(*self.features)
        for site in SITES:
            df = predict(self.forests.get(site), df, self.features, suffix=f"_{site}")
        return df

    def score(self, df: DataFrame, keep: Sequence[str], *per_site: str) -> DataFrame:
        """Return ``keep``, ``per_site``, ``label`` and ``prediction`` per example and ``site``."""
        scored_df = unpivot_sites(
            self.predict(df), keep, [*per_site, "band", "prediction"]
        )
        return scored_df.withColumnRenamed("band", "label")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all artifacts as one new version, so readers never mix two training runs."""
        sites = list(self.forests)
        metadata = (
            sites,
            *map(list, (self.features, self.edges, self.means, self.means.values())),
        )
        with new_version(spark, path) as folder:
            create_literal_df(spark, [metadata], _INPUTS_SCHEMA).write.parquet(
                f"{folder}/inputs"
            )
            run_in_parallel(
                spark, lambda site: self.forests[site].save(f"{folder}/{site}"), sites
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SiteForests:
        """Load the latest version written by :meth:`save`."""
        folder = get_latest_version(spark, path)
        metadata = spark.read.schema(_INPUTS_SCHEMA).parquet(f"{folder}/inputs").first()
        forests = run_in_parallel(
            spark, lambda site: load_forest(spark, f"{folder}/{site}"), metadata.sites
        )
        means = dict(zip(metadata.measures, metadata.means))
        return cls(forests, means, tuple(metadata.features), tuple(metadata.edges))
