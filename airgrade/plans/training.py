"""Jobs that train, save and apply random forest band classifiers on the archive."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, isnull, lit, when

from airgrade.functions.clock import is_valid_hour
from airgrade.functions.draws import split_name
from airgrade.layout import FEATURES, READINGS
from airgrade.models import features
from airgrade.models.features import build_archive_examples
from airgrade.models.forests import SHALLOW, feature_importances, fit_forest, predict
from airgrade.models.pair_forests import compute_pair_statistics, score_each_pair
from airgrade.models.site_forests import SiteForests
from airgrade.models.tuning import tune_site_forests, with_folds
from airgrade.operators.cleaning import (
    OUTCOME_PARTITION_COLUMNS,
    accepted,
    date_parts,
    with_outcome,
)
from airgrade.operators.imputation import fill_constant, impute_mean
from airgrade.operators.sampling import (
    exact_sample_condition,
    fit_fractions,
    stratified_sample,
)
from airgrade.operators.series import banded_hours
from airgrade.operators.sites import with_setting
from airgrade.operators.versions import get_latest_site_hours
from airgrade.sources.store import new_version, publish, create_literal_df
from airgrade.sources.tables import read_table, ensure_min_partitions
from airgrade.sources.workspace import ScratchFolder, new_shared_path

POOLED_NUMERIC_FEATURES = ("obs_time", "co", "flag", "day", "month", "year")
POOLED_FEATURES = (*POOLED_NUMERIC_FEATURES, "setting_index", "setting_level")
POOLED_HOLDOUT_SHARE = 0.2
_SITE_SCORE_COLUMNS = ("row_id", "site", "pair_id", "split", "label", "prediction")


def assemble_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble each hour's eight features into a vector and return them as ``f0`` to ``f7``.

    The vectors are written to ``features``, with invalid rows in its quarantined partition.
    """
    out_dir = out_dir or new_shared_path(spark, "features")
    archive = read_table(spark, data_dir, "hourly_readings")
    imputed_df = date_parts(fill_constant(impute_mean(archive, READINGS)))
    reason = (
        when(isnull("obs_date"), "bad_date")
        .when(isnull("obs_time") | ~is_valid_hour(col("obs_time")), "bad_hour")
        .when(~features.has_features(), "no_reading")
    )
    validated_df = with_outcome(
        features.assemble_features(imputed_df, on_gap="keep"), reason
    )
    vectors = validated_df.select("row_id", "features", "reason", "outcome")
    accepted_df = accepted(
        publish(vectors, f"{out_dir}/features", OUTCOME_PARTITION_COLUMNS)
    )
    feature_cols = [
        col("entries")[index].alias(f"f{index}") for index in range(len(FEATURES))
    ]
    return accepted_df.withColumn("entries", vector_to_array("features")).select(
        "row_id", *feature_cols
    )


def tune_and_save_forests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate four forest sizes per site letter and return the scores in ``candidates``.

    The best models are refitted on the full training set and saved to ``models``, along with their
    imputation means and feature order.
    """
    out_dir = out_dir or new_shared_path(spark, "tuning")
    examples, means = build_archive_examples(
        read_table(spark, data_dir, "hourly_readings")
    )
    sampled_df = stratified_sample(examples, fit_fractions(examples), ["row_id"])
    forests, scores = tune_site_forests(
        with_folds(sampled_df.filter("is_train"), ["row_id"]), means
    )
    forests.save(spark, f"{out_dir}/models")
    return publish(scores, f"{out_dir}/candidates")


def score_with_saved_forests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score the archive with saved forests and write the predictions and labels to ``scored``.

    If ``models_dir`` is omitted, small forests are first fitted on the training sample and saved.
    """
    out_dir = out_dir or new_shared_path(spark, "scoring")
    archive = read_table(spark, data_dir, "hourly_readings")
    forests = SiteForests.load(spark, models_dir) if models_dir else None
    examples, means = build_archive_examples(archive, forests and forests.means)
    sampled_df = stratified_sample(examples, fit_fractions(examples), ["row_id"])
    if forests is None:
        with ScratchFolder(spark, "sample") as scratch:
            train_df = scratch.keep(sampled_df.filter("is_train"))
            SiteForests.fit(train_df, means).save(spark, f"{out_dir}/models")
        forests = SiteForests.load(spark, f"{out_dir}/models")

    scored_df = forests.score(
        ensure_min_partitions(sampled_df), ["row_id", "is_train"], "probability"
    ).select(
        "row_id",
        "site",
        split_name(col("is_train")).alias("split"),
        "label",
        "prediction",
        array_max("probability").alias("confidence"),
    )
    return publish(scored_df, f"{out_dir}/scored")


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one forest per site letter on the full archive and return the feature importances."""
    examples, means = build_archive_examples(
        read_table(spark, data_dir, "hourly_readings")
    )
    forests = SiteForests.fit(examples, means, SHALLOW).forests
    rows = [
        (site, feature, importance)
        for site, forest in forests.items()
        for feature, importance in feature_importances(forest).items()
    ]
    return create_literal_df(
        spark, rows, "site string, feature string, importance double"
    )


def forests_per_pair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a separate forest for each site of each pair and score that site's hourly readings.

    Pairs with an all-null measurement column are written to ``skipped_pairs``.
    """
    out_dir = out_dir or new_shared_path(spark, "pair-forests")
    archive = read_table(spark, data_dir, "hourly_readings")
    with ScratchFolder(spark, "pair-forests") as scratch:
        statistics = scratch.keep(compute_pair_statistics(archive))
        publish(
            statistics.filter("skipped").drop("skipped"), f"{out_dir}/skipped_pairs"
        )
        scored_df = score_each_pair(archive, statistics, scratch)
        return publish(scored_df.select(*_SITE_SCORE_COLUMNS), f"{out_dir}/scored")


def _fit_pooled(train_df: DataFrame) -> PipelineModel | None:
    """Fit the setting encoders and pooled forest, or return None if the training set is empty.

    Each setting seen in training gets its own category; unseen settings share one extra category.
    MLlib cannot try every split of a high-cardinality feature, so settings are also target-encoded
    by mean band to provide an ordering.
    """
    if train_df.isEmpty():
        return None
    indexer = StringIndexer(
        inputCol="setting", outputCol="setting_index", handleInvalid="keep"
    )
    encoder = TargetEncoder(
        inputCol="setting_index",
        outputCol="mean_band",
        targetType="continuous",
        handleInvalid="keep",
    )
    # TargetEncoder marks its output as categorical; adding 0 drops that column metadata.
    to_numeric = SQLTransformer(
        statement="SELECT *, mean_band + 0 AS setting_level FROM __THIS__"
    )
    encoding_model = Pipeline(stages=[indexer, encoder, to_numeric]).fit(train_df)
    forest = fit_forest(
        encoding_model.transform(train_df), "label", SHALLOW, POOLED_FEATURES
    )
    return PipelineModel(
        [*encoding_model.stages, features.build_assembler(POOLED_FEATURES), forest]
    )


def pooled_site_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train one forest across all sites on per-site features, and test it on unseen pairs.

    A random 20% of the pairs is held out entirely. The fitted pipeline is saved to ``model``.
    """
    out_dir = out_dir or new_shared_path(spark, "pooled-forest")
    site_hours = get_latest_site_hours(
        read_table(spark, data_dir, "hourly_readings"),
        ["co", "co_8h", "flag"],
        shared=["row_id", "obs_date", "obs_time"],
    )
    readings = date_parts(
        fill_constant(banded_hours(site_hours.dropna(subset="co")), ["flag"])
    )
    enriched_df = with_setting(readings, read_table(spark, data_dir, "site_pairs"))
    with ScratchFolder(spark, "pooled-forest") as scratch:
        examples = scratch.keep(
            enriched_df.withColumnRenamed("band", "label").drop("co_8h", "hour")
        )
        is_held_out = exact_sample_condition(
            examples, "pair_id", POOLED_HOLDOUT_SHARE, "holdout"
        )
        if model := _fit_pooled(examples.filter(~is_held_out)):
            with new_version(spark, f"{out_dir}/model") as folder:
                model.save(folder)
            *encoders, _, forest = model.stages
            scored_df = predict(
                forest, PipelineModel(encoders).transform(examples), POOLED_FEATURES
            )
        else:
            scored_df = examples.withColumn("prediction", lit(None))
        result_df = scored_df.withColumns(
            {
                "split": split_name(~is_held_out),
                "prediction": col("prediction").cast("int"),
            }
        )
        return publish(result_df.select(*_SITE_SCORE_COLUMNS), f"{out_dir}/scored")
