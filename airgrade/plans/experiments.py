"""Experiments to diagnose and reduce overfitting in the risk band random forests."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce
from itertools import accumulate, product

from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    last_day,
    lit,
    struct,
    try_divide,
    when,
)

from airgrade.concurrency import run_in_parallel
from airgrade.functions.clock import has_valid_date_and_hour, month_start
from airgrade.functions.draws import split_name, uniform_draw
from airgrade.layout import BANDS, FEATURES, FLAGS, READINGS, SEED, SITES, TRAIN_RATE
from airgrade.models.features import (
    LABELS,
    build_archive_examples,
    has_features,
    build_observed_examples,
)
from airgrade.models.forests import (
    DEEP,
    SHALLOW,
    Forest,
    fit_model,
    fit_per_target,
    build_forest_estimator,
    to_labelled_vectors,
    predict,
)
from airgrade.models.site_forests import SiteForests
from airgrade.models.training_set import get_nonempty_label_columns, training_set
from airgrade.models.tuning import backward_elimination, with_folds
from airgrade.operators import evaluation, series
from airgrade.operators.cleaning import date_parts
from airgrade.operators.imputation import fill_constant, fill_with_means, fit_means
from airgrade.operators.sampling import fit_fractions, fraction_of_stratum
from airgrade.operators.sites import unpivot_sites
from airgrade.operators.versions import HOUR_KEY, get_latest_site_hours
from airgrade.sources.store import (
    new_version,
    publish,
    read_published,
    create_literal_df,
)
from airgrade.sources.tables import read_table, ensure_min_partitions
from airgrade.sources.workspace import (
    materialize,
    new_shared_path,
    eager_shuffle_cleanup,
)

RECENT_LAGS = (1, 2, 3)
TRAINING_SIZES_PCT = (5, 10, 20, 40, 80)
# Each trial fits two forests in parallel, so two concurrent trials saturate the cluster.
_TRIALS_AT_ONCE = 2

_ELIMINATION_SCHEMA = """
    site string, step int, dropped_feature string, n_features int, features string,
    cv_f1 double, chosen boolean
"""
_BACKTEST_SCHEMA = """
    row_id bigint, site string, month_start date, n_train bigint, label int, prediction int
"""


def _train_draw() -> Column:
    return uniform_draw(["row_id"], "train")


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def compare_split_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-band recall for share-weighted and uniform 80% sampling on the same holdout."""
    examples, means = build_archive_examples(
        read_table(spark, data_dir, "hourly_readings")
    )
    is_holdout = _train_draw() >= TRAIN_RATE
    stratum_fraction = fraction_of_stratum(fit_fractions(examples, rate=1.0))
    train_filters = {
        "flat": ~is_holdout,
        "share": ~is_holdout
        & (uniform_draw(["row_id"], "thinning") < stratum_fraction),
    }

    def build_band_metrics(mode: str, band: int) -> Column:
        in_band = col("label") == band
        n_holdout = count_if(in_band & is_holdout)
        n_true_positives = count_if(in_band & evaluation.is_correct())
        return struct(
            lit(mode).alias("split_mode"),
            lit(band).alias("band"),
            count_if(in_band).alias("n_rows"),
            count_if(in_band & train_filters[mode]).alias("n_train"),
            n_holdout.alias("n_holdout"),
            try_divide(n_true_positives, n_holdout).alias("band_recall"),
        )

    def evaluate_split_mode(mode: str) -> DataFrame:
        forests = SiteForests.fit(examples.filter(train_filters[mode]), means, DEEP)
        scored = forests.score(
            ensure_min_partitions(examples.filter(is_holdout)), ["row_id", "stratum"]
        )
        non_holdout = unpivot_sites(
            examples.filter(~is_holdout), ["row_id", "stratum"], ["band"]
        )
        return materialize(
            scored.unionByName(
                non_holdout.withColumnRenamed("band", "label"), allowMissingColumns=True
            )
            .groupBy("site")
            .agg(
                array(*[build_band_metrics(mode, band) for band in BANDS]).alias(
                    "bands"
                )
            )
            .select("site", inline("bands"))
        )

    return _union(
        run_in_parallel(
            spark, evaluate_split_mode, train_filters, _TRIALS_AT_ONCE
        ).values()
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure accuracy for five nested training sets to see if more data reduces overfitting."""
    examples, means = build_archive_examples(
        read_table(spark, data_dir, "hourly_readings")
    )
    n_rows = examples.count()
    is_holdout = _train_draw() >= TRAIN_RATE
    correct = evaluation.is_correct().cast("int")

    def evaluate_train_size(train_pct: int) -> DataFrame:
        is_train = _train_draw() < train_pct / 100
        forests = SiteForests.fit(examples.filter(is_train), means, DEEP)
        scored = forests.score(
            ensure_min_partitions(examples.filter(is_train | is_holdout)), ["row_id"]
        )
        metrics = scored.groupBy("site").agg(
            lit(train_pct).alias("train_pct"),
            lit(n_rows).cast("long").alias("n_rows"),
            count_if(is_train).alias("n_train"),
            count_if(is_holdout).alias("n_holdout"),
            avg(when(is_train, correct)).alias("train_accuracy"),
            avg(when(is_holdout, correct)).alias("holdout_accuracy"),
        )
        return materialize(metrics)

    sizes_desc = reversed(TRAINING_SIZES_PCT)
    return _union(
        run_in_parallel(
            spark, evaluate_train_size, sizes_desc, _TRIALS_AT_ONCE
        ).values()
    )


def forest_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline forest with one that adds three lagged readings as features."""
    archive = read_table(spark, data_dir, "hourly_readings")
    means = fit_means(archive, READINGS)
    shared_columns = ["row_id", "obs_date", "obs_time", *READINGS, *FLAGS]
    lags = series.lag_columns(RECENT_LAGS)
    site_hours = get_latest_site_hours(archive, ["co", "co_8h"], shared_columns)
    lagged = series.banded_hours(
        series.with_windows(site_hours, lags, back=max(RECENT_LAGS))
    )
    with eager_shuffle_cleanup(spark):
        examples = materialize(
            date_parts(fill_constant(lagged)).select(
                "row_id", "site", "band", *FEATURES, *lags
            )
        )
    feature_sets = {"base": FEATURES, "history": (*FEATURES, *lags)}
    is_train = _train_draw() < TRAIN_RATE

    def compare_feature_sets(site: str) -> DataFrame:
        fill_values = {**means, **dict.fromkeys(lags, means[f"co_{site}"])}
        # A column with no values has no mean. Zero is safe: trees never split on a constant.
        fill_values = {name: mean or 0.0 for name, mean in fill_values.items()}
        site_examples = fill_with_means(
            examples.filter(col("site") == site), fill_values
        )

        def fit(name: str) -> Forest | None:
            forests = fit_per_target(
                site_examples.filter(is_train), ["band"], DEEP, feature_sets[name]
            )
            return forests.get("band")

        scored = ensure_min_partitions(site_examples)
        for name, forest in run_in_parallel(spark, fit, feature_sets).items():
            scored = predict(forest, scored, feature_sets[name], suffix=f"_{name}")
        result = scored.select(
            "row_id",
            "site",
            split_name(is_train).alias("split"),
            col("band").alias("label"),
            *[
                col(f"prediction_{name}").alias(f"{name}_prediction")
                for name in feature_sets
            ],
        )
        return materialize(result)

    return _union(
        run_in_parallel(spark, compare_feature_sets, SITES, _TRIALS_AT_ONCE).values()
    )


def _family_metrics(scored: DataFrame, families: Iterable[str]) -> DataFrame:
    prediction_columns = [
        col(f"{family}_prediction").alias(family) for family in families
    ]
    predictions = scored.unpivot(
        ["site", "split", "label"], prediction_columns, "model", "prediction"
    )
    keys = ["site", "model", "split"]
    metrics = evaluation.model_metrics(
        evaluation.confusion_counts(predictions, keys), keys
    )
    aggregations = [
        F.max(when(col("split") == split, col(metric))).alias(f"{split}_{metric}")
        for split, metric in [
            ("train", "accuracy"),
            ("holdout", "accuracy"),
            ("holdout", "f1"),
        ]
    ]
    return metrics.groupBy("site", "model").agg(*aggregations)


def compare_model_families(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the random forest with cheaper decision tree and logistic regression baselines.

    All versions of an hour are assigned to the same split. Predictions are written to ``scored``,
    and each model's accuracies and holdout F1 to ``metrics``.
    """
    out_dir = out_dir or new_shared_path(spark, "model-families")
    archive = read_table(spark, data_dir, "hourly_readings")
    is_train = uniform_draw(HOUR_KEY, "train") < TRAIN_RATE
    examples = (
        build_observed_examples(
            archive.filter(has_valid_date_and_hour()), fit_means(archive, READINGS)
        )
        .filter(has_features())
        .select("row_id", split_name(is_train).alias("split"), *FEATURES, *LABELS)
    )
    estimators = {
        "forest": build_forest_estimator(DEEP),
        "tree": DecisionTreeClassifier(maxDepth=DEEP.max_depth, seed=SEED),
        "linear": LogisticRegression(family="multinomial", regParam=1e-4, tol=1e-4),
    }
    with training_set(examples.filter(col("split") == "train"), LABELS) as train:

        def fit(trial: tuple[str, str]) -> Model:
            family, label = trial
            return fit_model(
                estimators[family].copy(), to_labelled_vectors(train, label)
            )

        models = run_in_parallel(
            spark, fit, product(estimators, get_nonempty_label_columns(train, LABELS))
        )

    wide_df = ensure_min_partitions(examples)
    for family, site in product(estimators, SITES):
        wide_df = predict(
            models.get((family, f"band_{site}")), wide_df, suffix=f"_{family}_{site}"
        )
    renames = {f"prediction_{family}": f"{family}_prediction" for family in estimators}
    long_df = unpivot_sites(wide_df, ["row_id", "split"], ["band", *renames]).dropna(
        subset="band"
    )
    long_df = long_df.select("row_id", "site", "split", "band", *renames)
    scored = publish(
        long_df.withColumnsRenamed({"band": "label", **renames}), f"{out_dir}/scored"
    )
    publish(_family_metrics(scored, estimators), f"{out_dir}/metrics")
    return scored


def eliminate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward feature elimination for each site until cross-validated F1 decreases.

    Returns one row per site and step; ``chosen`` marks the smallest feature set with the best F1.
    """
    examples, _ = build_archive_examples(read_table(spark, data_dir, "hourly_readings"))
    rows = []
    for site, steps in backward_elimination(with_folds(examples, ["row_id"])).items():
        best_step = max(reversed(steps), key=lambda step: step.cv_f1)
        for index, (features, dropped, cv_f1) in enumerate(steps):
            is_best = features == best_step.features
            rows.append(
                (
                    site,
                    index,
                    dropped,
                    len(features),
                    ",".join(features),
                    cv_f1,
                    is_best,
                )
            )
    return create_literal_df(spark, rows, _ELIMINATION_SCHEMA)


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each month with models trained on all preceding months (an expanding window).

    Predictions are written to ``scored``, and accuracy and F1 per site and month to ``metrics``.
    """
    out_dir = out_dir or new_shared_path(spark, "backtest")
    examples, means = build_archive_examples(
        read_table(spark, data_dir, "hourly_readings")
    )
    monthly_counts = dict(
        sorted(examples.groupBy(month_start("obs_date")).count().collect())
    )
    train_counts = dict(
        zip(list(monthly_counts)[1:], accumulate(monthly_counts.values()))
    )
    obs_date = col("obs_date")

    with new_version(spark, f"{out_dir}/scored") as version_dir:

        def backtest_month(start: date) -> None:
            forests = SiteForests.fit(examples.filter(obs_date < start), means, SHALLOW)
            holdout = examples.filter(obs_date.between(start, last_day(lit(start))))
            scored = forests.score(ensure_min_partitions(holdout), ["row_id"])
            result = scored.withColumn("n_train", lit(train_counts[start]).cast("long"))
            result.write.parquet(f"{version_dir}/month_start={start}")

        run_in_parallel(spark, backtest_month, reversed(train_counts), _TRIALS_AT_ONCE)

    scored = read_published(spark, f"{out_dir}/scored", _BACKTEST_SCHEMA)
    keys = ["site", "month_start"]
    metrics = evaluation.model_metrics(evaluation.confusion_counts(scored, keys), keys)
    publish(metrics.select(*keys, "n", "accuracy", "f1"), f"{out_dir}/metrics")
    return scored
