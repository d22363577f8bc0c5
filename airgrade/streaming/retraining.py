"""Streaming scoring with champion/challenger retraining as labelled hours accumulate."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from airgrade.functions.draws import uniform_draw
from airgrade.layout import AVERAGES, NOTES, READINGS, SITES, TRAIN_RATE
from airgrade.models.features import has_features, build_observed_examples
from airgrade.models.forests import SHALLOW, ForestSize, should_fit_from_counts
from airgrade.models.site_forests import SiteForests
from airgrade.operators import evaluation
from airgrade.operators.cleaning import accepted, validate_staged_rows
from airgrade.operators.imputation import fit_means
from airgrade.operators.versions import (
    archive_versions,
    merge_versions,
    staged_versions,
)
from airgrade.sources.backfill import replay
from airgrade.sources.store import (
    DailyTable,
    append_batch_if_absent,
    has_batch,
    read_all_batches,
    read_batch,
    read_batches,
    create_literal_df,
)
from airgrade.sources.tables import read_table
from airgrade.sources.workspace import new_shared_path
from airgrade.streaming.runner import start
from airgrade.streaming.scoring import classify_staged, clean_and_store_batch

# A model's ID is the last batch it was trained on. The initial model uses only the archive.
ARCHIVE_MODEL_ID = -1

DECISIONS_SCHEMA = """
    batch_id bigint, site string, n_train bigint, n_validation bigint,
    serving_model bigint, serving_f1 double, challenger_f1 double, swapped boolean
"""
_RETRAINING_STATE_SCHEMA = (
    "serving array<bigint>, last_fit bigint, n_train bigint, n_new bigint"
)


class _RetrainingState(NamedTuple):
    """Serving model per site, the last fit's batch ID and label count, and the new label count."""

    serving: list[int]
    last_fit: int
    n_train: int
    n_new: int = 0


def is_validation_day() -> Column:
    """Return a predicate for the fixed 20 percent of pair-days held out from training.

    The split is by whole day because the 8-hour windows of neighbouring hours overlap.
    """
    return uniform_draw(["pair_id", "obs_date"], "validation") >= TRAIN_RATE


def read_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the promotion decisions, one row per challenger evaluation and site letter."""
    return read_all_batches(spark, f"{out_dir}/decisions", DECISIONS_SCHEMA)


def _compute_site_metrics(scored_df: DataFrame) -> dict[str, Row]:
    """Compute metrics per site letter, ignoring unlabelled rows."""
    counts = evaluation.confusion_counts(scored_df.dropna(subset="label"), ["site"])
    return {
        row.site: row for row in evaluation.model_metrics(counts, ["site"]).collect()
    }


@dataclass
class RetrainingScorer:
    """Scores batches of staged rows and retrains. Every step is safe to replay after a restart.

    Each batch is scored before it is used for training, initially by forests fitted only on the
    archive; a site without a forest gets null predictions. Once the new labels reach ``min_growth``
    times the last fit's label count, they are upserted into the ``hours`` table and a challenger is
    fitted on it. Other batches therefore read no history, and retraining becomes less frequent as
    the history grows. The challenger is promoted for a site if it improves weighted F1 on that
    site's new validation days by more than ``min_gain``.
    """

    data_dir: str
    out_dir: str
    size: ForestSize = SHALLOW
    min_growth: float = 0.05
    min_gain: float = 0.0
    _loaded: dict[int, SiteForests] = field(
        default_factory=dict, init=False, repr=False
    )

    def start(
        self, staged_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Write ``staged``, ``predictions``, ``models`` and ``decisions`` from a stream."""
        writer = staged_df.writeStream.foreachBatch(self.process)
        return start(writer, self.out_dir, "retraining", interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store and score one batch, then train and evaluate a challenger if retraining is due."""
        spark = batch_df.sparkSession
        state = self._standing(spark, batch_id - 1)
        cleaned_df = clean_and_store_batch(batch_df, self.out_dir, batch_id)
        append_batch_if_absent(
            self._score(cleaned_df, state), f"{self.out_dir}/predictions", batch_id
        )

        n_new = state.n_new + sum(cleaned_df.agg(*map(count, AVERAGES)).first())
        if n_new and n_new >= self.min_growth * state.n_train:
            decisions = sorted(self._hold_contest(batch_df, batch_id, state).collect())
            serving_ids = [
                batch_id if row.swapped else row.serving_model for row in decisions
            ]
            state = _RetrainingState(
                serving_ids, batch_id, sum(row.n_train for row in decisions)
            )
        else:
            state = state._replace(n_new=n_new)
        self._record(spark, state, batch_id)

    def _record(
        self, spark: SparkSession, state: _RetrainingState, batch_id: int
    ) -> None:
        state_df = create_literal_df(spark, [state], _RETRAINING_STATE_SCHEMA)
        append_batch_if_absent(state_df, f"{self.out_dir}/standings", batch_id)

    def _standing(self, spark: SparkSession, batch_id: int) -> _RetrainingState:
        path = f"{self.out_dir}/standings"
        if batch_id == ARCHIVE_MODEL_ID and not has_batch(spark, path, batch_id):
            archive_df = read_table(spark, self.data_dir, "hourly_readings")
            forests, n_train = self._fit(archive_versions(archive_df))
            self._save(spark, forests, batch_id)
            initial_state = _RetrainingState(
                [batch_id] * len(SITES), batch_id, sum(n_train)
            )
            self._record(spark, initial_state, batch_id)
        return _RetrainingState(
            *read_batch(spark, path, batch_id, _RETRAINING_STATE_SCHEMA).first()
        )

    def _model_path(self, model_id: int) -> str:
        return f"{self.out_dir}/models/{model_id}"

    def _save(self, spark: SparkSession, forests: SiteForests, model_id: int) -> None:
        forests.save(spark, self._model_path(model_id))
        self._loaded[model_id] = forests

    def _score(self, cleaned_df: DataFrame, state: _RetrainingState) -> DataFrame:
        """Score each site with its serving model and record the model ID in ``model``."""
        spark = cleaned_df.sparkSession
        self._loaded = {
            model_id: self._loaded.get(model_id)
            or SiteForests.load(spark, self._model_path(model_id))
            for model_id in set(state.serving)
        }
        site_dfs = []
        for site, model_id in zip(SITES, state.serving):
            model = self._loaded[model_id]
            site_model = replace(
                model, forests={s: f for s, f in model.forests.items() if s == site}
            )
            scored_df = classify_staged(site_model, cleaned_df).filter(
                col("site") == site
            )
            site_dfs.append(scored_df.withColumn("model", lit(model_id).cast("long")))
        return reduce(DataFrame.unionByName, site_dfs)

    def _fit(self, versions: DataFrame) -> tuple[SiteForests, Row]:
        """Upsert new versions into ``hours``, fit on the full table, and count labels per site."""
        table = DailyTable(versions.sparkSession, f"{self.out_dir}/hours")
        versions = versions.filter(~is_validation_day()).drop(*NOTES)
        # A full merge is cheap for a small table and preserves the stored row order.
        is_large = should_fit_from_counts(table.read(versions.schema).count())
        table.upsert(versions, merge_versions, by=["pair_id"] if is_large else ())
        history_df = table.read(versions.schema)
        means = fit_means(history_df, READINGS)
        train_df = build_observed_examples(history_df, means).filter(
            has_features(READINGS)
        )
        n_train = train_df.agg(
            *[count(f"band_{site}").alias(site) for site in SITES]
        ).first()
        return SiteForests.fit(train_df, means, self.size), n_train

    def _hold_contest(
        self, batch_df: DataFrame, batch_id: int, state: _RetrainingState
    ) -> DataFrame:
        """Train and evaluate a challenger, and return the promotion decision for each site.

        Writing the decision commits the promotion, so the model must be saved first.
        """
        spark = batch_df.sparkSession
        path = f"{self.out_dir}/decisions"
        if has_batch(spark, path, batch_id):
            return read_batch(spark, path, batch_id, DECISIONS_SCHEMA)
        new_batch_ids = range(state.last_fit + 1, batch_id + 1)
        schema = validate_staged_rows(batch_df).schema
        new_df = accepted(
            read_batches(spark, f"{self.out_dir}/staged", new_batch_ids, schema)
        )
        challenger, n_train = self._fit(staged_versions(new_df))
        validation_df = new_df.filter(is_validation_day())
        serving_metrics = _compute_site_metrics(self._score(validation_df, state))
        challenger_metrics = _compute_site_metrics(
            classify_staged(challenger, validation_df)
        )

        empty_metrics = Row(n=0, f1=None)
        decisions = []
        for site, model_id in zip(SITES, state.serving):
            baseline = serving_metrics.get(site, empty_metrics)
            candidate = challenger_metrics.get(site, empty_metrics)
            is_first_model = (
                site in challenger.forests
                and site not in self._loaded[model_id].forests
            )
            should_promote = is_first_model or (
                candidate.n > 0 and candidate.f1 - baseline.f1 > self.min_gain
            )
            decisions.append(
                (
                    batch_id,
                    site,
                    n_train[site],
                    candidate.n,
                    model_id,
                    baseline.f1,
                    candidate.f1,
                    should_promote,
                )
            )
        if any(should_promote for *_, should_promote in decisions):
            self._save(spark, challenger, batch_id)
        return append_batch_if_absent(
            create_literal_df(spark, decisions, DECISIONS_SCHEMA), path, batch_id
        )


def stream_retrain_and_swap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Score staged rows in arrival order, retrain as labels accumulate and promote better models.

    Returns one row per challenger evaluation and site letter, with both F1 scores and the decision.
    """
    scorer = RetrainingScorer(data_dir, out_dir or new_shared_path(spark, "retraining"))
    source_df = read_table(spark, data_dir, "staged_rows")
    for staged_df in replay(
        source_df, "staged_id", "received_at", deliveries, f"{scorer.out_dir}/feed"
    ):
        scorer.start(staged_df).awaitTermination()
    return read_decisions(spark, scorer.out_dir)
