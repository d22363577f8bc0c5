"""The input tables. Each is a Parquet file or folder named ``<table>.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per delivered CSV file, with its full contents.
    "export_files": """
        file_id bigint, network_id bigint, pair_id bigint, file_name string,
        received_at timestamp_ntz, content string
    """,
    # The archive: one typed row per pair, hour and delivery, neither imputed nor deduplicated.
    "hourly_readings": """
        row_id bigint, network_id bigint, pair_id bigint, obs_date date, obs_time int,
        co_a double, co_8h_a double, flag_a int, note_a string,
        co_b double, co_8h_b double, flag_b int, note_b string, loaded_at timestamp_ntz
    """,
    # Newly delivered rows, split into fields but still raw strings.
    "staged_rows": """
        staged_id bigint, network_id bigint, pair_id bigint, obs_date string, obs_time string,
        co_a string, co_8h_a string, flag_a string, note_a string,
        co_b string, co_8h_b string, flag_b string, note_b string, received_at timestamp_ntz
    """,
    # Live feed from the data loggers: messages may be duplicated, corrected or late.
    "live_readings": """
        message_id bigint, network_id bigint, pair_id bigint, site string,
        observed_at timestamp_ntz, co double, flag int, note string, arrived_at timestamp_ntz
    """,
    # Predictions from previous model runs. Rows with the same log_id are duplicates.
    "prediction_log": """
        log_id bigint, run_id bigint, pair_id bigint, site string, obs_date date, obs_time int,
        split string, label int, prediction int, probability array<double>
    """,
    "site_pairs": """
        pair_id bigint, network_id bigint,
        name_a string, setting_a string, name_b string, setting_b string
    """,
    "networks": "network_id bigint, network_name string, band_edges array<double>",
    "model_runs": "run_id bigint, num_trees int, max_depth int, trained_at timestamp_ntz",
}

# Maximum files per micro-batch, so that a stream processes a large backlog incrementally.
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table in place: existing files first, then new files as they arrive."""
    # A plain streaming source path must be a folder; a glob can also match a single file.
    return stream_folder(spark, f"{data_dir}/{{{table_name}.parquet}}", table_name)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions before expensive per-row work; otherwise a no-op."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df
