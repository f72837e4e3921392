"""Streaming validation and refund risk scoring of uploaded order files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import row_count
from shelfloom.ml.refunds import RISK_LEVELS, load_scoring_model, rate_refund_risk
from shelfloom.sources import order_files, schemas
from shelfloom.sources.output import Output
from shelfloom.sources.tables import Tables
from shelfloom.streaming.runner import FILES_PER_BATCH, catch_up, read_arrivals
from shelfloom.streaming.upsert_table import UpsertTable

RECORDS_SCHEMA = """
    upload_id bigint, record_no int, order_id string, gross double, paid double, order_hour int,
    is_weekend int, delay_hours double, gross_band int, probability double, risk_level string"""
FILES_SCHEMA = """
    upload_id bigint, is_accepted int, records bigint, high_risk bigint, mid_risk bigint,
    low_risk bigint, max_probability double"""


def summarize_files(uploads: DataFrame, scored: DataFrame) -> DataFrame:
    """Return record counts by risk level for each uploaded file, including rejected files."""
    levels = dict(zip(("low_risk", "mid_risk", "high_risk"), RISK_LEVELS.labels))
    risk_stats = scored.groupBy("upload_id").agg(
        row_count("records"),
        *[
            F.count_if(F.col("risk_level") == level).alias(name)
            for name, level in levels.items()
        ],
        F.max("probability").alias("max_probability"),
    )
    files = order_files.validate_files(uploads).select("upload_id", "is_accepted")
    return files.join(risk_stats, "upload_id", "left").fillna(0, ["records", *levels])


def stream_upload_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score the records in newly uploaded order files and return a summary of every file so far.

    If ``model_dir`` is not set, the first run trains a refund model and later runs reuse it.
    """
    out = Output(spark, out_dir)
    job_out = Output(spark, out.path("upload_scoring"))
    models = load_scoring_model(Tables(spark, data_dir), job_out, model_dir)
    records = UpsertTable(
        spark, job_out.path("records"), ["upload_id", "record_no"], RECORDS_SCHEMA
    )
    files = UpsertTable(spark, job_out.path("files"), ["upload_id"], FILES_SCHEMA)

    def process_batch(uploads: DataFrame, version: int) -> None:
        scored = rate_refund_risk(order_files.read_records(uploads), models)
        files.upsert(summarize_files(uploads, records.upsert(scored, version)), version)

    upload_stream = read_arrivals(
        spark, data_dir, schemas.ORDER_UPLOADS, files_per_batch
    )
    catch_up(upload_stream, out.path("checkpoints/upload_scoring"), process_batch)
    return files.read()
