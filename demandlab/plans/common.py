"""Shared helpers of the jobs: inputs, universes and storage locations."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from demandlab.config import RunConfig
from demandlab.operators import universe as uni
from demandlab.session import content_version, path_exists, shared_path
from demandlab.sources.schemas import TABLES
from demandlab.sources.tables import Inputs

DEFAULT = RunConfig()

# Day offsets of a default multi-day build: yesterday and the week before it.
HISTORY_OFFSETS = range(1, 9)
# Day offsets of the training days of a default model run.
TRAINING_OFFSETS = range(2, 9)
# Day offsets covering the whole event span before the default run date.
SPAN_OFFSETS = range(1, 93)


def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


def training_items(tables: Inputs) -> DataFrame:
    return uni.training_items(tables.products(), tables.brands(), tables.product_types())


def scoring_items(tables: Inputs) -> DataFrame:
    return uni.scoring_items(tables.price_targets(), tables.products(), tables.brands(),
                             tables.product_types())


def materialized(frame: DataFrame) -> DataFrame:
    """The frame written once to the shared checkpoint folder and read back.

    For inputs of operators that make several passes (balancing, exact
    medians, imputation): each pass then reads the stored rows instead of
    re-running the feature plan and its scans of the raw tables, and the
    cut lineage means a lost executor recomputes nothing upstream.
    """
    return frame.checkpoint(eager=True)


def yesterday(cfg: RunConfig = DEFAULT) -> dt.date:
    return cfg.snapshot(1)


def store(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Location of a stored table below the session's shared folder.

    Tables built from different input folders live apart, keyed by a short
    digest of the folder path.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return shared_path(spark, "demandlab", tag, *parts)


def run_name(cfg: RunConfig) -> str:
    """A folder name for what a run makes: its date and every other parameter that its results depend on."""
    return f"{cfg.run_date.isoformat()}-n{cfg.n}-sale{cfg.sale_code}-seed{cfg.seed}"


def input_version(spark: SparkSession, data_dir: str) -> str:
    """A short digest that changes when an input table is replaced or grows.

    Models and results that are kept from session to session are stored under
    it, so new data under an old path never meets what was made from the old.
    """
    tables = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in sorted(TABLES)]
    found = [content_version(spark, path) for path in tables if path_exists(spark, path)]
    return hashlib.sha1(" ".join(found).encode()).hexdigest()[:12]
