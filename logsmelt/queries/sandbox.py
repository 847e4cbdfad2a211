"""A temporary lake in shared scratch storage, seeded with tables from an extract."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from logsmelt.config import LakeConfig
from logsmelt.lake import Lake
from logsmelt.operators.quality import QualityGateError
from logsmelt.session import run_concurrently
from logsmelt.sources import extract
from logsmelt.sources.landing import write_files
from logsmelt.sources.scratch import create_scratch_folder
from logsmelt.sources.writes import register_external_data

logger = logging.getLogger(__name__)


class PlannedStop(Exception):
    """Raised deliberately during a job to test failure recovery."""


def sandbox_lake(
    spark: SparkSession, data_dir: str, *table_names: str, **config_overrides
) -> Lake:
    """Create a lake containing only the given extract tables. `config_overrides` are passed to `LakeConfig`.

    Stored tables are registered in place, and landing lines are written out as files. Catalog registration is
    disabled by default to avoid replacing the entries of a real lake.
    """
    lake = Lake(
        spark,
        LakeConfig(
            root=create_scratch_folder(spark).path,
            **{"catalog_schema": "", **config_overrides}
        ),
    )
    lake.set_up()
    tables_by_name = {
        extract.BRONZE: lake.bronze,
        extract.SILVER: lake.silver,
        extract.QUARANTINE: lake.quarantine,
    }

    def seed_table(name: str) -> None:
        if name == extract.LANDING_LINES:
            write_files(extract.read(spark, data_dir, name), lake.landing)
        else:
            register_external_data(
                tables_by_name[name], extract.dataset_path(data_dir, name)
            )

    run_concurrently(spark, *[partial(seed_table, name) for name in table_names])
    return lake


@contextmanager
def reporting_gate_failure() -> Iterator[None]:
    """Log and suppress a quality gate failure so that the tables can be inspected after the failed run."""
    try:
        yield
    except QualityGateError as exc:
        logger.error("The run failed. %s", exc)
