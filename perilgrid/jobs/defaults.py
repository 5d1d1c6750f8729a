"""Default settings for jobs. No result depends on the system clock."""

from datetime import datetime

from pyspark.sql import SparkSession

from perilgrid.plans.lake import Lake
from perilgrid.plans.views import Views
from perilgrid.scratch import create_scratch_folder

# Reference time for audit timestamps and relative windows such as "the last seven days".
AS_OF = datetime(2024, 1, 31)

# Boundary between historical and recent data, used for initial loads and model training data.
CUTOFF = datetime(2024, 1, 21)

# Cutoffs for successive runs or batches; a final one processes the remaining data.
CUTOFFS = (CUTOFF, datetime(2024, 1, 28))

# The year for which the population grid has full coverage.
CENSUS_YEAR = 2020


def build_views(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    loaded_before: datetime | None = None,
) -> Views:
    """Build unpersisted views of the layers over an input directory."""
    return Views(spark, data_dir, as_of, loaded_before)


def open_lake(
    spark: SparkSession, out_dir: str | None, database: str | None = None
) -> Lake:
    """Open the lake in ``out_dir``, or create one in a scratch directory if none is given."""
    return Lake(spark, out_dir or create_scratch_folder(spark), database)
