"""Export the marts as open data in Parquet format."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.session import run_concurrently
from perilgrid.sources.table import Table


def _variants_to_json(df: DataFrame) -> DataFrame:
    """Serialise variant columns to JSON strings, which all Parquet readers and clients support."""
    variant_columns = [
        name for name, spark_type in df.dtypes if spark_type == "variant"
    ]
    return df.withColumns({name: F.to_json(name) for name in variant_columns})


def publish(
    marts: Mapping[str, DataFrame], destination: str, mirrors: Sequence[str] = ()
) -> None:
    """Overwrite each mart's export at ``destination/<name>``, then copy it to every mirror.

    Mirrors are copied from the completed export to keep them consistent with it.
    """

    def export_mart(name: str, df: DataFrame) -> None:
        export_table = Table(spark, destination, name, cluster_by=["event_date"])
        export_table.replace(_variants_to_json(df))
        for mirror in mirrors:
            Table(spark, mirror, name, cluster_by=["event_date"]).replace(
                export_table.read()
            )

    spark = next(iter(marts.values())).sparkSession
    run_concurrently(
        spark, [partial(export_mart, name, df) for name, df in marts.items()]
    )
