"""Reader for input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from perilgrid.session import apply_defaults
from perilgrid.sources.schemas import INPUTS, to_ddl


def read_input(
    spark: SparkSession, data_dir: str, table: str, new_columns: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    If ``new_columns`` is set, undeclared columns found in any file are appended to the schema.
    This requires a schema merge, which reads every file footer.
    """
    apply_defaults(spark)
    path, schema = f"{data_dir}/{table}.parquet", INPUTS[table]
    if new_columns:
        inferred = spark.read.option("mergeSchema", True).parquet(path).dtypes
        schema = schema | {
            name: dtype for name, dtype in inferred if name.lower() not in schema
        }
    return spark.read.schema(to_ddl(schema)).parquet(path)
