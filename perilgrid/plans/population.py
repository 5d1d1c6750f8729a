"""Build the population grid from a raster and aggregate it per cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.functions.hexgrid import FINE
from perilgrid.functions.numbers import is_non_negative, nan_to_null
from perilgrid.functions.sphere import on_globe
from perilgrid.operators.cells import with_cell
from perilgrid.operators.standard_cells import with_h3_cells


def _filter_valid_pixels(pixels: DataFrame) -> DataFrame:
    return pixels.filter(on_globe() & is_non_negative(F.col("population")))


def _sum_pixels(pixels: DataFrame, cell_column: str) -> DataFrame:
    return pixels.groupBy(cell_column, "year").agg(
        F.sum("population").alias("population"), F.count("*").alias("pixel_count")
    )


def grid_pixels(pixels: DataFrame) -> DataFrame:
    """Sum population per fine cell and year from a raster given as pixel centres.

    Each pixel is assigned entirely to the cell containing its centre, so yearly totals are
    preserved. Pixels with invalid coordinates or no-data values are skipped.
    """
    cells = _sum_pixels(
        with_cell(_filter_valid_pixels(pixels), FINE, FINE.id_column), FINE.id_column
    )
    return cells.withColumn(FINE.id_column, F.col(FINE.id_column).cast("string"))


def grid_pixels_on_h3(pixels: DataFrame, resolution: int = 7) -> DataFrame:
    """Like :func:`grid_pixels`, but per standard H3 cell."""
    return _sum_pixels(
        with_h3_cells(_filter_valid_pixels(pixels), [resolution]), f"h3_res{resolution}"
    )


def totals_by_cell(population: DataFrame, year: int) -> DataFrame:
    """Sum population per cell id over all years and for ``year``. Malformed ids are included."""
    cleaned_population = nan_to_null(F.col("population"))
    return population.groupBy(FINE.id_column).agg(
        F.sum(cleaned_population).alias("pop_in_cell"),
        F.sum(F.when(F.col("year") == year, cleaned_population)).alias("pop_in_year"),
        F.count("*").alias("row_count"),
    )


def populated_cells(population: DataFrame, year: int | None = None) -> DataFrame:
    """Sum ``population`` per well-formed ``cell``, giving null if all its values are null or NaN.

    If ``year`` is omitted, each cell is summed across all years.
    """
    if year is not None:
        population = population.filter(F.col("year") == year)
    return (
        population.groupBy(FINE.parse(F.col(FINE.id_column)).alias("cell"))
        .agg(F.sum(nan_to_null(F.col("population"))).alias("population"))
        .dropna(subset="cell")
    )
