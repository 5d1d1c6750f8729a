"""Linear regression that returns its prediction as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Light L2 regularisation keeps the fit stable on very few or collinear examples.
_RIDGE = 1e-3


def fit_linear(examples: DataFrame, inputs: Sequence[Column], target: Column) -> Column:
    """Fit ``target`` to finite, non-null inputs in one distributed pass; return the prediction.

    If ``examples`` is empty the prediction is 0, so a correction model becomes a no-op.
    """
    features = array_to_vector(F.array(*inputs))
    training_df = examples.select(features.alias("features"), target.alias("label"))
    if examples.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(solver="normal", regParam=_RIDGE).fit(training_df)
    terms = (
        feature * float(weight) for feature, weight in zip(inputs, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
