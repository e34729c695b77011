"""Arrow-batched helpers for values that Spark SQL cannot express."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Python workers receive these helpers by value, so the package need not be
# installed on executors for the UDF below.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def format_value(v) -> str:
    """Shortest plain decimal that reads back as the same double; NaN is 'NaN'."""
    if v is None or np.isnan(v):
        return "NaN"
    if np.isinf(v):
        return "+Inf" if v > 0 else "-Inf"
    return np.format_float_positional(v, unique=True, trim="-")


def value_label_column(values: Column) -> Column:
    """``format_value`` of each double, vectorised over Arrow batches."""

    @F.pandas_udf("string")
    def _fmt(s: pd.Series) -> pd.Series:
        return s.map(format_value)

    return _fmt(values)
