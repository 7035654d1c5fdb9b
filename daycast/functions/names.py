"""Canonical station names.

Two written names are variants of one station when they agree after Unicode
NFC normalisation, removal of leading and trailing white space, and case
folding. Spark SQL has no Unicode normaliser, so this is a small Arrow-batched
helper; callers apply it to distinct names only, after a hash aggregation,
which keeps the Python work proportional to the number of names rather than
the number of reports.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDFs that use it, so Python workers run
# them even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def canonical_name(name: str) -> str:
    return unicodedata.normalize("NFC", name).strip().casefold()


@F.pandas_udf(T.StringType())
def canonical_name_udf(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else canonical_name(s))
