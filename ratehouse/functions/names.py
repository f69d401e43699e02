"""Normalize entity names for comparison."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim


def _normalize_names(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC").str.lower()


def canonical_name(name: Column) -> Column:
    """Normalize ``name`` to lowercase Unicode NFC, trim it and collapse repeated spaces.

    Spark has no Unicode normalization, so this needs a pandas UDF. Apply it to distinct names only.
    """
    return regexp_replace(
        trim(pandas_udf(_normalize_names, "string")(name)), " {2,}", " "
    )
