"""Column expressions for label normalisation and multi-column checks."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collate,
    concat_ws,
    lit,
    lower,
    nullif,
    reflect,
    regexp_replace,
    trim,
    when,
)


def lower_case(label: Column) -> Column:
    """Convert to lowercase using the Unicode root locale, regardless of the executor locale."""
    return lower(collate(label, "UNICODE")).cast("string")


def fold_label(label: Column) -> Column:
    """Normalise a label's case, spacing and Unicode composition (NFC) for comparison."""
    # Spark has no NFC function, but it ships ICU for its collations.
    nfc_label = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), label, lit(False)
    )
    return regexp_replace(
        trim(lower_case(when(label.isNotNull(), nfc_label))), " +", " "
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of true conditions in mapping order; null if none match."""
    names = (when(condition, name) for name, condition in conditions.items())
    return nullif(concat_ws(",", *names), lit(""))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))
