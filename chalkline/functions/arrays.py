"""Array column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(expr: Column) -> Column:
    """Prevent re-evaluation of an expensive expression that is both filtered on and selected.

    Predicate pushdown would inline a plain expression into the filter and evaluate it again, but
    cannot inline a generator's output. Use the result directly in ``select`` or ``withColumn``.
    """
    return explode(array(expr))
