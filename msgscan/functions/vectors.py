"""Lookup arrays for use with MLlib sparse vectors."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a large array literal that is sent to the JVM in a single call and parsed once during query planning."""
    return from_json(
        lit(json.dumps(values, ensure_ascii=False, default=str)),
        f"array<{element_type}>",
    )
