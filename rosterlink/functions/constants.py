"""Array and map literals built from Python collections."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def collection_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build an array or map literal in one JVM call; `lit` needs several per element."""
    return from_json(lit(json.dumps(value)), data_type)
