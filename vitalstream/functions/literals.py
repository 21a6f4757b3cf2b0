"""Array, map and struct literals for query plans."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: Any, sql_type: str) -> Column:
    """Convert a nested Python value to a single literal that keeps its type even when empty.

    Catalyst parses the JSON once at planning time, whereas ``F.lit`` makes a JVM call per element.
    """
    return from_json(lit(json.dumps(value)), sql_type)
