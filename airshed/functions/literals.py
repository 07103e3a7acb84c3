"""Literal expressions for large collections."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a possibly nested list or dictionary to a single literal of the given DDL type.

    The value is sent to the JVM as one JSON string, whereas ``lit`` needs a call and a plan node per element.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)
