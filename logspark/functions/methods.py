"""One-letter codes the request table uses for HTTP methods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP method -> stored code; matching is case-sensitive and any other method has no code
METHOD_CODES = {"GET": "G", "POST": "P", "HEAD": "H", "PUT": "p", "OPTIONS": "O"}


def encode_method(method: Column) -> Column:
    """Stored code of an HTTP method, NULL for methods the table cannot hold."""
    expr = None
    for name, code in METHOD_CODES.items():
        expr = F.when(method == name, code) if expr is None else expr.when(method == name, code)
    return expr
