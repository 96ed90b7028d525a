"""Path parts of object-store URIs, as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def object_key(path: Column) -> Column:
    """The path without scheme and bucket: the text after the third '/'."""
    return F.regexp_extract(path, r"(?s)\A(?:[^/]*/){3}(.*)\z", 1)


def bucket(path: Column) -> Column:
    """The bucket (authority) of a scheme://bucket/key URI."""
    return F.regexp_extract(path, r"(?s)\A[^/]*//([^/]*)", 1)


def folder(path: Column) -> Column:
    """The path up to and including its last '/'."""
    return F.regexp_extract(path, r"(?s)\A(.*/)", 1)
