"""Profile the JSON keys and types in the raw files to detect schema drift."""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.functions.strict_json import is_json_object
from kerbclock.shipping import ship_library
from kerbclock.sources.raw_folder import json_files

# Maps a value's first character to its JSON type. Any other character starts a number.
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*"'
# Matches an optional key followed by a scalar value, a bracket or a brace.
_TOKEN_PATTERN = re.compile(
    rf"[\s,]*(?:({_STRING_PATTERN})\s*:\s*)?({_STRING_PATTERN}|[][{{}}]|[\w.+-]+)"
)


def _iter_json_paths(content: str) -> Iterator[tuple[str, str]]:
    """Yield the path and type of each value in a valid JSON object.

    Uses an explicit stack to avoid recursion.
    """
    path_stack = ["$"]
    for key, value in _TOKEN_PATTERN.findall(content.strip())[1:]:
        if value in "]}":
            path_stack.pop()
            continue
        name = (
            json.loads(key).encode(errors="replace").decode()
            if "\\" in key
            else key[1:-1]
        )
        path = f"{path_stack[-1]}.{name}" if key else f"{path_stack[-1]}[]"
        yield path, _JSON_TYPES.get(value[0], "number")
        if value in "[{":
            path_stack.append(path)


def profile_payloads(files: DataFrame) -> DataFrame:
    """Compute occurrence counts, file counts and first/last seen times per JSON path and type.

    Built-in functions can't handle arbitrary nesting, so valid files are traversed in a pandas UDF.
    """
    ship_library(files.sparkSession)

    @F.pandas_udf(
        "array<struct<json_path string, json_type string, occurrences bigint>>"
    )
    def count_paths(contents: pd.Series) -> pd.Series:
        return contents.map(
            lambda text: [
                (*path_and_type, n)
                for path_and_type, n in Counter(_iter_json_paths(text)).items()
            ]
        )

    return (
        json_files(files)
        .where(is_json_object("content"))
        .select("modified_at", F.inline(count_paths(F.make_valid_utf8("content"))))
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
