"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from farebox.schemas import STRING, make_schema

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

END_SENTINEL = "_end_mark"
STRING_ARRAY = ArrayType(STRING)


def with_parsed_json(
    df: DataFrame, json_col: str, schema: StructType | ArrayType, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col`` as a struct or ``STRING_ARRAY``; any other input becomes null.

    Missing or mistyped fields become null without affecting the other fields.

    ``from_json`` alone ignores text after the first value and cannot distinguish a malformed object from an empty
    one. The input is therefore wrapped in an array, followed by its own hash as a sentinel. The input cannot contain
    its own hash, so the sentinel is parsed as the second element only if the input is exactly one complete value.
    """
    sentinel = F.xxhash64(json_col).cast("string")
    elements = F.col(output_col)
    if isinstance(schema, StructType):
        # The parser continues after a syntax error inside a field it reads, so this pass reads no data fields.
        element_type = make_schema(**{END_SENTINEL: STRING})
        prefix = f',{{"{END_SENTINEL}":"'
        suffix = '"}]'
        is_valid = F.get(elements, 0).isNotNull() & (
            F.get(elements, 1)[END_SENTINEL] == sentinel
        )
        document = F.from_json(json_col, schema, STRICT_JSON_OPTIONS)
    else:
        element_type = STRING_ARRAY
        prefix = ',["'
        suffix = '"]]'
        is_valid = F.get(elements, 1) == F.array(sentinel)
        document = F.get(elements, 0)
    envelope = F.concat(F.lit("["), json_col, F.lit(prefix), sentinel, F.lit(suffix))
    # Unpacking with a generator blocks predicate pushdown, which would re-parse the JSON for each filter.
    parsed_value = F.explode_outer(
        F.when((F.size(elements) == 2) & is_valid, F.array(document))
    )
    return df.withColumn(
        output_col, F.from_json(envelope, ArrayType(element_type), STRICT_JSON_OPTIONS)
    ).withColumn(output_col, parsed_value)
