"""Parse and validate raw catalog deliveries, given as rows of ``(file_name, line_no, line)``.

Spark's CSV reader trims whitespace, strips quotes and tolerates malformed input. Deliveries need
stricter validation and a reason for each rejected line, so lines are validated and split as text.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrant.functions.sql import with_optimizer_barrier, with_expressions
from quadrant.operators.skew import broadcast_or_salt
from quadrant.schemas import SKY, CatalogLayout
from quadrant.sources.workspace import checkpointed

# Patterns for valid fields. Possessive quantifiers keep matching linear on very long lines.
_ID = "[0-9]{1,18}+"
_INTEGER = "[+-]?+[0-9]++"
_NUMBER = "(?:NaN|[+-]?+[0-9]++(?:[.][0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)"
_FIELD_PATTERNS = {"bigint": _ID, "double": f"{_NUMBER}?+", "string": "[^,]*+"}
_VALUE_EXPRESSIONS = {
    "bigint": "bigint(_fields[{}])",
    "double": "get(_numbers, {})",
    "string": "nullif(_fields[{}], '')",
}

_TYPES_NARROW_TO_WIDE = ["int", "bigint", "double", "string"]


def parse_lines(lines: DataFrame, layout: CatalogLayout = SKY) -> DataFrame:
    """Add ``line_status`` and the catalog's columns, which are null unless the status is "ok".

    The other statuses are "blank", "header", "field_count" and "bad_value".
    """
    line = F.col("line")
    patterns = [_FIELD_PATTERNS[dtype] for dtype in layout.types.values()]
    status = (
        F.when(line.rlike(_anchor_pattern(",".join(patterns))), "ok")
        .when(line == "", "blank")
        .when(line == ",".join(layout.columns), "header")
        .when(F.size(F.split(line, ",")) != len(patterns), "field_count")
        .otherwise("bad_value")
    )
    fields = F.when(F.col("line_status") == "ok", F.split(line, ","))
    # Cast the measurements in one transform to keep the generated code small enough to compile.
    double_indices = [
        i for i, dtype in enumerate(layout.types.values()) if dtype == "double"
    ]
    numbers = F.transform(
        "_fields",
        lambda x, i: F.when(i.isin(double_indices) & (x != ""), x.cast("double")),
    )
    columns = enumerate(layout.types.items())
    value_exprs = {
        name: _VALUE_EXPRESSIONS[dtype].format(i) for i, (name, dtype) in columns
    }
    split_lines = (
        lines.select("*", with_optimizer_barrier(status.alias("line_status")))
        .select("*", with_optimizer_barrier(fields.alias("_fields")))
        .select("*", with_optimizer_barrier(numbers.alias("_numbers")))
    )
    return with_expressions(split_lines, value_exprs).drop("_fields", "_numbers")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where("line_status = 'ok'").drop("line", "line_status")


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count non-empty and empty values for each column of each file.

    A file's first line is its header. Repeated headers and lines with a different field count are
    ignored.
    """
    row_number = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    first_lines = lines.withColumn("place", row_number).where("place = 1")
    headers = checkpointed(first_lines.select("file_name", "line"))
    # Headers can be arbitrarily long, so join only their size and digest to the lines.
    size = F.octet_length("line")
    digest = F.sha2("line", 256)
    fingerprints = headers.select(
        "file_name", size.alias("size"), digest.alias("digest")
    )
    joined = broadcast_or_salt(
        lines, fingerprints, ["file_name"], spread_by=["line_no"]
    )
    data_lines = joined.where((size != F.col("size")) | (digest != F.col("digest")))
    fields = _explode_fields(data_lines.select("file_name", "line"))
    field = F.col("field")
    integer_rank = (
        F.when(field.try_cast("int").isNotNull(), 0)
        .when(field.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    type_rank = (
        F.when(
            ~field.contains(".") & field.rlike(_anchor_pattern(_INTEGER)), integer_rank
        )
        .when(field.rlike(_anchor_pattern(_NUMBER)), 2)
        .when(field != "", 3)
    )
    key_columns = ["file_name", "width", "column_no"]
    column_stats = fields.groupBy(*key_columns).agg(
        F.get(F.lit(_TYPES_NARROW_TO_WIDE), F.max(type_rank)).alias("inferred_type"),
        F.count_if(field != "").alias("n_values"),
        F.count_if(field == "").alias("n_empty"),
    )
    return (
        _explode_fields(headers)
        .withColumnRenamed("field", "column_name")
        .join(column_stats, key_columns, "left")
        .drop("width")
        .fillna({"inferred_type": "string", "n_values": 0, "n_empty": 0})
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode ``line`` into ``(column_no, field)`` rows, with its field count as ``width``."""
    split_lines = lines.withColumn("fields", F.split("line", ",")).withColumn(
        "width", F.size("fields")
    )
    fields = split_lines.select("*", F.posexplode("fields").alias("column_no", "field"))
    return fields.drop("line", "fields")


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{pattern}\z"
