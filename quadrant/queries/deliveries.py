"""Queries over incremental catalog deliveries, stored as raw CSV lines in ``sky_csv_lines``."""

from pyspark.sql import DataFrame, SparkSession

from quadrant.operators.deliveries import infer_types
from quadrant.plans.deliveries import CatalogTable, ingest
from quadrant.schemas import SKY
from quadrant.sources.staging import through_named_files
from quadrant.sources.tables import read_table, stream_table
from quadrant.sources.workspace import output_path
from quadrant.streaming.deliveries import DeliveryClassifier, DeliveryIngest

_NUMBER_PATTERN = "NaN|[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"
_TYPED_COLUMNS_SQL = ", ".join(
    f"if(line_status = 'ok', nullif(fields[{index}], ''), NULL)::{sql_type} AS {name}"
    for index, (name, sql_type) in enumerate(SKY.types.items(), start=1)
)
_PARSE_LINES_SQL = f"""
    SELECT file_name, line_no, arrived_at, line_status, {_TYPED_COLUMNS_SQL}
    FROM (SELECT *, string_split(line, ',') AS fields,
                 CASE WHEN line = '' THEN 'blank'
                      WHEN line = '{",".join(SKY.columns)}' THEN 'header'
                      WHEN len(fields) <> 25 THEN 'field_count'
                      WHEN regexp_full_match(
                          line, '([0-9]{{1,18}},){{4}}(({_NUMBER_PATTERN})?,){{20}}[^,]*') THEN 'ok'
                      ELSE 'bad_value' END AS line_status
          FROM lines)"""
_PARSED_SQL = f"WITH lines AS (FROM sky_csv_lines) {_PARSE_LINES_SQL}"


def _read_csv_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sky_csv_lines")


def catalog_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load delivery files with the declared schema and quarantine malformed rows."""
    with through_named_files(_read_csv_lines(spark, tables)) as lines:
        return ingest(lines, output_path(spark, "ingest"))


PARSED_LINES_SQL = rf"""
    WITH files AS (
        SELECT file_name, max(arrived_at) AS arrived_at,
               regexp_split_to_array(
                   string_agg(line || chr(10), '' ORDER BY line_no), '\r\n|\n|\r')[:-2] AS texts
        FROM sky_csv_lines GROUP BY file_name),
    lines AS (
        SELECT file_name, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line,
               arrived_at
        FROM files)
    SELECT * EXCLUDE (arrived_at) FROM ({_PARSE_LINES_SQL})"""


def catalog_schema_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each delivery's column types to show how malformed values affect the schema."""
    return infer_types(_read_csv_lines(spark, tables))


INFERRED_TYPES_SQL = f"""
    WITH headers AS (
        SELECT file_name, arg_min(line, line_no) AS header, string_split(header, ',') AS names
        FROM sky_csv_lines GROUP BY file_name),
    fields AS (
        SELECT file_name, generate_subscripts(names, 1) AS place,
               unnest(string_split(line, ',')) AS text
        FROM sky_csv_lines JOIN headers USING (file_name)
        WHERE line <> header AND len(string_split(line, ',')) = len(names))
    SELECT file_name, (place - 1)::INT AS column_no, column_name,
           CASE WHEN bool_and(whole AND try_cast(text AS INT) IS NOT NULL) FILTER (text <> '')
                    THEN 'int'
                WHEN bool_and(whole AND try_cast(text AS BIGINT) IS NOT NULL) FILTER (text <> '')
                    THEN 'bigint'
                WHEN bool_and(regexp_full_match(text, '{_NUMBER_PATTERN}')) FILTER (text <> '')
                    THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(*) FILTER (text <> '') AS n_values, count(*) FILTER (text = '') AS n_empty
    FROM (SELECT file_name, generate_subscripts(names, 1) AS place, unnest(names) AS column_name
          FROM headers)
    LEFT JOIN (SELECT *, regexp_full_match(text, '[+-]?[0-9]+') AS whole FROM fields)
        USING (file_name, place)
    GROUP BY file_name, place, column_name"""


def catalog_delivery_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert deliveries into the catalog table, keeping the latest record for each object."""
    table = CatalogTable(spark, output_path(spark, "catalog-table"))
    table.create(read_table(spark, tables, "sky_objects"))
    table.merge(_read_csv_lines(spark, tables))
    return table.read()


MERGED_CATALOG_SQL = f"""
    WITH latest AS (
        SELECT * FROM ({_PARSED_SQL}) WHERE line_status = 'ok'
        QUALIFY row_number() OVER (
            PARTITION BY objid ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1)
    SELECT {", ".join(SKY.columns)},
           if(objid IN (SELECT objid FROM sky_objects), 'updated', 'inserted') AS origin,
           file_name AS source_file
    FROM latest
    UNION ALL
    SELECT DISTINCT *, 'catalog', NULL FROM sky_objects ANTI JOIN latest USING (objid)"""


def catalog_ingest_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest deliveries as they arrive, maintaining class and missing-value counts per run."""
    job = DeliveryIngest(spark, output_path(spark, "ingest"))
    job.catch_up(stream_table(spark, tables, "sky_csv_lines"))
    return job.read()


RUN_COUNTS_SQL = f"""
    SELECT run, count(*) AS n_rows, count(*) FILTER (obj_type = 'galaxy') AS n_galaxy,
           count(*) FILTER (obj_type = 'star') AS n_star,
           count(*) FILTER (obj_type IS NULL) AS n_unlabelled,
           count(*) FILTER (rowv = -9999 OR colv = -9999) AS n_sentinel
    FROM ({_PARSED_SQL}) WHERE line_status = 'ok' GROUP BY run"""


def classify_deliveries_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a random forest on the catalog, then classify objects as they arrive."""
    job = DeliveryClassifier(spark, output_path(spark, "classified"))
    job.train_once(read_table(spark, tables, "sky_objects"))
    job.catch_up(stream_table(spark, tables, "sky_csv_lines"))
    return job.read()
