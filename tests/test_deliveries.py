from quadrant.plans.deliveries import CatalogTable, ingest
from quadrant.queries.deliveries import (
    MERGED_CATALOG_SQL,
    PARSED_LINES_SQL,
    catalog_csv_ingest,
)
from quadrant.schemas import SKY
from quadrant.sources.tables import read_tables
from quadrant.sources.text import read_numbered_lines
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_rows import SKY_CSV_HEADER, NAN, make_csv_line


def test_ingest_parses_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    # The malformed lines are synthetic.
    lines = [
        SKY_CSV_HEADER,
        make_csv_line(7, "-9999"),
        "",
        "1;2;3",
        make_csv_line(8, "text"),
        make_csv_line(9, "NaN", ""),
    ]
    (tmp_path / "night 1+2.csv").write_bytes("\r\n".join(lines).encode())
    ingest(read_numbered_lines(spark, f"{tmp_path}/*.csv"), f"{tmp_path}/out")

    accepted_df = spark.read.parquet(f"{tmp_path}/out/shelf=accepted")
    assert_rows_equal(
        accepted_df.select("line_no", "objid", "rowv", "obj_type"),
        [(2, 7, -9999.0, "star"), (6, 9, NAN, None)],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/shelf=quarantine").drop(
        *SKY.columns
    )
    reasons = {1: "header", 3: "blank", 4: "field_count", 5: "bad_value"}
    assert_rows_equal(
        quarantine_df,
        [("night 1+2.csv", n, lines[n - 1], reason) for n, reason in reasons.items()],
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    for name in ("a", "b"):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, 3001)))
    result_df = read_numbered_lines(spark, str(tmp_path)).select(
        "file_name", "line_no", "line"
    )
    assert_rows_equal(
        result_df, [(name, n, str(n)) for name in ("a", "b") for n in range(1, 3001)]
    )


def test_line_numbers_continue_across_staged_file_chunks(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr("quadrant.sources.text.LINES_PER_CHUNK", 7)
    assert_matches_sql(
        catalog_csv_ingest(spark, odd_tables), PARSED_LINES_SQL, odd_tables
    )


def test_merge_is_order_independent_and_idempotent(spark, odd_tables, tmp_path):
    objects_df, lines_df = read_tables(
        spark, odd_tables, "sky_objects", "sky_csv_lines"
    )
    for condition in (
        "file_name > 'c'",
        "file_name = 'a.csv'",
        "true",
        "file_name < 'c'",
    ):
        table = CatalogTable(spark, str(tmp_path))
        table.create(objects_df)
        table.merge(lines_df.where(condition))
    assert_matches_sql(table.read(), MERGED_CATALOG_SQL, odd_tables)
