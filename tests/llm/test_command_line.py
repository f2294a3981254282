import pytest

from quadrant.llm.__main__ import main


def test_writes_query_output_and_rejects_unknown_query(spark, sample_tables, tmp_path):
    main([sample_tables, "url_verdicts", f"{tmp_path}/out"])
    n_pages = spark.read.parquet(f"{sample_tables}/pages.parquet").count()
    assert spark.read.parquet(f"{tmp_path}/out").count() == n_pages
    with pytest.raises(SystemExit):
        main([sample_tables, "document_pieces", f"{tmp_path}/other"])
