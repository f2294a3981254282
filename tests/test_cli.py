import pytest

from quadrant.cli import main
from quadrant.queries.health import CURRENT_STATES_SQL, HEALTH_TRANSITIONS_SQL
from quadrant.queries.scrapes import DOWN_EPISODES_SQL
from quadrant.streaming.health import HealthStream
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_rows import (
    SKY_CSV_HEADER,
    EDGE_CASE_ROWS,
    at,
    make_csv_line,
    ppm,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, odd_tables, capsys):
    """Return a function that runs a CLI command and parses its table output into sorted rows.

    In the command, ``~`` expands to ``tmp_path`` and ``@`` to the edge-case tables directory.
    """

    def run_command(command: str) -> list[list[str]]:
        main(command.replace("~", str(tmp_path)).replace("@", odd_tables).split())
        table_lines = [
            row for row in capsys.readouterr().out.splitlines() if row.startswith("|")
        ]
        return sorted(
            [cell.strip() for cell in row.split("|")[1:-1]] for row in table_lines[1:]
        )

    return run_command


def test_word_counts(run, tmp_path):
    (tmp_path / "books").mkdir()
    (tmp_path / "books/one.txt").write_text("a\tb\n")
    (tmp_path / "books/two.txt").write_text("b")
    counts = [["a", "1"], ["b", "2"]]
    assert run("count-tokenized ~/books ~/counts") == counts
    assert run("watch ~/books ~/counter --kind words --files 1") == counts
    assert (tmp_path / "counter/counts/commits/1").exists()
    run("map-words ~/books ~/pairs")
    run("reduce-pairs ~/pairs ~/sums")
    run("merge-parts ~/sums ~/merged.txt")
    assert (tmp_path / "merged.txt").read_text() == "a\t1\nb\t2\n"


def test_classify_catalog_with_custom_columns(run, tmp_path):
    lines = [
        f"{n},{n % 2 + n / 999},-{n},{('galaxy', 'star')[n % 2]}"
        for n in range(9950, 10_000)
    ]
    (tmp_path / "other.csv").write_text("\n".join(["objID,size r.1,rowv,type", *lines]))
    ((*_, n_rows, _, fp, fn, _, roc_auc, _, _, _, _),) = run(
        "classify ~/other.csv ~/out --class-column type --models decision_tree"
    )
    assert (n_rows, fp, fn, roc_auc) == ("49", "0", "0", "100.0")


def test_catalog_commands_accept_custom_schema(run, tmp_path):
    def write_csv(file_name: str, object_ids: range) -> None:
        lines = [f"{('dust', 'star')[n % 2]},{n % 2 + n / 999},{n}" for n in object_ids]
        (tmp_path / file_name).write_text("\n".join(["type,size,objID", *lines]))

    write_csv("catalog.csv", range(60))
    write_csv("late.csv", range(59, 61))
    schema_args = "--class-column type --negative-class dust --ids objID"
    assert run(f"ingest ~/late.csv ~/out {schema_args}") == [
        ["header", "1"],
        ["ok", "2"],
    ]
    origin_counts = run(
        f"merge-deliveries ~/catalog.csv ~/late.csv ~/table {schema_args}"
    )
    assert origin_counts == [["catalog", "59"], ["inserted", "1"], ["updated", "1"]]
    predictions = run(
        f"classify-deliveries ~/catalog.csv ~/late*.csv ~/classified {schema_args}"
    )
    assert [(row[2], row[4]) for row in predictions] == [("59", "1.0"), ("60", "0.0")]

    compare_args = "--scenarios minmax --models decision_tree naive_bayes"
    run(f"compare ~/catalog.csv ~/results {compare_args} {schema_args}")
    assert len(run("leaderboard ~/results")) == 10
    tree, bayes = run(
        f"study ~/catalog.csv ~/results --models naive_bayes {schema_args}"
    )
    assert (tree[2], tree[8], tree[13], bayes[2:4]) == (
        "NULL",
        "100.0",
        "1",
        ["60", "1"],
    )


def test_deliveries_and_scenarios(run, tmp_path):
    catalog = [
        make_csv_line(n, str(n % 2), ("galaxy", "star")[n % 2]) for n in range(40)
    ]
    (tmp_path / "catalog.csv").write_text("\n".join([SKY_CSV_HEADER, *catalog]))
    (tmp_path / "late.csv").write_text(
        "\n".join([SKY_CSV_HEADER, make_csv_line(39), make_csv_line(40)])
    )
    assert run("ingest ~/late.csv ~/out") == [["header", "1"], ["ok", "2"]]
    origin_counts = run("merge-deliveries ~/catalog.csv ~/late.csv ~/table")
    assert origin_counts == [["catalog", "39"], ["inserted", "1"], ["updated", "1"]]
    (result,) = run(
        "compare ~/catalog.csv ~/results --scenarios minmax --models decision_tree"
    )
    assert result[:3] == ["minmax", "decision_tree", "20"]
    predictions = run("classify-deliveries ~/catalog.csv ~/late*.csv ~/classified")
    assert [(row[2], row[4]) for row in predictions] == [("39", "1.0"), ("40", "1.0")]


def test_evaluation_and_leaderboard(run):
    assert len(run("evaluate @/scored_objects.parquet ~/results")) == 6
    assert {row[2] for row in run("leaderboard ~/results")} >= {"Kappa", "F-Score"}


def test_monitoring(run, spark, odd_tables, tmp_path):
    run("alerts @/up_samples.parquet ~/alerts --name Unreachable")
    alerts_df = spark.read.parquet(f"{tmp_path}/alerts").where("alert = 'Unreachable'")
    assert_matches_sql(alerts_df.drop("alert"), DOWN_EPISODES_SQL, odd_tables)
    run("health @/health_checks.parquet ~/health --fall 2 --rise 1")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/health"), HEALTH_TRANSITIONS_SQL, odd_tables
    )


@pytest.mark.parametrize(
    "how", ["watch --close @/health*", "replay @/health_checks.parquet"]
)
def test_closing_stream_flushes_pending_rows(run, spark, odd_tables, tmp_path, how):
    run(f"{how} ~/job --kind health")
    assert_matches_sql(
        HealthStream(spark, tmp_path / "job").read(), CURRENT_STATES_SQL, odd_tables
    )


def test_requests_and_stored_model_output(run, spark, tmp_path):
    route_counts = dict(
        run("route-requests @/image_requests.parquet @/image_files.parquet ~/queues")
    )
    assert sum(map(int, route_counts.values())) == len(
        {row[0] for row in EDGE_CASE_ROWS["image_requests"]}
    )
    outcome_counts = dict(run("store-answers @/image_requests.parquet ~/answers"))
    assert (
        int(outcome_counts["saved"])
        == spark.read.parquet(f"{tmp_path}/answers/outcome=saved").count()
    )
    assert run(
        "paint @/cascade_windows.parquet @/image_files.parquet ~/framed --kind windows"
    )


def test_serve_requests_and_list_orphaned_data(run, sample_tables, tmp_path, capsys):
    requests = [
        (option, at(0), option, "a.ppm", "out", None, None, None) for option in (1, 4)
    ]
    write_tables(tmp_path, image_requests=requests)
    model_paths = (
        f"{sample_tables}/picture_models.parquet {sample_tables}/cascade_stumps.parquet"
    )
    outcome_counts = run(
        f"serve ~/image_requests* @/image_files.parquet {model_paths} ~/service"
    )
    assert outcome_counts == [["external", "1"], ["saved", "1"]]
    (tmp_path / "service/saved/data/0-abandoned").mkdir()
    main(["list-unused", f"{tmp_path}/service/saved"])
    assert capsys.readouterr().out == f"{tmp_path}/service/saved/data/0-abandoned\n"


def test_annotate_image_directory_requires_weights(run, sample_tables, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/12.ppm").write_bytes(ppm(8, 8, bytes(192)))
    weights_arg = f"--weights {sample_tables}/picture_models.parquet"
    assert run(f"annotate ~/in ~/out --model light {weights_arg}") == [
        ["12", "light", "0", "1", "64"]
    ]
    with pytest.raises(SystemExit):
        run("annotate ~/in ~/other --model light")


def test_query_writes_output_and_rejects_unknown_name(run, spark, tmp_path):
    run("query @ catalog_preview --output ~/out")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("objid"),
        [[n] for n in range(-2, 3)],
    )
    with pytest.raises(SystemExit):
        run("query @ unheard_of")
