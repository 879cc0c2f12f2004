import json
import shlex

import pytest

from barsmith import cli
from barsmith.plans import ingest_sql
from barsmith.sources.tables import read_table
from tests.builders import parse_utc, read_csv_lines
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        cli.main(shlex.split(command))
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_job_parameter_has_cli_option(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    usage = capsys.readouterr().out
    option_overrides = {"spark": "help", "spec": "trees", "runner": "checkpoint"}
    for parameter in cli.COMMANDS[name].parameters:
        assert (
            f"--{option_overrides.get(parameter.name, parameter.name).replace('_', '-')}"
            in usage
        )


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "\nma5: The mean of the last 5 closes.\n" in capsys.readouterr().out


def test_ingest_then_export_by_table_name(spark, run, small_dir, work):
    table = f"{work.namespace}.bars"
    stdout = run(
        f"ingest --requests {small_dir}/ingest_requests.parquet "
        f"--responses {small_dir}/provider_responses.parquet --bars {table} --period year "
        f"--seed-from {small_dir}/daily_bars.parquet --flags {work.namespace}.flags "
        f"--landing {work.path('landing')} --run-date 2025-07-01"
    )
    stored = read_table(spark, table)
    assert json.loads(stdout)["rows_total"] == stored.count()
    assert_matches_sql(stored, small_dir, ingest_sql.BARS_AFTER_INGEST)

    run(f"export-bars --history {table} --last 1 --output {work.path('csv')}")
    assert (
        len(read_csv_lines(work.path("csv")))
        == 1 + stored.select("ticker").distinct().count()
    )


def test_load_ticker_from_json_with_provider_field_names(spark, run, work, tmp_path):
    bar = {"t": 1_704_344_400_000, "o": 1.0, "c": 2.0, "v": 3.5}
    responses = [
        {"response_id": i, "ticker": "AB"[i], "results": [bar]} for i in range(2)
    ]
    (tmp_path / "responses.json").write_text("\n".join(map(json.dumps, responses)))
    run(
        f"load-ticker --ticker B --days 3 --run-date 2024-01-07 --bars {work.namespace}.bars "
        f"--responses {tmp_path}/responses.json --bar-fields t o c v --landing {work.folder}"
    )
    stored = read_table(spark, f"{work.namespace}.bars")
    assert_same_rows(stored, [("B", parse_utc("2024-01-04"), 1.0, 2.0, 3.0)])


def test_stream_files_upserts_from_landing_directory(spark, run, work, tmp_path):
    command = (
        f"stream-files --landed-files {tmp_path} --bars {work.namespace}.bars "
        f"--reports {work.path('reports')} --checkpoint {work.path('progress')}"
    )
    for close in (2, 1):
        (tmp_path / f"{close}.csv").write_text(
            f"ticker,date,open,close,volume\nA,2024-01-02,1,{close},3"
        )
        run(command)
        stored = read_table(spark, f"{work.namespace}.bars").collect()
        assert [row.close for row in stored] == [close]


def test_query_prints_and_saves_result(spark, run, small_dir, work, tmp_path):
    options_file = tmp_path / "shared.options"
    options_file.write_text(f"--data-dir={small_dir}\n")
    stdout = run(f"query --name win_rate @{options_file} --output {work.path('rates')}")
    assert "|all " in stdout
    assert spark.read.parquet(work.path("rates")).columns[-1] == "win_rate"


def test_query_accepts_run_date(run, small_dir):
    stdout = run(f"query --name load_date --data-dir {small_dir} --run-date 2030-02-03")
    assert "2030-02-03" in stdout
