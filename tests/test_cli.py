"""Test the command-line interface."""

import pytest

from candlemill import cli
from tests.helpers import make_request, make_raw_bar, collect_sorted, write_tables


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args):
        cli.main(["--store", str(tmp_path / "store"), *args])
        return capsys.readouterr().out

    return run_command


def test_raw_bars_to_query_result_end_to_end(spark, tmp_path, run):
    bars = [
        make_raw_bar(day, 1, f"2026-01-0{day}", day, ticker="007") for day in (1, 2, 3)
    ]
    folder = write_tables(tmp_path / "in", raw_bars=bars)
    assert "Wrote 3 rows" in run("append-bars", f"{folder}/raw_bars.parquet")
    run("refresh-factors")
    assert "/factor_values/rows/" in run("compact", "factor_values")
    statement = (
        "SELECT factor_value FROM factor_values WHERE ticker = ? AND factor_name = ?"
    )
    run("--output", f"{tmp_path}/out", "sql", statement, "007", "return_1")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out")) == [(0.5,), (1.0,)]


def test_stream_processes_available_input_and_show_prints_its_table(tmp_path, run):
    folder = write_tables(
        tmp_path / "in", raw_bars=[make_raw_bar(1, 1, "2026-01-02", 12.5)]
    )
    run("stream", "macd", f"{folder}/raw_bars.parquet")
    assert "12.5" in run("show", "live_macd")


def test_rejected_load_exits_with_constraint_error(tmp_path, run):
    folder = write_tables(tmp_path / "in", news_impact=[("n", "A", 5)])
    with pytest.raises(SystemExit, match="1 rows break the constraints of news_impact"):
        run("load", "news_impact", f"{folder}/news_impact.parquet")
    assert "bad_impact" in run("show", "rejected_rows")


def test_lists_and_runs_built_in_queries(tmp_path, run):
    assert "top_news_impact" in run("queries")
    folder = write_tables(tmp_path / "in", news_impact=[("story", "A", 1)])
    assert "story" in run("query", "top_news_impact", folder)


def test_candidate_factor_requires_name_and_formula(run):
    assert "unscored" in run("vet-factors", "gap = Open / Close[-1]")
    with pytest.raises(SystemExit):
        run("vet-factors", "Open / Close[-1]")


def test_unknown_table_is_a_usage_error(run):
    with pytest.raises(SystemExit):
        run("show", "nothing")


def test_paged_flag_paginates_price_calls(tmp_path, run):
    request = make_request(1, "2026-01-01", "2026-01-09", bar_interval="1min")
    path = f"{write_tables(tmp_path / 'in', requests=[request])}/requests.parquet"
    assert "Wrote 1 rows" in run("plan-price-calls", path)
    assert "Wrote 3 rows" in run("plan-price-calls", path, "--paged")


def test_published_factor_is_evaluated_for_retirement(run):
    run("publish-news-factor", "--name", "buzz", "--half-life", "1.5")
    assert "kept" in run("retire-factors", "0.5", "--run-id", "first")
