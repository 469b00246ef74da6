"""Test the warehouse workflow end to end through the CLI."""

from playmart.cli import main
from tests.leagues import revision, rush, make_clean_league
from tests.support import write_sources


def test_refresh_report_correct_and_check(spark, tmp_path, capsys):
    late_plays = [
        rush("AAA-Q", game_id="late", posteam="CCC"),
        rush("R", game_id="odd", posteam="DDD", season_type="PRE"),
    ]
    corrections = [
        revision(revision_id, 0, play) for revision_id, play in enumerate(late_plays)
    ]
    invalid_line = {"line_id": 1, "file_name": "f", "raw_line": "{}"}
    source_dir = write_sources(
        tmp_path / "sources",
        **make_clean_league([2024]),
        pbp_revisions=corrections,
        pbp_landing=[invalid_line]
    )

    def run_cli(*args, exit_code=0):
        assert main([*args, "--warehouse", str(tmp_path / "warehouse")]) == exit_code
        return capsys.readouterr().out

    run_cli("build", exit_code=2)
    assert "dim_team: built, 2 rows" in run_cli(
        "refresh", "--sources", source_dir, "--run-date", "2024-11-19"
    )
    rankings = run_cli("report", "teams")
    assert rankings.index("AAA") < rankings.index("BBB")
    assert run_cli("unused") == ""
    assert "0 lines accepted, 1 quarantined" in run_cli(
        "ingest", "--sources", source_dir
    )
    assert "revisions: 2 rows" in run_cli(
        "stream", "revisions", "--sources", source_dir
    )

    assert "1 games corrected, 1 held" in run_cli(
        "correct", "--sources", source_dir, exit_code=1
    )
    run_cli(
        "sql",
        "SELECT team FROM fct_team_game UNION SELECT team FROM dim_team",
        "--output",
        str(tmp_path / "teams"),
    )
    assert sorted(
        row.team for row in spark.read.parquet(str(tmp_path / "teams")).collect()
    ) == ["AAA", "BBB", "CCC"]

    assert run_cli("check", exit_code=1).count("false") == 1
    assert "odd" in run_cli(
        "check", "--violations", "stg_pbp", "accepted:season_type", exit_code=1
    )
    assert "fct_team_game: skipped" in run_cli("build", exit_code=1)

    run_cli(
        "refresh",
        "--sources",
        source_dir,
        "--run-date",
        "2024-11-19",
        "--keep-versions",
        "1",
    )
    assert "raw/pbp/data/load_id=" in run_cli("unused")
