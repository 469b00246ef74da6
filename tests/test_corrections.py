"""Corrections to stored tables, and answers that follow them."""

import pytest

from playmart.marts.player_game import fct_player_game
from playmart.marts.team_game import fct_team_game
from playmart.plans.corrections import apply_corrections, merge_revisions, update_fact
from playmart.plans.serving import Reports
from playmart.sources.files import Folder
from playmart.sources.tables import MissingTableError
from playmart.sources.warehouse import Warehouse
from tests.leagues import revision, rush, pass_play
from tests.support import assert_same_rows, make_dataframe, collect_records


def run(game, number, yards, season=2024, **values):
    return rush(
        "R",
        game_id=game,
        play_id=float(number),
        yards_gained=float(yards),
        season=season,
        **values
    )


PLAYS = [
    run("old", 1, 1, season=2023, play_desc="as delivered"),
    run("old", 1, 1, season=2023, play_desc="as delivered"),
    run("changed", 1, 2, play_desc="as delivered"),
    run("changed", 1, 3),
    run("changed", 2, 4),
    run("void", 1, 5, season=2025),
]
REVISIONS = [
    revision(9, 1, run("changed", 1, 10)),
    revision(2, 2, run("changed", 1, 11)),
    revision(3, 2, run("changed", 1, 12)),
    revision(3, 2, run("changed", 1, 12)),
    revision(4, 1, run("changed", 2, 0), withdrawn=True),
    revision(5, 2, run("changed", 2, 13, posteam="BBB")),
    revision(6, 1, run("void", 1, 0, season=2025), withdrawn=True),
    revision(7, 1, run("unknown", 1, 0), withdrawn=True),
    revision(8, 1, run("added", 1, 14)),
]


def test_a_merge_that_stopped_is_simply_run_again(spark, warehouse, monkeypatch):
    def stop(*_):
        raise OSError("stopped")

    def stored():
        return sorted(
            map(
                tuple,
                table.read().select("game_id", "yards_gained", "play_desc").collect(),
            )
        )

    table = warehouse.raw("pbp")
    revisions = make_dataframe(spark, "pbp_revisions", REVISIONS)
    table.replace(make_dataframe(spark, "pbp", PLAYS))
    before = stored()
    untouched = {file for file in table.read().inputFiles() if "season=2023" in file}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "create_text", stop)
        merge_revisions(warehouse, revisions)
    assert stored() == before

    for _ in range(2):
        merge_revisions(warehouse, revisions)
        assert stored() == [
            ("added", 14, None),
            ("changed", 12, None),
            ("changed", 13, None),
            *[("old", 1, "as delivered")] * 2,
        ]
    assert untouched and untouched <= set(table.read().inputFiles())


@pytest.mark.parametrize("first", [0, 1])
def test_deliveries_give_the_same_plays_in_either_order(spark, warehouse, first):
    warehouse.raw("pbp").replace(make_dataframe(spark, "pbp", PLAYS))
    for start in (first, 1 - first):
        merge_revisions(
            warehouse, make_dataframe(spark, "pbp_revisions", REVISIONS[start::2])
        )
    assert sorted(
        row.yards_gained for row in warehouse.raw("pbp").read().collect()
    ) == [1, 1, 12, 13, 14]


def test_a_game_that_fails_a_check_keeps_its_figures_until_it_is_mended(
    spark, warehouse
):
    def deliver(*revisions):
        outcomes = apply_corrections(
            warehouse, make_dataframe(spark, "pbp_revisions", revisions)
        )
        teams, players = (
            warehouse.mart(name).read() for name in ("fct_team_game", "fct_player_game")
        )
        epa = dict(teams.select("game_id", "total_epa").collect())
        assert epa == dict(players.select("game_id", "rushing_epa").collect())
        return sorted(map(tuple, outcomes.collect())), epa

    plays = warehouse.raw("pbp").replace(
        make_dataframe(spark, "pbp", [run(game, 1, 0, epa=1.0) for game in "abc"])
    )
    for define in (fct_team_game, fct_player_game):
        warehouse.mart(define.__name__).replace(define(plays))

    faulty = revision(1, 1, run("a", 1, 0, epa=2.0, season_type="PRE", success=2.0))
    assert deliver(faulty, revision(2, 1, run("b", 1, 0, epa=3.0))) == (
        [("a", "held", 3), ("b", "published", 0)],
        {"a": 1, "b": 3, "c": 1},
    )
    for delivery in (revision(3, 2, run("a", 1, 0, epa=4.0)), faulty):
        assert deliver(delivery) == ([("a", "published", 0)], {"a": 4, "b": 3, "c": 1})


def test_a_delivery_rebuilds_whole_facts_and_counts_the_plays_of_odd_games(
    spark, warehouse
):
    raw = warehouse.raw("pbp")
    facts = (fct_team_game, fct_player_game)
    plays = raw.replace(
        make_dataframe(
            spark,
            "pbp",
            [*PLAYS, run(None, 1, 6), pass_play("Q", game_id="old", season_type=None)],
        )
    )
    for define in facts:
        warehouse.mart(define.__name__).replace(define(plays))

    delivery = [
        *REVISIONS,
        revision(10, 1, run("old", 2, 7, season=None)),
        revision(11, 1, run(None, 2, 8)),
    ]
    games = apply_corrections(
        warehouse, make_dataframe(spark, "pbp_revisions", delivery), count_plays=True
    )
    assert dict(games.select("game_id", "play_rows").collect()) == {
        "old": 4,
        "changed": 2,
        "added": 1,
        "void": 0,
        "unknown": 0,
        None: 0,
    }
    assert apply_corrections(
        warehouse, make_dataframe(spark, "pbp_revisions", []), count_plays=True
    ).isEmpty()
    # Plays without a game id belong to no game, so nothing is rebuilt from them.
    in_games = raw.read().filter("game_id IS NOT NULL")
    for define in facts:
        assert_same_rows(
            collect_records(warehouse.mart(define.__name__).read()),
            collect_records(define(in_games)),
        )


@pytest.mark.parametrize("define", [fct_team_game, fct_player_game])
def test_an_incremental_update_equals_a_rebuild_however_often_it_runs(
    spark, warehouse, define
):
    plays = make_dataframe(spark, "pbp", PLAYS)
    revisions = make_dataframe(spark, "pbp_revisions", REVISIONS)
    fact = warehouse.mart(define.__name__)
    with pytest.raises(MissingTableError):
        update_fact(fact, define, plays, revisions)

    fact.replace(define(plays))
    corrected = [
        *PLAYS[:2],
        run("changed", 1, 12),
        run("changed", 2, 13, posteam="BBB"),
        run("added", 1, 14),
    ]
    rebuilt = collect_records(define(make_dataframe(spark, "pbp", corrected)))
    for _ in range(2):
        update_fact(fact, define, plays, revisions)
        assert_same_rows(collect_records(fact.read()), rebuilt)


def test_answers_are_reused_until_a_mart_changes(spark, warehouse):
    def publish(epa):
        plays = make_dataframe(
            spark,
            "pbp",
            [run("a", 1, 0, epa=epa), run("b", 1, 0, season=2023, epa=1.0)],
        )
        warehouse.mart("fct_team_game").replace(fct_team_game(plays))

    reports = Reports(warehouse)
    with pytest.raises(MissingTableError):
        reports.team_rankings()

    publish(0.0625)
    first = reports.team_rankings()
    assert [(row.season, row.epa_per_play) for row in first.collect()] == [
        (2024, 0.062)
    ]
    assert reports.team_rankings(2024) is first

    query = "SELECT total_epa FROM fct_team_game WHERE season = :season"
    assert reports.sql(query, season=2024) is reports.sql(query, season=2024)
    assert reports.sql(query, season=2023).first().total_epa == 1.0

    publish(0.5)
    assert reports.team_rankings().first().epa_per_play == 0.5
    assert reports.sql(query, season=2024).first().total_epa == 0.5


def test_a_new_session_can_join_staging_views_with_marts_and_sees_reloads(
    spark, warehouse
):
    warehouse.mart("fct_team_game").replace(
        fct_team_game(make_dataframe(spark, "pbp", PLAYS))
    )
    reports = Reports(Warehouse(spark.newSession(), warehouse.root))
    for carries in (7, 8):
        box_scores = make_dataframe(
            spark,
            "player_stats",
            [{"game_id": "old", "season": 2023, "carries": carries}],
        )
        warehouse.raw("player_stats").replace(box_scores)
        answer = reports.sql(
            "SELECT carries, plays FROM stg_player_stats JOIN fct_team_game USING (game_id)"
        )
        assert collect_records(answer) == [{"carries": carries, "plays": 2}]


def test_the_leaderboard_is_served_best_first_with_its_qualifier(spark, warehouse):
    throws = [
        pass_play(passer, epa=epa, complete_pass=float(n < 10))
        for passer, epa in (("A", 0.1), ("B", 1 / 3))
        for n in range(15)
    ]
    plays = make_dataframe(spark, "pbp", throws)
    warehouse.mart("fct_player_game").replace(fct_player_game(plays))
    warehouse.mart("fct_team_game").replace(fct_team_game(plays))
    reports = Reports(warehouse)
    leaders = [
        (row.player_id, row.epa_per_dropback, row.completion_pct)
        for row in reports.passer_leaderboard().collect()
    ]
    assert leaders == [("B", 0.333, 66.7), ("A", 0.1, 66.7)]
    assert reports.qualifier().first().label == "14 attempts through 1 games"
    assert (
        reports.regression().first().n
        == reports.regression_diagnostics().first().n
        == 0
    )
    assert reports.regression_points().count() == 1
