"""Small synthetic league datasets for tests. No team, player or result is real."""

from __future__ import annotations

import datetime
import random

from playmart.sources.schemas import PLAY

NAN = float("nan")
FLAGS = (
    "pass_attempt",
    "complete_pass",
    "incomplete_pass",
    "interception",
    "pass_touchdown",
    "sack",
    "qb_hit",
    "rush_attempt",
    "rush_touchdown",
    "touchdown",
    "first_down",
    "fumble_lost",
    "penalty",
    "two_point_attempt",
)
_EPOCH = datetime.datetime(2024, 9, 8, 17, tzinfo=datetime.UTC)


def play(**overrides) -> dict:
    """Build a regular-season play of AAA against BBB with all flags set to 0, then apply ``overrides``."""
    game = {
        "game_id": "G1",
        "season": 2024,
        "week": 1,
        "season_type": "REG",
        "home_team": "AAA",
        "away_team": "BBB",
    }
    return {
        **game,
        "play_id": 1.0,
        "posteam": "AAA",
        "defteam": "BBB",
        **dict.fromkeys(FLAGS, 0.0),
        **overrides,
    }


def pass_play(passer: str, receiver: str | None = None, **overrides) -> dict:
    """Build a pass play."""
    players = {
        "passer_player_id": passer,
        "passer_player_name": passer,
        "receiver_player_id": receiver,
    }
    return play(
        **{
            "play_type": "pass",
            "pass_attempt": 1.0,
            **players,
            "receiver_player_name": receiver,
            **overrides,
        }
    )


def rush(rusher: str, **overrides) -> dict:
    """Build a rushing play."""
    return play(
        **{
            "play_type": "run",
            "rush_attempt": 1.0,
            "rusher_player_id": rusher,
            "rusher_player_name": rusher,
            **overrides,
        }
    )


def revision(
    revision_id: int, hour: int, play_row: dict, *, withdrawn: bool = False
) -> dict:
    """Build a revision, issued at the given hour offset, that replaces or deletes a play."""
    columns = ("game_id", "play_id", "season") if withdrawn else PLAY.names
    metadata = {
        "revision_id": revision_id,
        "revised_at": _EPOCH + datetime.timedelta(hours=hour),
        "is_deleted": withdrawn,
    }
    return metadata | {name: play_row.get(name) for name in columns}


def make_clean_league(seasons=(2013, 2023, 2024, 2025)) -> dict[str, list[dict]]:
    """Build source tables that pass every data quality check, with two teams that play twice a season."""
    tables = {"pbp": [], "rosters": [], "schedules": [], "player_stats": []}
    for season in seasons:
        for week in (1, 2):
            game = {
                "game_id": f"{season}_{week:02d}_BBB_AAA",
                "season": season,
                "week": week,
            }
            score = {
                "home_team": "AAA",
                "away_team": "BBB",
                "home_score": 20,
                "away_score": 10,
            }
            tables["schedules"].append(
                {
                    **game,
                    **score,
                    "game_type": "REG",
                    "gameday": f"{season}-09-{10 + week}",
                }
            )
            for n, (team, opponent) in enumerate((("AAA", "BBB"), ("BBB", "AAA"))):
                fields = {
                    **game,
                    "posteam": team,
                    "defteam": opponent,
                    "epa": 0.5 - n,
                    "success": 1.0 - n,
                }
                tables["pbp"].append(
                    pass_play(
                        f"{team}-Q",
                        f"{team}-W",
                        play_id=2.0 * n,
                        complete_pass=1.0,
                        **fields,
                    )
                )
                tables["pbp"].append(rush(f"{team}-Q", play_id=2.0 * n + 1, **fields))
                tables["player_stats"].append(
                    {
                        **game,
                        "player_id": f"{team}-Q",
                        "attempts": 1,
                        "sacks_suffered": 0,
                    }
                )
        for team in ("AAA", "BBB"):
            tables["rosters"] += [
                {"season": season, "team": team, "gsis_id": f"{team}-{role}"}
                for role in "QW"
            ]
    return tables


def make_dirty_league(seed: int = 7) -> dict[str, list[dict]]:
    """Build deliberately dirty source tables that satisfy only the guarantees of their data contracts.

    Optional columns may be null, low-cardinality values cause ties, rows are duplicated, the data is skewed
    (one team has a third of the plays), and a game's rows can have conflicting seasons, weeks and teams.
    """
    rng = random.Random(seed)
    # The last two team codes sort differently by code point than by UTF-16 code unit.
    teams = ["HOT", "HOT", "HOT", "AAA", "aaa", "BBB ", "", "Ａ", "\U0001d400"]
    players = [
        f"{team}-{slot}" for team in dict.fromkeys(teams) for slot in range(4)
    ] + [""]

    def inject_nulls(row: dict, required: tuple[str, ...], rate: float = 0.04) -> dict:
        def to_missing(value):
            return NAN if isinstance(value, float) and rng.random() < 0.5 else None

        return {
            name: (
                value if name in required or rng.random() > rate else to_missing(value)
            )
            for name, value in row.items()
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 12)
        return rng.sample(rows, len(rows))

    games = [
        {"game_id": f"{season}_{week:02d}_{n}", "season": season, "week": week}
        | dict(zip(("home_team", "away_team"), rng.sample(teams, 2)))
        for season in (2013, 2022, 2023, 2025)
        for week in (1, 2, 4, 7, 9, 10, 11, 15, 16, 19)
        for n in range(3)
    ]
    pbp = [
        inject_nulls(
            _make_dirty_play(rng, game, index, teams, players),
            ("game_id", "play_id", "season"),
        )
        for game in games[3:]
        for index in range(56)
    ]
    pbp += [
        row | {"yards_gained": 99.0, "yardline_100": 3.0} for row in rng.sample(pbp, 60)
    ]
    pbp = [
        (
            row | {"epa": None}
            if row["posteam"] == "aaa" and row["season"] == 2022
            else row
        )
        for row in pbp
    ]

    revised_plays = rng.sample([row for row in pbp if row["season"] != 2022], 80)
    changes = [
        {},
        {"passing_yards": 40.0},
        {"receiver_player_id": "new"},
        {"play_id": 0.5},
        {"season": 2024},
        {"posteam": "ZZZ"},
    ]
    revisions = [
        revision(
            n,
            rng.randrange(3),
            rng.choice(revised_plays) | rng.choice(changes),
            withdrawn=rng.random() < 0.3,
        )
        for n in rng.sample(range(1000), 200)
    ]
    deleted_plays = [row for row in pbp if row["game_id"] == games[-1]["game_id"]]
    revisions += [
        revision(2000 + n, 9, row, withdrawn=True)
        for n, row in enumerate(deleted_plays)
    ]

    return {
        "pbp": add_duplicates(pbp),
        "pbp_revisions": add_duplicates(revisions),
        "schedules": [
            inject_nulls(game | _make_dirty_game_result(rng, game), tuple(game), 0.08)
            for game in games[:-4]
        ],
        "rosters": add_duplicates(
            [
                inject_nulls(
                    _make_dirty_roster_entry(rng, teams, players[3:]), ("season",), 0.2
                )
                for _ in range(260)
            ]
        ),
        "player_stats": add_duplicates(
            [
                inject_nulls(
                    _make_dirty_box_score(rng, games, players), ("season",), 0.1
                )
                for _ in range(500)
            ]
        ),
    }


def _make_dirty_play(
    rng: random.Random, game: dict, index: int, teams: list[str], players: list[str]
) -> dict:
    offense, defense = (game["home_team"], game["away_team"])[
        :: 1 if index // 7 % 2 else -1
    ]
    play_type = rng.choices(
        ["pass", "run", "punt", "field_goal", "qb_kneel", "PASS", "run "],
        [66, 22, 3, 3, 2, 2, 2],
    )[0]
    is_pass = play_type.lower() == "pass"

    def pick_player_id(slot: int) -> str:
        return f"{offense}-{slot}" if rng.random() < 0.95 else rng.choice(players)

    def random_flag(probability: float) -> float:
        return float(rng.random() < probability)

    yards = float(rng.choice([-4, 0, 0, 5, 5, 10]))
    row = game | {
        "play_id": float(index * 900 if game["week"] == 4 else index * 20),
        "season_type": "POST" if game["week"] > 18 else "REG",
        "posteam": offense,
        "defteam": defense,
        "play_type": play_type,
        "down": rng.choice([1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 1.5]),
        "ydstogo": rng.choice([0.0, 3.0, 3.5, 7.0, 10.0, 15.0, 40.0]),
        "yardline_100": rng.choice([0.0, 10.0, 20.0, 20.5, 75.0]),
        "qtr": float(1 + index // 14),
        "drive": float(index // 7),
        "epa": rng.randrange(-16, 17) / 8,
        "cpoe": rng.randrange(-80, 80) / 2 if is_pass and game["week"] != 2 else None,
        "success": rng.choices([0.0, 1.0, -1.0, 2.0], [48, 48, 2, 2])[0],
        "yards_gained": yards,
        "pass_attempt": float(is_pass),
        "rush_attempt": float(not is_pass),
        "complete_pass": rng.choices([0.0, 1.0, 2.0], [35, 60, 5])[0] * is_pass,
        "fumbled_1_team": rng.choice([offense, defense, None]),
        "time_of_day": _EPOCH
        + datetime.timedelta(
            days=game["week"], minutes=5 * index, microseconds=-(index % 2)
        ),
        "game_seconds_remaining": 3600.0 - 64 * index,
        "score_differential": float(rng.choice([-7, 0, 3])),
        "shotgun": random_flag(0.8 if is_pass else 0.3),
        "replay_result": rng.choice(["", "upheld"]) if game["season"] == 2023 else None,
    }
    rare_flags = (
        "interception",
        "sack",
        "qb_hit",
        "pass_touchdown",
        "rush_touchdown",
        "touchdown",
        "fumble_lost",
    )
    row |= {name: random_flag(0.04) for name in (*rare_flags, "two_point_attempt")} | {
        "first_down": random_flag(0.3)
    }
    roles = (
        {"passer": 0, "receiver": rng.randrange(4)}
        if is_pass
        else {"rusher": rng.randrange(3)}
    )
    for role, slot in roles.items():
        row |= {
            f"{role}_player_id": pick_player_id(slot),
            f"{role}_player_name": rng.choice(["A.Bé", "A.Bé", "a.bé", f"P.{slot}"]),
        }
    row |= dict.fromkeys(
        (
            ("passing_yards", "receiving_yards", "air_yards")
            if is_pass
            else ("rushing_yards",)
        ),
        yards,
    )
    inconsistencies = [
        {"season": 2024},
        {"week": 3},
        {"posteam": rng.choice(teams)},
        {"defteam": rng.choice(teams)},
        {"season_type": "POST"},
    ]
    return row | rng.choice(inconsistencies) if rng.random() < 0.01 else row


def _make_dirty_game_result(rng: random.Random, game: dict) -> dict:
    year = game["season"]
    date_strings = [
        f"{year}-09-0{rng.randrange(1, 10)}",
        f" {year + 1}-01-05 ",
        f"{year}-11-31",
        f"{year}-9-8",
        f"{year}-09-20\n",
        "TBD",
        "",
    ]
    return {
        "game_type": rng.choices(
            ["REG", "WC", "PRE", "reg", "REG ", ""], [80, 8, 3, 3, 3, 3]
        )[0],
        "gameday": rng.choices(date_strings, [8, 3, 1, 1, 1, 1, 1])[0],
        "gametime": rng.choice(
            [
                "13:00",
                "9:30",
                " 0:05:09 ",
                "23:59:59",
                "24:00",
                "12:60",
                "1:5",
                "13:00:3",
                "TBD",
            ]
        ),
        "home_score": rng.choice([0, 10, 17]),
        "away_score": rng.choice([0, 10, 17]),
        "spread_line": rng.choice([-7.0, 0.0, 3.5, 7.0]),
        "total_line": rng.choice([17.0, 20.5]),
        "ftn": "x" if year == 2025 else None,
    }


def _make_dirty_roster_entry(
    rng: random.Random, teams: list[str], players: list[str]
) -> dict:
    return {
        "season": rng.choice([2021, 2023, 2024, 2026]),
        "week": rng.choice([1, 18]),
        "team": rng.choice(teams[-3:]),
        "gsis_id": rng.choice(players),
        "full_name": rng.choice(["Al Bé", "Al Bé "]),
        "position": rng.choice(["QB", "RB", "WR", "wr", ""]),
        "birth_date": datetime.date(1990, 1, rng.randrange(1, 3)),
        "height": rng.choice([70.0, 72.0]),
        "weight": rng.choice([200, 210]),
    }


def _make_dirty_box_score(
    rng: random.Random, games: list[dict], players: list[str]
) -> dict:
    game = rng.choice(games)
    kick_distances = [
        "32;45",
        " 7 ;7;;NA",
        "",
        "120;1200;045",
        "٣٢;-5;4.5",
        "33\n",
        "50\t;51",
    ]
    stat_columns = (
        "attempts",
        "sacks_suffered",
        "completions",
        "carries",
        "targets",
        "receptions",
        "passing_yards",
    )
    return (
        {
            "season": game["season"],
            "game_id": rng.choice([game["game_id"]] * 20 + ["unknown"]),
            "player_id": rng.choice(players),
        }
        | {name: rng.randrange(3) for name in stat_columns}
        | {
            f"fg_{result}_list": rng.choice(kick_distances)
            for result in ("made", "missed", "blocked")
        }
        | {"racr": NAN if game["season"] == 2013 else 1.5}
    )
