-- The failures of all 21 checks.
-- uses: stg_pbp, stg_schedules, fct_player_game, fct_team_game, dim_player, dim_team
WITH results(model, failures) AS (
    SELECT 'stg_pbp', MAP {'accepted:season_type': count(*) FILTER (season_type NOT IN ('REG', 'POST'))}
    FROM stg_pbp
    UNION ALL
    SELECT 'stg_schedules', MAP {
        'accepted:game_type': count(*) FILTER (game_type NOT IN ('REG', 'WC', 'DIV', 'CON', 'SB'))
    }
    FROM stg_schedules
    UNION ALL
    SELECT 'fct_player_game', MAP {
        'unique:grain': count(DISTINCT (player_id, game_id)) FILTER (copies > 1),
        'not_null:player_id': count(*) - count(player_id),
        'not_null:game_id': count(*) - count(game_id),
        'references:player_id': count(player_id) FILTER (player_id NOT IN (SELECT player_id FROM dim_player)),
        'references:team': count(team) FILTER (team NOT IN (SELECT team FROM dim_team)),
        'range:passing_success_rate': count(*) FILTER (passing_success_rate NOT BETWEEN 0 AND 1),
        'range:rushing_success_rate': count(*) FILTER (rushing_success_rate NOT BETWEEN 0 AND 1),
        'range:receiving_success_rate': count(*) FILTER (receiving_success_rate NOT BETWEEN 0 AND 1),
        'at_most:completions': count(*) FILTER (completions > pass_attempts),
        'at_most:receptions': count(*) FILTER (receptions > targets)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY player_id, game_id) AS copies FROM fct_player_game)
    UNION ALL
    SELECT 'fct_team_game', MAP {
        'unique:grain': count(DISTINCT (team, game_id)) FILTER (copies > 1),
        'not_null:team': count(*) - count(team),
        'not_null:game_id': count(*) - count(game_id),
        'references:team': count(team) FILTER (team NOT IN (SELECT team FROM dim_team)),
        'range:success_rate': count(*) FILTER (success_rate NOT BETWEEN 0 AND 1)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY team, game_id) AS copies FROM fct_team_game)
    UNION ALL
    SELECT 'dim_player', MAP {
        'unique:player_id': count(DISTINCT player_id) FILTER (copies > 1),
        'not_null:player_id': count(*) - count(player_id)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY player_id) AS copies FROM dim_player)
    UNION ALL
    SELECT 'dim_team', MAP {
        'unique:team': count(DISTINCT team) FILTER (copies > 1),
        'not_null:team': count(*) - count(team)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY team) AS copies FROM dim_team)
)
SELECT model, entry.key AS check_name, entry.value AS failures, entry.value = 0 AS passed
FROM (SELECT model, unnest(map_entries(failures)) AS entry FROM results)
