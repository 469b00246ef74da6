-- Each player's game, from every play that they took part in, whatever the role.
-- uses: counted_plays
WITH involved AS (
    SELECT
        *,
        player_id = passer_player_id AS threw,
        player_id = rusher_player_id AS ran,
        player_id = receiver_player_id AS targeted
    FROM (
        SELECT *, unnest(list_distinct([passer_player_id, rusher_player_id, receiver_player_id])) AS player_id
        FROM counted_plays
    )
)
SELECT
    player_id,
    game_id,
    coalesce(
        max(passer_player_name) FILTER (threw),
        max(rusher_player_name) FILTER (ran),
        max(receiver_player_name) FILTER (targeted)
    ) AS player_name,
    coalesce(max(season) FILTER (threw), max(season) FILTER (ran), max(season)) AS season,
    coalesce(max(week) FILTER (threw), max(week) FILTER (ran), max(week)) AS week,
    coalesce(max(season_type) FILTER (threw), max(season_type) FILTER (ran), max(season_type)) AS season_type,
    coalesce(max(posteam) FILTER (threw), max(posteam) FILTER (ran), max(posteam)) AS team,
    coalesce(max(defteam) FILTER (threw), max(defteam) FILTER (ran), max(defteam)) AS opponent,
    sum(pass_attempt) FILTER (threw) AS pass_attempts,
    sum(complete_pass) FILTER (threw) AS completions,
    sum(passing_yards) FILTER (threw) AS passing_yards,
    sum(pass_touchdown) FILTER (threw) AS passing_tds,
    sum(interception) FILTER (threw) AS interceptions,
    sum(sack) FILTER (threw) AS sacks,
    sum(air_yards) FILTER (threw) AS air_yards,
    avg(cpoe) FILTER (threw) AS cpoe,
    sum(epa) FILTER (threw) AS passing_epa,
    avg(epa) FILTER (threw) AS passing_epa_per_play,
    avg(success) FILTER (threw) AS passing_success_rate,
    sum(rush_attempt) FILTER (ran) AS carries,
    sum(rushing_yards) FILTER (ran) AS rushing_yards,
    sum(rush_touchdown) FILTER (ran) AS rushing_tds,
    sum(epa) FILTER (ran) AS rushing_epa,
    avg(epa) FILTER (ran) AS rushing_epa_per_play,
    avg(success) FILTER (ran) AS rushing_success_rate,
    nullif(count(*) FILTER (targeted), 0) AS targets,
    sum(complete_pass) FILTER (targeted) AS receptions,
    sum(receiving_yards) FILTER (targeted) AS receiving_yards,
    sum(pass_touchdown) FILTER (targeted) AS receiving_tds,
    sum(epa) FILTER (targeted) AS receiving_epa,
    avg(epa) FILTER (targeted) AS receiving_epa_per_play,
    avg(success) FILTER (targeted) AS receiving_success_rate
FROM involved
GROUP BY player_id, game_id
