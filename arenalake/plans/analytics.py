"""Analytic questions over the marts: card and deck win rates, leaderboards, weekly rollups.

Joins between the two large facts are equi-joins on the battle id (no key holds
more than a few rows per battle, so the training-match opponent shared by a
tenth of all battles does not skew them). Aggregates run partial-then-final,
and the card dimension is joined after aggregating by card id, behind a size
check, so it never meets the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.functions import calendar as cal
from arenalake.operators.joins import broadcast_if_small, gathered, join_in_group


def _percent_1dp(wins, games):
    """wins / games * 100 rounded half away from zero to one decimal, in whole numbers until the last step."""
    tenths = F.call_function("div", wins * 2000 + games, games * 2)
    return (tenths.cast("decimal(5,0)") / 10).cast("decimal(4,1)")


def _win_rate_by_card_name(per_card: DataFrame, dim_cards: DataFrame, more_than: int) -> DataFrame:
    cards = broadcast_if_small(dim_cards.select("card_id", "card_name", "card_elixir_cost"))
    named = per_card.join(cards, "card_id")
    out = named.groupBy("card_name", "card_elixir_cost").agg(
        F.sum("games").alias("total_games"), F.sum("wins").alias("wins")
    )
    return (
        out.where(F.col("total_games") > more_than)
        .select(
            "card_name",
            "card_elixir_cost",
            "total_games",
            _percent_1dp(F.col("wins"), F.col("total_games")).alias("win_rate_pct"),
        )
        .orderBy(F.col("win_rate_pct").desc_nulls_last(), "card_name", "card_elixir_cost")
    )


def whole_hands(card_usage: DataFrame, played_by: str | None = None) -> DataFrame:
    """Card usage with the ``cards`` of each battle and player in one row; whole hands are returned as they are.

    Functions that take card usage also take whole hands of the log owners
    (:attr:`arenalake.plans.warehouse.Warehouse.player_hands`), which spare them an eightfold number of rows.
    """
    if "cards" in card_usage.columns:
        return card_usage
    if played_by is not None:
        card_usage = card_usage.where(F.col("played_by") == played_by)
    return gathered(card_usage, ["battle_id", "player_tag"], F.struct("card_id"), "cards")


def card_win_rate(
    fct_cards_usage: DataFrame,
    fct_battles: DataFrame,
    dim_cards: DataFrame,
    more_than: int = 5,
) -> DataFrame:
    """Games and win percentage per card name and cost for cards on the log owner's side.

    Usage joins battles on the battle id alone, so a battle logged by both
    players counts each card once per battle row. Battles are first reduced to
    one row per id (rows, wins), so the join is one-to-one.
    """
    per_battle = fct_battles.groupBy("battle_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("is_victory").alias("n_wins")
    )
    per_card = (
        whole_hands(fct_cards_usage, "Player")
        .join(per_battle, "battle_id")
        .select("n_rows", "n_wins", F.inline("cards"))
        .groupBy("card_id")
        .agg(F.sum("n_rows").alias("games"), F.sum("n_wins").alias("wins"))
    )
    return _win_rate_by_card_name(per_card, dim_cards, more_than)


def cards_with_battles(player_card_usage: DataFrame, battles: DataFrame) -> DataFrame:
    """Each card that a log owner played, with the columns of the owner's row in ``battles``."""
    hands = whole_hands(player_card_usage)
    return join_in_group(battles, hands, "battle_id", "player_tag").select(*battles.columns, F.inline("cards"))


def _player_usage_with_outcome(fct_cards_usage: DataFrame, fct_battles: DataFrame) -> DataFrame:
    battles = fct_battles.select("battle_id", "player_tag", "game_mode_id", "is_victory")
    return cards_with_battles(whole_hands(fct_cards_usage, "Player"), battles)


def card_win_rate_per_side(
    fct_cards_usage: DataFrame,
    fct_battles: DataFrame,
    dim_cards: DataFrame,
    more_than: int = 5,
) -> DataFrame:
    """As :func:`card_win_rate`, but each card counts once per player and battle with that player's outcome."""
    per_card = (
        _player_usage_with_outcome(fct_cards_usage, fct_battles)
        .groupBy("card_id")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("is_victory").alias("wins"))
    )
    return _win_rate_by_card_name(per_card, dim_cards, more_than)


def card_win_rate_by_mode(fct_cards_usage: DataFrame, fct_battles: DataFrame) -> DataFrame:
    """Games, wins and win rate per game mode and card for the log owner's side."""
    return (
        _player_usage_with_outcome(fct_cards_usage, fct_battles)
        .groupBy("game_mode_id", "card_id")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("is_victory").cast("bigint").alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("games"))
    )


def battle_decks(fct_cards_usage: DataFrame, fct_battles: DataFrame) -> DataFrame:
    """Battles whose log owner used exactly eight different cards, with these in ascending order."""
    different = F.array_sort(F.array_distinct(F.array_compact(F.col("cards.card_id"))))
    decks = whole_hands(fct_cards_usage, "Player").withColumn("cards", different).where(F.size("cards") == 8)
    battles = fct_battles.select("battle_id", "player_tag", "is_victory")
    return join_in_group(battles, decks, "battle_id", "player_tag")


def deck_win_rates(
    fct_cards_usage: DataFrame, fct_battles: DataFrame, min_games: int = 20
) -> DataFrame:
    """Games and win rate per exact eight-card deck played on the log owner's side."""
    return (
        battle_decks(fct_cards_usage, fct_battles)
        .groupBy(F.concat_ws("-", F.transform("cards", lambda c: c.cast("string"))).alias("deck"))
        .agg(F.count(F.lit(1)).alias("games"), F.sum("is_victory").cast("bigint").alias("wins"))
        .where(F.col("games") >= min_games)
        .withColumn("win_rate", F.col("wins") / F.col("games"))
    )


def card_matchups(
    fct_cards_usage: DataFrame, fct_battles: DataFrame, min_games: int = 50
) -> DataFrame:
    """Win rate of each card against each opposing card.

    Each side's cards are first gathered per (battle, player) into a short list
    (a deck is 8 cards), both lists are attached to the battle row by equi-joins,
    and the pairs are generated inside the row, at most one deck times one deck.
    """
    hands = fct_cards_usage.groupBy("battle_id", "player_tag").agg(
        F.collect_list(F.struct(F.col("card_id").alias("id"))).alias("cards")
    )
    battles = fct_battles.where(F.col("opp_tag").isNotNull()).select(
        "battle_id", "player_tag", "opp_tag", "is_victory"
    )
    pairs = (
        join_in_group(battles, hands.withColumnRenamed("cards", "cards_a"), "battle_id", "player_tag")
        .transform(join_in_group, hands.withColumnRenamed("cards", "cards_b"), "battle_id", "opp_tag", "player_tag")
        .select("is_victory", F.explode("cards_a").alias("a"), "cards_b")
        .select("is_victory", F.col("a.id").alias("card_a"), F.explode("cards_b").alias("b"))
        .select("is_victory", "card_a", F.col("b.id").alias("card_b"))
    )
    return (
        pairs.groupBy("card_a", "card_b")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("is_victory").cast("bigint").alias("wins"))
        .where(F.col("games") >= min_games)
        .withColumn("win_rate", F.col("wins") / F.col("games"))
    )


def daily_leaderboard(
    fct_player_daily_stats: DataFrame, dim_players: DataFrame, as_of=None
) -> DataFrame:
    """One day's trophies, wins and trophy change under each player's latest name.

    ``as_of`` is a date; None means the latest landing day present, found by an
    aggregate joined back rather than a value pulled to the driver. The day is
    filtered after the deltas were computed over the full history.
    """
    stats = fct_player_daily_stats
    if as_of is None:
        latest = stats.agg(F.max("snapshot_date").alias("__day"))
        day = stats.join(F.broadcast(latest), F.col("snapshot_date") == F.col("__day")).drop("__day")
    else:
        day = stats.where(F.col("snapshot_date") == F.lit(as_of))
    names = dim_players.select("player_tag", "player_name")
    return (
        day.join(names, "player_tag")
        .select("player_name", "total_trophies", "daily_wins", "daily_trophy_change")
        .orderBy(F.col("total_trophies").desc_nulls_last(), F.col("player_name").asc_nulls_first())
    )


def card_meta_trend(player_card_usage: DataFrame, fct_battles: DataFrame) -> DataFrame:
    """Week-over-week play rate and win rate of each card within each game mode.

    Per game mode, ISO week (Monday start, from the battle time) and card: games
    on the log owner's side, wins, the mode's battle rows that week, play rate
    (games per battle row), win rate, and both rates' change from the week
    before. A card that was not played in a week has a play rate of 0 and no win
    rate; it has a row for the first such week, which shows the drop. There is no
    change from a week in which the mode had no battles. Battles without a time
    are left out; battles without a mode form their own group.
    """
    battles = fct_battles.where(F.col("battle_time").isNotNull()).select(
        "battle_id",
        "player_tag",
        "game_mode_id",
        "is_victory",
        cal.iso_week_start(F.to_date("battle_time")).alias("week_start"),
    )
    per_mode = battles.groupBy("game_mode_id", "week_start").agg(F.count(F.lit(1)).alias("battles"))
    modes = _with_week_before(per_mode, ["game_mode_id"], ["battles"]).where("battles > 0")
    per_card = (
        cards_with_battles(player_card_usage, battles)
        .groupBy("game_mode_id", "week_start", "card_id")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("is_victory").cast("bigint").alias("wins"))
    )
    cards = _with_week_before(per_card, ["game_mode_id", "card_id"], ["games", "wins"])
    modes = modes.withColumnsRenamed({"game_mode_id": "__mode", "week_start": "__week"})
    joined = cards.join(
        modes, F.col("game_mode_id").eqNullSafe(F.col("__mode")) & (F.col("week_start") == F.col("__week"))
    )
    play_rate, win_rate = F.col("games") / F.col("battles"), F.try_divide("wins", "games")
    return joined.select(
        "game_mode_id",
        "week_start",
        "card_id",
        "games",
        "wins",
        "battles",
        play_rate.alias("play_rate"),
        win_rate.alias("win_rate"),
        (play_rate - F.try_divide("games_before", "battles_before")).alias("play_rate_change"),
        (win_rate - F.try_divide("wins_before", "games_before")).alias("win_rate_change"),
    )


def _with_week_before(weekly: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    """Weekly counts beside those of the week before (``_before``), 0 where there is no row.

    Every row also counts as the week before of the next one, so one aggregate does.
    """
    none = [F.lit(0).cast("bigint").alias(c) for c in counts]
    now = weekly.select(*keys, "week_start", *counts, *(F.lit(0).cast("bigint").alias(f"{c}_before") for c in counts))
    later = weekly.select(
        *keys, F.date_add("week_start", 7).alias("week_start"), *none, *(F.col(c).alias(f"{c}_before") for c in counts)
    )
    sums = [F.sum(c).cast("bigint").alias(c) for c in [*counts, *(f"{c}_before" for c in counts)]]
    return now.union(later).groupBy(*keys, "week_start").agg(*sums)


def clan_weekly_donations(stg_clan_members: DataFrame) -> DataFrame:
    """Weekly donation totals per clan from each member's running weekly counter.

    A member's value for a week is the one on their latest snapshot that week in
    that clan (null as 0); the clan's total is the sum over members.
    """
    m = stg_clan_members.where(F.col("clan_tag").isNotNull() & F.col("member_tag").isNotNull())
    per_member = m.groupBy(
        "clan_tag", cal.iso_week_start("snapshot_date").alias("week_start"), "member_tag"
    ).agg(
        F.max_by(F.coalesce("member_donations", F.lit(0)), "snapshot_date").alias("d"),
        F.max_by(F.coalesce("member_donations_received", F.lit(0)), "snapshot_date").alias("r"),
    )
    return per_member.groupBy("clan_tag", "week_start").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("d").cast("bigint").alias("total_donations"),
        F.sum("r").cast("bigint").alias("total_received"),
    )


def clan_activity_report(stg_clan_members: DataFrame, fct_player_daily_stats: DataFrame) -> DataFrame:
    """Per clan and ISO week: roster members seen, members who battled, and their battles.

    Roster rows (non-null clan and member) are joined to the member's daily
    stats of the same day; a player on two rosters that day counts for both
    clans. ``battles`` sums the members' daily battle counts (nulls ignored).
    """
    roster = stg_clan_members.where(F.col("clan_tag").isNotNull() & F.col("member_tag").isNotNull()).select(
        "clan_tag", "member_tag", "snapshot_date"
    )
    stats = fct_player_daily_stats.select(
        F.col("player_tag").alias("member_tag"), "snapshot_date", "daily_battles_played"
    )
    joined = roster.join(stats, ["member_tag", "snapshot_date"], "left")
    return joined.groupBy("clan_tag", cal.iso_week_start("snapshot_date").alias("week_start")).agg(
        F.count_distinct("member_tag").alias("members"),
        F.count_distinct(F.when(F.col("daily_battles_played") > 0, F.col("member_tag"))).alias("active_members"),
        F.sum("daily_battles_played").cast("bigint").alias("battles"),
    )


def player_weekly_summary(fct_player_daily_stats: DataFrame) -> DataFrame:
    """Per player and ISO week: days observed, battles, wins, trophy change and closing trophies."""
    s = fct_player_daily_stats.where(F.col("player_tag").isNotNull())
    return s.groupBy("player_tag", cal.iso_week_start("snapshot_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("daily_battles_played").cast("bigint").alias("battles"),
        F.sum("daily_wins").cast("bigint").alias("wins"),
        F.sum("daily_trophy_change").cast("bigint").alias("trophy_change"),
        F.max_by("total_trophies", "snapshot_date").alias("closing_trophies"),
    )


def card_upgrades(fct_player_card_holdings: DataFrame) -> DataFrame:
    """Each sighting of a deck card at a higher level than at its previous sighting."""
    from pyspark.sql import Window

    h = fct_player_card_holdings.where(
        (F.col("card_type_category") == "Standard")
        & F.col("player_tag").isNotNull()
        & F.col("card_id").isNotNull()
        & F.col("card_level").isNotNull()
    )
    w = Window.partitionBy("player_tag", "card_id").orderBy("snapshot_date")
    return (
        h.select(
            "player_tag",
            "card_id",
            "snapshot_date",
            F.lag("card_level", 1).over(w).alias("from_level"),
            F.col("card_level").alias("to_level"),
        )
        .where(F.col("to_level") > F.col("from_level"))
    )


def approx_distinct_opponents(fct_battles: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct opponents per player from mergeable HLL sketches.

    Sketches merge map-side, so a player with a huge share of the rows costs one
    sketch per partition, not one shuffle row per battle. With ``lg_config_k`` =
    14 the relative standard error is about 0.8%; small counts are held exactly
    until the sketch leaves its list mode.
    """
    return (
        fct_battles.where(F.col("player_tag").isNotNull())
        .groupBy("player_tag")
        .agg(
            F.count(F.lit(1)).alias("rows_seen"),
            F.hll_sketch_agg("opp_tag", lg_config_k).alias("__sketch"),
        )
        .select(
            "player_tag",
            "rows_seen",
            F.hll_sketch_estimate("__sketch").cast("double").alias("approx_opponents"),
        )
    )


def approx_trophy_quantiles(stg_players: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of trophies per landing day.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with a
    rank error of about 1/``accuracy`` of the group size.
    """
    return (
        stg_players.where(F.col("player_trophies").isNotNull())
        .groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("n_players"),
            F.percentile_approx("player_trophies", [0.5, 0.9], accuracy).alias("__q"),
        )
        .select(
            "snapshot_date",
            "n_players",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
        )
    )


# Reference SQL (DuckDB dialect) stating what the analytic queries return. --------
# Each reads the mart steps of the same names.

CARD_WIN_RATE_BY_MODE_SQL = """
SELECT b.game_mode_id, u.card_id, count(*) AS games, CAST(sum(b.is_victory) AS BIGINT) AS wins,
       sum(b.is_victory) / count(*) AS win_rate
FROM fct_cards_usage u
JOIN fct_battles b ON u.battle_id = b.battle_id AND u.player_tag = b.player_tag
WHERE u.played_by = 'Player'
GROUP BY 1, 2
"""

DECK_WIN_RATES_SQL = """
WITH decks AS (
    SELECT battle_id, player_tag, list_sort(list(DISTINCT card_id)) AS cards
    FROM fct_cards_usage
    WHERE played_by = 'Player' AND card_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT array_to_string(d.cards, '-') AS deck, count(*) AS games, CAST(sum(b.is_victory) AS BIGINT) AS wins,
       sum(b.is_victory) / count(*) AS win_rate
FROM fct_battles b JOIN decks d ON b.battle_id = d.battle_id AND b.player_tag = d.player_tag
WHERE len(d.cards) = 8
GROUP BY 1
HAVING count(*) >= 20
"""

CARD_MATCHUPS_SQL = """
SELECT a.card_id AS card_a, o.card_id AS card_b, count(*) AS games, CAST(sum(b.is_victory) AS BIGINT) AS wins,
       sum(b.is_victory) / count(*) AS win_rate
FROM fct_battles b
JOIN fct_cards_usage a ON a.battle_id = b.battle_id AND a.player_tag = b.player_tag
JOIN fct_cards_usage o ON o.battle_id = b.battle_id AND o.player_tag = b.opp_tag
WHERE b.opp_tag IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 50
"""

CLAN_WEEKLY_DONATIONS_SQL = """
WITH m AS (
    SELECT clan_tag, member_tag, snapshot_date,
           snapshot_date - CAST(isodow(snapshot_date) - 1 AS INTEGER) AS week_start,
           coalesce(member_donations, 0) AS d, coalesce(member_donations_received, 0) AS r
    FROM stg_clan_members
    WHERE clan_tag IS NOT NULL AND member_tag IS NOT NULL
), latest AS (
    SELECT clan_tag, week_start, member_tag, arg_max(d, snapshot_date) AS d, arg_max(r, snapshot_date) AS r
    FROM m GROUP BY 1, 2, 3
)
SELECT clan_tag, week_start, count(*) AS members, CAST(sum(d) AS BIGINT) AS total_donations,
       CAST(sum(r) AS BIGINT) AS total_received
FROM latest GROUP BY 1, 2
"""

PLAYER_WEEKLY_SUMMARY_SQL = """
SELECT player_tag, snapshot_date - CAST(isodow(snapshot_date) - 1 AS INTEGER) AS week_start,
       count(*) AS days, CAST(sum(daily_battles_played) AS BIGINT) AS battles,
       CAST(sum(daily_wins) AS BIGINT) AS wins, CAST(sum(daily_trophy_change) AS BIGINT) AS trophy_change,
       arg_max_null(total_trophies, snapshot_date) AS closing_trophies
FROM fct_player_daily_stats
WHERE player_tag IS NOT NULL
GROUP BY 1, 2
"""

CARD_UPGRADES_SQL = """
SELECT player_tag, card_id, snapshot_date, from_level, to_level FROM (
    SELECT player_tag, card_id, snapshot_date,
           lag(card_level) OVER (PARTITION BY player_tag, card_id ORDER BY snapshot_date) AS from_level,
           card_level AS to_level
    FROM fct_player_card_holdings
    WHERE card_type_category = 'Standard' AND player_tag IS NOT NULL AND card_id IS NOT NULL
      AND card_level IS NOT NULL
) WHERE to_level > from_level
"""

CARD_META_TREND_SQL = """
WITH b AS (
    SELECT battle_id, player_tag, game_mode_id, is_victory,
           CAST(battle_time AS DATE) - CAST(isodow(CAST(battle_time AS DATE)) - 1 AS INTEGER) AS week_start
    FROM fct_battles WHERE battle_time IS NOT NULL
), per_mode AS (
    SELECT game_mode_id, week_start, count(*) AS battles FROM b GROUP BY 1, 2
), per_card AS (
    SELECT b.game_mode_id, b.week_start, u.card_id, count(*) AS games, CAST(sum(b.is_victory) AS BIGINT) AS wins
    FROM fct_cards_usage u JOIN b ON u.battle_id = b.battle_id AND u.player_tag = b.player_tag
    WHERE u.played_by = 'Player'
    GROUP BY 1, 2, 3
), weeks AS (
    SELECT game_mode_id, week_start, card_id FROM per_card
    UNION SELECT game_mode_id, week_start + 7, card_id FROM per_card
), rates AS (
    SELECT w.game_mode_id, w.week_start, w.card_id, coalesce(c.games, 0) AS games, coalesce(c.wins, 0) AS wins, m.battles,
           coalesce(c.games, 0) / m.battles AS play_rate, c.wins / c.games AS win_rate
    FROM weeks w
    JOIN per_mode m ON w.game_mode_id IS NOT DISTINCT FROM m.game_mode_id AND w.week_start = m.week_start
    LEFT JOIN per_card c ON w.game_mode_id IS NOT DISTINCT FROM c.game_mode_id
      AND w.week_start = c.week_start AND w.card_id = c.card_id
)
SELECT r.*, r.play_rate - coalesce(c.games, 0) / m.battles AS play_rate_change,
       r.win_rate - c.wins / c.games AS win_rate_change
FROM rates r
LEFT JOIN per_mode m ON r.game_mode_id IS NOT DISTINCT FROM m.game_mode_id AND r.week_start = m.week_start + 7
LEFT JOIN per_card c ON r.game_mode_id IS NOT DISTINCT FROM c.game_mode_id
  AND r.week_start = c.week_start + 7 AND r.card_id = c.card_id
"""

CLAN_ACTIVITY_REPORT_SQL = """
SELECT r.clan_tag, r.snapshot_date - CAST(isodow(r.snapshot_date) - 1 AS INTEGER) AS week_start,
       count(DISTINCT r.member_tag) AS members,
       count(DISTINCT CASE WHEN s.daily_battles_played > 0 THEN r.member_tag END) AS active_members,
       CAST(sum(s.daily_battles_played) AS BIGINT) AS battles
FROM stg_clan_members r
LEFT JOIN fct_player_daily_stats s ON s.player_tag = r.member_tag AND s.snapshot_date = r.snapshot_date
WHERE r.clan_tag IS NOT NULL AND r.member_tag IS NOT NULL
GROUP BY 1, 2
"""
