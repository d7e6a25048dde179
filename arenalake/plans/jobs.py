"""Ready-to-run jobs: each takes a Spark session and the folder holding the payload tables.

These are the entry points a scheduler or a notebook calls. Each reads the
Parquet payload tables under ``root`` (``battle_logs``, ``player_profiles``,
``clan_profiles``, ``card_catalog``, ``clan_rankings``, ``watch_list``, ...),
builds the plan with the library's operators and returns the result DataFrame
without running it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.functions.calendar import calendar_columns
from arenalake.operators import calendars as cl
from arenalake.operators import components as cc
from arenalake.operators import enrich as en
from arenalake.operators import flatten as fl
from arenalake.operators import quality as qc
from arenalake.operators import reshape as rs
from arenalake.plans import activity as ac
from arenalake.plans import analytics as an
from arenalake.plans import battles as bt
from arenalake.plans import checks as chk
from arenalake.plans import decks as dk
from arenalake.plans import discovery as dc
from arenalake.plans import drift as dr
from arenalake.plans import erasure
from arenalake.plans import history as hs
from arenalake.plans import outcomes as oc
from arenalake.plans import runs
from arenalake.sources import archive, landing
from arenalake.sources.storage import new_folder
from arenalake.plans.warehouse import Warehouse
from arenalake.sources.raw import read_table


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.from_payload_tables(spark, root)


def _logs(spark, root):
    return read_table(spark, root, "battle_logs")


def _players(spark, root):
    return read_table(spark, root, "player_profiles")


def _clans(spark, root):
    return read_table(spark, root, "clan_profiles")


def _catalog(spark, root):
    return read_table(spark, root, "card_catalog")


# Flattening --------------------------------------------------------------

def flatten_cards(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_cards(_catalog(spark, root))


def flatten_support_cards(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_support_cards(_catalog(spark, root))


def flatten_players(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_players(_players(spark, root))


def flatten_clans(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_clans(_clans(spark, root))


def flatten_decks(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_decks(_players(spark, root))


def flatten_deck_support(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_deck_support(_players(spark, root))


def flatten_members(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_members(_clans(spark, root))


def identify_battles(spark: SparkSession, root: str) -> DataFrame:
    logs = fl.identify_battles(_logs(spark, root))
    return logs.select("file_tag", fl.snapshot_date_of().alias("snapshot_date"), "battle_id")


def flatten_battles(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_battles(_logs(spark, root))


def flatten_team_cards(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_team_cards(_logs(spark, root))


def flatten_opponent_cards(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_opponent_cards(_logs(spark, root))


# Staging -----------------------------------------------------------------

def stg_players(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_players


def stg_clans(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_clans


def stg_clan_members(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_clan_members


def stg_cards(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_cards


def stg_support_cards(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_support_cards


def stg_player_cards(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_player_cards


def stg_player_support_card(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_player_support_card


def stg_battle_info(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_battle_info


def stg_player_cards_battle_log(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_player_cards_battle_log


def stg_opp_cards_battle_log(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_opp_cards_battle_log


# Marts -------------------------------------------------------------------

def dim_cards(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_cards


def dim_players(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_players


def dim_clans(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_clans


def dim_game_modes(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_game_modes


def fct_battles(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fct_battles


def fct_cards_usage(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fct_cards_usage


def fct_player_card_holdings(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fct_player_card_holdings


def fct_player_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fct_player_daily_stats


# Analytics ---------------------------------------------------------------

def card_win_rate(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return an.card_win_rate(w.player_hands, w.fct_battles, w.dim_cards, more_than=5)


def card_win_rate_per_side(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return an.card_win_rate_per_side(w.player_hands, w.fct_battles, w.dim_cards, more_than=5)


def card_win_rate_by_mode(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return an.card_win_rate_by_mode(w.player_hands, w.fct_battles)


def deck_win_rates(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return an.deck_win_rates(w.player_hands, w.fct_battles, min_games=20)


def war_lineups(spark: SparkSession, root: str) -> DataFrame:
    """The hundred best line-ups of four proven decks that share no card."""
    return dk.war_lineups(deck_win_rates(spark, root))


def card_matchups(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return an.card_matchups(w.fct_cards_usage, w.fct_battles, min_games=50)


def daily_leaderboard(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The leaderboard of ``as_of``; by default the latest landing day in the tables."""
    w = _wh(spark, root)
    return an.daily_leaderboard(w.fct_player_daily_stats, w.dim_players, as_of)


def card_meta_trend(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week play and win rates of each card per game mode."""
    w = _wh(spark, root)
    return an.card_meta_trend(w.player_hands, w.fct_battles)


def clan_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly roster size, active members and battles per clan."""
    w = _wh(spark, root)
    return an.clan_activity_report(w.stg_clan_members, w.fct_player_daily_stats)


def clan_weekly_donations(spark: SparkSession, root: str) -> DataFrame:
    return an.clan_weekly_donations(_wh(spark, root).stg_clan_members)


def player_weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    return an.player_weekly_summary(_wh(spark, root).fct_player_daily_stats)


def card_upgrades(spark: SparkSession, root: str) -> DataFrame:
    return an.card_upgrades(_wh(spark, root).fct_player_card_holdings)


def approx_distinct_opponents(spark: SparkSession, root: str) -> DataFrame:
    return an.approx_distinct_opponents(_wh(spark, root).fct_battles)


def approx_trophy_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return an.approx_trophy_quantiles(_wh(spark, root).stg_players)


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Battles and players of every hour, and the players of three game modes."""
    return ac.activity(_wh(spark, root).stg_battle_info)


def _decks(w: Warehouse) -> DataFrame:
    return dk.distinct_decks(w.player_hands, w.fct_battles)


def deck_archetypes(spark: SparkSession, root: str) -> DataFrame:
    """All decks played, in at most twenty archetypes of similar ones."""
    return dk.deck_archetypes(_decks(_wh(spark, root)))


def card_combos(spark: SparkSession, root: str) -> DataFrame:
    """Sets of cards that at least 1% of the decks in battles hold."""
    return dk.card_combos(_decks(_wh(spark, root)))


def card_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Three cards for each player that win most often beside those of the current deck."""
    w = _wh(spark, root)
    return dk.card_recommendations(_decks(w), w.fct_player_card_holdings, w.dim_cards)


# Battles in time order -------------------------------------------------------

def play_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each player's sittings with results and longest losing streak."""
    return bt.play_sessions(_wh(spark, root).stg_battle_info)


def fetch_schedule(spark: SparkSession, root: str) -> DataFrame:
    """How many times a day each player's battle log must be fetched to lose no battle."""
    return bt.fetch_schedule(_wh(spark, root).stg_battle_info)


def clan_battle_record(spark: SparkSession, root: str) -> DataFrame:
    """How each clan fares against every other, each battle counted for the clans of its day."""
    w = _wh(spark, root)
    return bt.clan_battle_record(w.fct_battles, hs.player_history(w.stg_players))


def card_trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of days between lasting shifts of each card's win rate."""
    w = _wh(spark, root)
    return bt.card_trend_breaks(w.player_hands, w.fct_battles)


# Changes and gaps between landing days --------------------------------------

def raw_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """How often every field of the raw documents is filled each landing day."""
    return dr.raw_field_drift({"battle_log": _logs(spark, root), "player": _players(spark, root), "clan": _clans(spark, root)})



def player_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of each player's name and clan."""
    return hs.player_history(_wh(spark, root).stg_players)


def roster_changes(spark: SparkSession, root: str) -> DataFrame:
    """Members who joined or left a clan or changed role, from one roster to the next."""
    return hs.roster_changes(_wh(spark, root).stg_clan_members)


def battle_log_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Battles fought between fetches, and how many of them the logs captured."""
    w = _wh(spark, root)
    return hs.battle_log_coverage(w.stg_players, w.landing["landing_battle_info"])


def missing_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that were due on any landing day but did not land, top 1 clan."""
    payloads = {"player": _players(spark, root), "battle_log": _logs(spark, root), "clan": _clans(spark, root)}
    days = set()
    for table in payloads.values():
        days |= {r.d for r in table.select(F.make_date("year", "month", "day").alias("d")).distinct().collect()}
    return hs.missing_documents(
        payloads, read_table(spark, root, "clan_rankings"), _watch_list(spark, root), sorted(days), 1
    )


def player_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive every week's player summary in its own schema, then find each player's best week."""
    hs.archive_weeks(spark, player_weekly_summary(spark, root))
    return hs.player_records(spark)


# Data-quality checks, each on the mart or staging table it guards --------

CARD_RARITIES = ["common", "rare", "epic", "legendary", "champion"]


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Card ids listed more than once in the standard card catalog."""
    return qc.check_unique(_wh(spark, root).stg_cards, "card_id")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Player documents landed without a tag (unreadable documents)."""
    landed = fl.flatten_players(_players(spark, root))
    return qc.check_not_null(landed, "tag").select(
        "tag", "name", "expLevel", "trophies", "year", "month", "day", "snapshot_date"
    )


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Card rarities outside the five known ones (case and spaces matter)."""
    return qc.check_accepted_values(_wh(spark, root).dim_cards, "card_rarity", CARD_RARITIES)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Card usages whose card is missing from the card dimension."""
    w = _wh(spark, root)
    bad = qc.check_relationships(w.fct_cards_usage, "card_id", w.dim_cards, "card_id")
    return bad.select("usage_key", "battle_id", "player_tag", "card_id")


def check_relationships_where(spark: SparkSession, root: str) -> DataFrame:
    """Log-owner-side usages by players with no player profile (untracked teammates)."""
    w = _wh(spark, root)
    bad = qc.check_relationships_where(
        w.fct_cards_usage, "player_tag", w.dim_players, "player_tag",
        from_condition=F.col("played_by") == "Player",
    )
    return bad.select("usage_key", "battle_id", "player_tag")


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    """Daily stats whose battle count went down."""
    stats = _wh(spark, root).fct_player_daily_stats
    bad = qc.check_expression(stats, ">= 0", column="daily_battles_played")
    return bad.select("daily_stats_key", "player_tag", "snapshot_date", "daily_battles_played")


def check_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    """Battles whose owner's crowns are outside 0 to 3."""
    b = _wh(spark, root).stg_battle_info
    bad = qc.check_accepted_range(b, "player_crowns", 0, 3, inclusive=True)
    return bad.select("battle_id", "player_tag", "player_crowns")


def check_at_least_one(spark: SparkSession, root: str) -> DataFrame:
    """Landing days on which no player has a trophy count."""
    return qc.check_at_least_one(_wh(spark, root).stg_players, "player_trophies", ["snapshot_date"])


def check_cardinality_equality(spark: SparkSession, root: str) -> DataFrame:
    """Battle ids whose row counts differ between the battle and usage facts."""
    w = _wh(spark, root)
    return qc.check_cardinality_equality(w.fct_battles, "battle_id", w.fct_cards_usage, "battle_id")


def check_equal_rowcount(spark: SparkSession, root: str) -> DataFrame:
    """Landing days whose battle staging and battle fact row counts differ."""
    w = _wh(spark, root)
    return qc.check_equal_rowcount(w.stg_battle_info, w.fct_battles, ["snapshot_date"])


def check_fewer_rows_than(spark: SparkSession, root: str) -> DataFrame:
    """Landing days where the battle fact is not smaller than the usage fact."""
    w = _wh(spark, root)
    return qc.check_fewer_rows_than(w.fct_battles, w.fct_cards_usage, ["snapshot_date"])


def check_equality(spark: SparkSession, root: str) -> DataFrame:
    """Battle ids present in one of the battle and usage facts but not the other."""
    w = _wh(spark, root)
    return qc.check_equality(
        w.fct_battles.select("battle_id"), w.fct_cards_usage.select("battle_id"), ["battle_id"]
    )


def clan_membership_spans(stg_clan_members: DataFrame) -> DataFrame:
    """Per member and clan: first day seen, and the day after the last day seen."""
    return stg_clan_members.groupBy("member_tag", "clan_tag").agg(
        F.min("snapshot_date").alias("lower_bound"),
        F.date_add(F.max("snapshot_date"), 1).alias("upper_bound"),
    )


def check_exclusive_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Clan membership spans of one player that overlap, are inverted or lack a bound."""
    spans = clan_membership_spans(_wh(spark, root).stg_clan_members)
    bad = qc.check_exclusive_ranges(
        spans, "lower_bound", "upper_bound", ["member_tag"], gaps="allowed",
        zero_length_range_allowed=True,
    )
    return bad.select("member_tag", "clan_tag", "lower_bound", "upper_bound", "reason")


def check_not_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Training matches among the battles (a deny-listed mode name)."""
    b = _wh(spark, root).stg_battle_info
    return qc.check_not_accepted_values(b, "game_mode_name", ["Training Match"])


def check_not_constant(spark: SparkSession, root: str) -> DataFrame:
    """Players whose battle count never changed over the period."""
    return qc.check_not_constant(_wh(spark, root).stg_players, "player_battle_count", ["player_tag"])


def check_not_empty_string(spark: SparkSession, root: str) -> DataFrame:
    """Roster entries with an empty role after trimming spaces."""
    m = _wh(spark, root).stg_clan_members
    bad = qc.check_not_empty_string(m, "member_role", trim_whitespace=True)
    return bad.select("clan_tag", "member_tag", "snapshot_date", "member_role")


def check_not_null_proportion(spark: SparkSession, root: str) -> DataFrame:
    """Landing days on which more than 0.5% of roster entries lack donations."""
    m = _wh(spark, root).stg_clan_members
    return qc.check_not_null_proportion(m, "member_donations", 0.995, 1.0, ["snapshot_date"])


def check_recency(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Players whose newest battle is more than 3 days before ``as_of``.

    By default ``as_of`` is the end of the latest landing day in the tables,
    found with an aggregate rather than read from the clock.
    """
    b = _wh(spark, root).stg_battle_info
    if as_of is None:
        clock = b.agg(
            F.to_timestamp_ntz(F.date_add(F.max("snapshot_date"), 1).cast("string")).alias("as_of")
        )
        return qc.check_recency(b, "battle_time", clock, "day", 3, ["player_tag"])
    return qc.check_recency(b, "battle_time", as_of, "day", 3, ["player_tag"])


def check_sequential_values(spark: SparkSession, root: str) -> DataFrame:
    """Player snapshots that do not follow the previous one by exactly one day."""
    p = _wh(spark, root).stg_players.select("player_tag", "snapshot_date")
    return qc.check_sequential_values(p, "snapshot_date", 1, "day", ["player_tag"]).select(
        "player_tag", "snapshot_date", "previous_snapshot_date"
    )


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Players listed on more than one roster on the same day."""
    m = _wh(spark, root).stg_clan_members
    return qc.check_unique_combination(m, ["member_tag", "snapshot_date"])


# Reshaping ---------------------------------------------------------------

def pivot_mode_counts(spark: SparkSession, root: str) -> DataFrame:
    """Battles per landing day in three chosen game modes, one column each."""
    b = _wh(spark, root).stg_battle_info
    out = rs.pivot(
        b, ["snapshot_date"], "game_mode_name", ["Ladder", "Ranked Ascent", "Training Match"],
        prefix="n_",
    )
    return out.select("snapshot_date", *[F.col(c).cast("bigint").alias(c) for c in out.columns[1:]])


def unpivot_player_counters(spark: SparkSession, root: str) -> DataFrame:
    """Player counters as (name, text value) rows, nulls kept."""
    p = _wh(spark, root).stg_players
    return rs.unpivot(
        p,
        ["player_tag", "snapshot_date"],
        ["player_trophies", "player_wins", "player_losses", "player_battle_count"],
    )


def union_card_logs(spark: SparkSession, root: str) -> DataFrame:
    """Both sides' battle card tables over the superset of their columns."""
    w = _wh(spark, root)
    return rs.union_relations(
        [w.stg_player_cards_battle_log, w.stg_opp_cards_battle_log],
        ["stg_player_cards_battle_log", "stg_opp_cards_battle_log"],
    )


def union_by_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Registers the payload tables as views, then unions those named like '%_PROFILES'."""
    for name in ("player_profiles", "clan_profiles", "battle_logs", "card_catalog"):
        read_table(spark, root, name).createOrReplaceTempView(name)
    return rs.union_by_pattern(
        spark, "%_PROFILES", include=["tag", "name", "year", "month", "day"]
    )


def select_except(spark: SparkSession, root: str) -> DataFrame:
    """Latest player state without win and loss counters, columns prefixed 'latest_'."""
    d = _wh(spark, root).dim_players
    return rs.select_except(d, ["PLAYER_WINS", "Player_Losses", "fav_card_id"], prefix="latest_")


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Deck cards with empty strings turned into nulls."""
    return rs.blank_to_null(fl.flatten_decks(_players(spark, root)))


def top_column_values(spark: SparkSession, root: str) -> DataFrame:
    """The five most played game modes."""
    return rs.top_column_values(_wh(spark, root).stg_battle_info, "game_mode_name", limit=5)


# Calendars ---------------------------------------------------------------

def _landing_days(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_players.select(F.col("snapshot_date").alias("date_day")).distinct()


def calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes of every landing day."""
    days = _landing_days(spark, root)
    return days.select("date_day", *[c.alias(n) for n, c in calendar_columns("date_day").items()])


def relative_periods(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Landing days relative to ``as_of`` (by default the latest landing day), n = 1."""
    days = _landing_days(spark, root)
    if as_of is not None:
        return cl.relative_periods(days, "date_day", F.lit(as_of), 1)
    latest = days.agg(F.max("date_day").alias("__as_of"))
    one = F.lit(1).alias("__one")
    joined = days.select("*", one).join(F.broadcast(latest.select("*", one)), "__one").drop("__one")
    return cl.relative_periods(joined, "date_day", F.col("__as_of"), 1).drop("__as_of")


def fiscal_year_dates(spark: SparkSession, root: str) -> DataFrame:
    """Retail fiscal year (closing in December, weeks from Monday) of every landing day."""
    return cl.fiscal_year_dates(_landing_days(spark, root), "date_day", 12, 1, 1)


def fiscal_periods(spark: SparkSession, root: str) -> DataFrame:
    """4-5-4 fiscal periods of every landing day."""
    return cl.fiscal_periods(_landing_days(spark, root), "date_day", 12, 1, 1)


# Enrichment ----------------------------------------------------------------

def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Battle times in Los Angeles time, as epoch seconds, and rounded to a day."""
    b = _wh(spark, root).stg_battle_info.where(F.col("battle_time").isNotNull())
    out = en.normalize_timestamps(b.select("battle_id", "player_tag", "battle_time"), "battle_time")
    return out


def url_parts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and utm_source of every page URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return en.url_parts(pages, "url", ["utm_source"])


def null_safe_measures(spark: SparkSession, root: str) -> DataFrame:
    """Games, net wins and win ratio per player snapshot, treating null counters as 0."""
    p = _wh(spark, root).stg_players.select("player_tag", "snapshot_date", "player_wins", "player_losses")
    out = en.null_safe_measures(
        p,
        sums={"games": ["player_wins", "player_losses"]},
        differences={"net_wins": ["player_wins", "player_losses"]},
        ratios={"win_ratio": ("player_wins", ["player_wins", "player_losses"])},
    )
    return out.select("player_tag", "snapshot_date", "games", "net_wins", "win_ratio")


def bucket_values(spark: SparkSession, root: str) -> DataFrame:
    """Trophy buckets of width 1000 over 0 to 12000 per player snapshot."""
    p = _wh(spark, root).stg_players.select("player_tag", "snapshot_date", "player_trophies")
    return en.bucket_values(p, "player_trophies", 0, 12000, 12)


# Discovery, landing and runs ------------------------------------------------

def _latest_landing_day(spark: SparkSession, root: str) -> dt.date:
    """The latest landing day of the player documents (one scalar aggregate)."""
    row = _players(spark, root).agg(F.max(F.make_date("year", "month", "day")).alias("d")).first()
    return row["d"]


def _watch_list(spark, root):
    return read_table(spark, root, "watch_list")


def tracked_entities(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Players and clans to fetch on ``as_of`` (by default the latest landing day), top 1 clan."""
    day = as_of or _latest_landing_day(spark, root)
    return dc.tracked_entities(
        read_table(spark, root, "clan_rankings"), _clans(spark, root), _watch_list(spark, root), day, 1
    )


def fetch_manifest(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Documents due on ``as_of`` (by default the latest landing day) with request paths and storage keys."""
    day = as_of or _latest_landing_day(spark, root)
    return dc.fetch_manifest(tracked_entities(spark, root, day), day)


def _payloads(spark, root) -> dict:
    return {
        "players": _players(spark, root),
        "clans": _clans(spark, root),
        "battle_logs": _logs(spark, root),
        "catalog": _catalog(spark, root),
    }


def land_raw_documents(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Land every payload of every day into a warehouse's raw zone; list the documents written."""
    lake = lake or new_folder(spark, "warehouse")
    docs = runs.declared_documents(_payloads(spark, root))
    landing.land_raw_documents(
        spark,
        lake,
        {"player": docs["players"], "battle_log": docs["battle_logs"], "clan": docs["clans"]},
        catalog=docs["catalog"],
    )
    return landing.landed_documents(spark, lake)


def compact_raw_documents(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Merge the raw documents of a warehouse into few files a day; without one, all payloads land in a new one."""
    if lake is None:
        lake = new_folder(spark, "warehouse")
        land_raw_documents(spark, root, lake)
    return archive.compact_raw_documents(spark, lake)


def load_landing_tables(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Load every landing day of the payload tables into the ten landing tables."""
    lake = lake or new_folder(spark, "warehouse")
    return runs.load_landing_tables(spark, lake, runs.declared_documents(_payloads(spark, root)))


def build_marts(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Load all landing days, then rebuild and publish the marts; row counts per mart table."""
    lake = lake or new_folder(spark, "warehouse")
    runs.load_landing_tables(spark, lake, runs.declared_documents(_payloads(spark, root)))
    return runs.build_marts(spark, lake)


def refresh_marts(spark: SparkSession, root: str, as_of: dt.date | None = None, lake: str | None = None) -> DataFrame:
    """Add the latest landing day (or ``as_of``) to the marts; a warehouse without marts first gets all earlier days."""
    lake = lake or new_folder(spark, "warehouse")
    day = as_of or _latest_landing_day(spark, root)
    docs = runs.declared_documents(_payloads(spark, root))
    if runs.published_marts(spark, lake) is None:
        landed = F.make_date("year", "month", "day")
        earlier = {k: df if k == "catalog" else df.where(landed < F.lit(day)) for k, df in docs.items()}
        runs.load_landing_tables(spark, lake, earlier)
        runs.build_marts(spark, lake)
    return runs.refresh_marts(spark, lake, docs, day)


def forget_players(
    spark: SparkSession, root: str, tags: list[str] | None = None, lake: str | None = None
) -> DataFrame:
    """Erase players (by default the first by tag) from a warehouse; without one, all days are loaded into a new one."""
    if lake is None:
        lake = new_folder(spark, "warehouse")
        land_raw_documents(spark, root, lake)
        build_marts(spark, root, lake)
    if tags is None:
        first = runs.published_marts(spark, lake).dim_players.agg(F.min("player_tag")).first()[0]
        tags = [] if first is None else [first]
    return erasure.forget_players(spark, lake, tags)


def backfill_days(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Backfill every landing day, listed newest first with repeats, then rebuild the marts once."""
    lake = lake or new_folder(spark, "warehouse")
    days = [
        r["d"]
        for r in _players(spark, root).select(F.make_date("year", "month", "day").alias("d")).distinct().collect()
    ]
    listed = sorted(days, reverse=True) + sorted(days)[:2]
    return runs.backfill_days(spark, lake, runs.declared_documents(_payloads(spark, root)), listed)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 29 declared checks over marts built from all landing days."""
    return chk.quality_report(_wh(spark, root))


def daily_run(spark: SparkSession, root: str, as_of: dt.date | None = None, lake: str | None = None) -> DataFrame:
    """Run the latest landing day (or ``as_of``) on a warehouse; earlier days that it lacks are loaded first."""
    lake = lake or new_folder(spark, "warehouse")
    day = as_of or _latest_landing_day(spark, root)
    payloads = _payloads(spark, root)
    docs = runs.declared_documents(payloads)
    before = docs["players"].select(F.make_date("year", "month", "day").alias("d")).where(F.col("d") < F.lit(day))
    missing = {r.d for r in before.distinct().collect()} - runs.landed_days(spark, lake)
    if missing:
        runs.load_landing_tables(spark, lake, docs, missing)
    return runs.daily_run(
        spark, lake, day, payloads, read_table(spark, root, "clan_rankings"), _watch_list(spark, root)
    )


def clan_mobility_components(spark: SparkSession, root: str) -> DataFrame:
    """Clans grouped into components linked by players seen on more than one roster."""
    return cc.clan_components(_wh(spark, root).stg_clan_members)


def battle_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Win probabilities of the latest fifth of battles from a model trained on the earlier ones."""
    w = _wh(spark, root)
    return oc.battle_outcome_model(w.fct_cards_usage, w.fct_battles)


# Reference SQL (DuckDB dialect) of the check, reshaping, calendar and enrichment jobs. --
# Each reads the payload tables or the warehouse steps of the same names.

CHECK_UNIQUE_SQL = """
SELECT card_id AS value, count(*) AS n_records FROM stg_cards
WHERE card_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = """
SELECT tag, name, expLevel, trophies, year, month, day, snapshot_date FROM flatten_players WHERE tag IS NULL
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT card_rarity AS value_field, count(*) AS n_records FROM dim_cards
WHERE card_rarity IS NOT NULL AND card_rarity NOT IN ('common', 'rare', 'epic', 'legendary', 'champion')
GROUP BY 1
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT u.usage_key, u.battle_id, u.player_tag, u.card_id FROM fct_cards_usage u
WHERE u.card_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_cards c WHERE c.card_id = u.card_id)
"""

CHECK_RELATIONSHIPS_WHERE_SQL = """
SELECT u.usage_key, u.battle_id, u.player_tag FROM fct_cards_usage u
WHERE u.played_by = 'Player' AND u.player_tag IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_players p WHERE p.player_tag = u.player_tag)
"""

CHECK_EXPRESSION_SQL = """
SELECT daily_stats_key, player_tag, snapshot_date, daily_battles_played FROM fct_player_daily_stats
WHERE NOT coalesce(daily_battles_played >= 0, true)
"""

CHECK_ACCEPTED_RANGE_SQL = """
SELECT battle_id, player_tag, player_crowns FROM stg_battle_info WHERE player_crowns < 0 OR player_crowns > 3
"""

CHECK_AT_LEAST_ONE_SQL = """
SELECT snapshot_date, count(player_trophies) AS n_non_null FROM stg_players
GROUP BY 1 HAVING count(player_trophies) = 0
"""

CHECK_CARDINALITY_EQUALITY_SQL = """
WITH a AS (SELECT battle_id AS value, count(*) AS n FROM fct_battles GROUP BY 1),
     b AS (SELECT battle_id AS value, count(*) AS n FROM fct_cards_usage GROUP BY 1)
SELECT 'a' AS side, value, n AS n_records FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b', value, n FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

CHECK_EQUAL_ROWCOUNT_SQL = """
WITH a AS (SELECT snapshot_date, count(*) AS count_a FROM stg_battle_info GROUP BY 1),
     b AS (SELECT snapshot_date, count(*) AS count_b FROM fct_battles GROUP BY 1)
SELECT a.snapshot_date, count_a, count_b, abs(count_a - count_b) AS difference
FROM a JOIN b ON a.snapshot_date IS NOT DISTINCT FROM b.snapshot_date
WHERE count_a <> count_b
"""

CHECK_FEWER_ROWS_THAN_SQL = """
WITH a AS (SELECT snapshot_date, count(*) AS count_a FROM fct_battles GROUP BY 1),
     b AS (SELECT snapshot_date, count(*) AS count_b FROM fct_cards_usage GROUP BY 1)
SELECT a.snapshot_date, count_a, count_b,
       CASE WHEN count_a = count_b THEN 1 ELSE count_a - count_b END AS failures
FROM a JOIN b ON a.snapshot_date IS NOT DISTINCT FROM b.snapshot_date
WHERE count_a >= count_b
"""

CHECK_EQUALITY_SQL = """
SELECT 'a_minus_b' AS which, battle_id FROM (SELECT battle_id FROM fct_battles EXCEPT SELECT battle_id FROM fct_cards_usage)
UNION ALL
SELECT 'b_minus_a', battle_id FROM (SELECT battle_id FROM fct_cards_usage EXCEPT SELECT battle_id FROM fct_battles)
"""

CHECK_EXCLUSIVE_RANGES_SQL = """
WITH spans AS (
    SELECT member_tag, clan_tag, min(snapshot_date) AS lower_bound,
           CAST(max(snapshot_date) + INTERVAL 1 DAY AS DATE) AS upper_bound
    FROM stg_clan_members GROUP BY 1, 2
), ordered AS (
    SELECT *, lead(lower_bound) OVER (
        PARTITION BY member_tag ORDER BY lower_bound NULLS LAST, upper_bound NULLS LAST) AS next_lower
    FROM spans
)
SELECT member_tag, clan_tag, lower_bound, upper_bound,
       CASE WHEN lower_bound IS NULL OR upper_bound IS NULL THEN 'null_bound'
            WHEN lower_bound > upper_bound THEN 'inverted'
            WHEN upper_bound > next_lower THEN 'overlap' END AS reason
FROM ordered
WHERE lower_bound IS NULL OR upper_bound IS NULL OR lower_bound > upper_bound OR upper_bound > next_lower
"""

CHECK_NOT_ACCEPTED_VALUES_SQL = """
SELECT game_mode_name AS value_field, count(*) AS n_records FROM stg_battle_info
WHERE game_mode_name IN ('Training Match') GROUP BY 1
"""

CHECK_NOT_CONSTANT_SQL = """
SELECT player_tag, min(player_battle_count) AS player_battle_count FROM stg_players
GROUP BY 1 HAVING count(DISTINCT player_battle_count) = 1
"""

CHECK_NOT_EMPTY_STRING_SQL = """
SELECT clan_tag, member_tag, snapshot_date, member_role FROM stg_clan_members WHERE trim(member_role) = ''
"""

CHECK_NOT_NULL_PROPORTION_SQL = """
SELECT snapshot_date, count(member_donations) / count(*) AS not_null_proportion FROM stg_clan_members
GROUP BY 1 HAVING count(member_donations) / count(*) < 0.995 OR count(member_donations) / count(*) > 1
"""

CHECK_RECENCY_SQL = """
SELECT player_tag, max(battle_time) AS most_recent FROM stg_battle_info GROUP BY 1
HAVING max(battle_time) IS NULL
    OR max(battle_time) < (SELECT CAST(max(snapshot_date) + INTERVAL 1 DAY AS TIMESTAMP) FROM stg_battle_info)
                          - INTERVAL 3 DAY
"""

CHECK_SEQUENTIAL_VALUES_SQL = """
SELECT player_tag, snapshot_date, previous_snapshot_date FROM (
    SELECT player_tag, snapshot_date,
           lag(snapshot_date) OVER (PARTITION BY player_tag ORDER BY snapshot_date) AS previous_snapshot_date
    FROM stg_players
) WHERE previous_snapshot_date IS NOT NULL AND snapshot_date <> previous_snapshot_date + 1
"""

CHECK_UNIQUE_COMBINATION_SQL = """
SELECT member_tag, snapshot_date, count(*) AS n_records FROM stg_clan_members GROUP BY 1, 2 HAVING count(*) > 1
"""

PIVOT_MODE_COUNTS_SQL = """
SELECT snapshot_date,
       CAST(sum(CASE WHEN game_mode_name = 'Ladder' THEN 1 ELSE 0 END) AS BIGINT) AS n_ladder,
       CAST(sum(CASE WHEN game_mode_name = 'Ranked Ascent' THEN 1 ELSE 0 END) AS BIGINT) AS n_ranked_ascent,
       CAST(sum(CASE WHEN game_mode_name = 'Training Match' THEN 1 ELSE 0 END) AS BIGINT) AS n_training_match
FROM stg_battle_info GROUP BY 1
"""

UNPIVOT_PLAYER_COUNTERS_SQL = """
SELECT player_tag, snapshot_date, field_name, value FROM (
    SELECT player_tag, snapshot_date, 'player_trophies' AS field_name, CAST(player_trophies AS VARCHAR) AS value FROM stg_players
    UNION ALL SELECT player_tag, snapshot_date, 'player_wins', CAST(player_wins AS VARCHAR) FROM stg_players
    UNION ALL SELECT player_tag, snapshot_date, 'player_losses', CAST(player_losses AS VARCHAR) FROM stg_players
    UNION ALL SELECT player_tag, snapshot_date, 'player_battle_count', CAST(player_battle_count AS VARCHAR) FROM stg_players
)
"""

TOP_COLUMN_VALUES_SQL = """
SELECT game_mode_name AS value, count(*) AS n_records FROM stg_battle_info
WHERE game_mode_name IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
"""

SELECT_EXCEPT_SQL = """
SELECT player_tag AS latest_player_tag, clan_tag AS latest_clan_tag, player_name AS latest_player_name,
       player_exp_level AS latest_player_exp_level, player_trophies AS latest_player_trophies,
       player_battle_count AS latest_player_battle_count,
       player_three_crown_wins AS latest_player_three_crown_wins,
       player_war_day_wins AS latest_player_war_day_wins
FROM dim_players
"""

BLANK_TO_NULL_SQL = """
SELECT nullif(player_tag, '') AS player_tag, card_id, nullif(card_name, '') AS card_name, card_level,
       nullif(card_rarity, '') AS card_rarity, card_elixir_cost, card_evolution_level, year, month, day, snapshot_date
FROM flatten_decks
"""

NULL_SAFE_MEASURES_SQL = """
SELECT player_tag, snapshot_date,
       CAST(coalesce(player_wins, 0) + coalesce(player_losses, 0) AS BIGINT) AS games,
       CAST(coalesce(player_wins, 0) - coalesce(player_losses, 0) AS BIGINT) AS net_wins,
       CASE WHEN player_wins + player_losses = 0 THEN NULL
            ELSE CAST(player_wins AS DOUBLE) / (player_wins + player_losses) END AS win_ratio
FROM stg_players
"""

BUCKET_VALUES_SQL = """
SELECT player_tag, snapshot_date, player_trophies,
       CAST(CASE WHEN player_trophies IS NULL THEN NULL
                 WHEN player_trophies < 0 THEN 0
                 WHEN player_trophies >= 12000 THEN 13
                 ELSE floor(player_trophies / 1000) + 1 END AS BIGINT) AS bucket
FROM stg_players
"""

CALENDAR_ATTRIBUTES_SQL = """
SELECT date_day, CAST(dayofweek(date_day) + 1 AS INTEGER) AS day_of_week,
       CAST(isodow(date_day) AS INTEGER) AS iso_day_of_week, CAST(day(date_day) AS INTEGER) AS day_of_month,
       CAST(dayofyear(date_day) AS INTEGER) AS day_of_year, dayname(date_day) AS day_of_week_name,
       left(dayname(date_day), 3) AS day_of_week_name_short, CAST(month(date_day) AS INTEGER) AS month_of_year,
       monthname(date_day) AS month_name, left(monthname(date_day), 3) AS month_name_short,
       CAST(year(date_day) AS INTEGER) AS year_number,
       CAST(date_day - CAST(dayofweek(date_day) AS INTEGER) AS DATE) AS week_start_date,
       CAST(date_day - CAST(dayofweek(date_day) AS INTEGER) + 6 AS DATE) AS week_end_date,
       CAST((dayofyear(date_day) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
       CAST(date_day - CAST(isodow(date_day) - 1 AS INTEGER) AS DATE) AS iso_week_start_date,
       CAST(date_day - CAST(isodow(date_day) - 1 AS INTEGER) + 6 AS DATE) AS iso_week_end_date,
       CAST(weekofyear(date_day) AS INTEGER) AS iso_week_of_year
FROM (SELECT DISTINCT snapshot_date AS date_day FROM stg_players)
"""

URL_PARTS_SQL = """
SELECT page_id, url,
       split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) AS host,
       split_part(
           CASE WHEN length(s) - p >= length(s) THEN s WHEN length(s) - p <= 0 THEN '' ELSE right(s, length(s) - p) END,
           '?', 1) AS path,
       nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') AS utm_source
FROM (
    SELECT *, CASE WHEN strpos(s, '/') > 0 THEN strpos(s, '/') ELSE strpos(s, '?') - 1 END AS p
    FROM (SELECT page_id, url, replace(replace(url, 'http://', ''), 'https://', '') AS s FROM pages)
)
"""

NORMALIZE_TIMESTAMPS_SQL = """
SELECT battle_id, player_tag, battle_time,
       CAST(timezone('America/Los_Angeles', timezone('UTC', battle_time)) AS TIMESTAMP) AS local_time,
       CAST(epoch(battle_time) AS BIGINT) AS epoch_seconds,
       CAST(battle_time + INTERVAL 12 HOUR AS DATE) AS rounded_date
FROM stg_battle_info WHERE battle_time IS NOT NULL
"""


def player_rating_fit(spark: SparkSession, root: str) -> DataFrame:
    """Player ratings fitted to every decisive battle at once (Bradley-Terry)."""
    from arenalake.operators.ratings import player_rating_fit as fit

    return fit(_wh(spark, root).stg_battle_info)
