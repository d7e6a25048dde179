"""The lineage from raw documents to marts, as lazily built DataFrames.

:class:`Warehouse` wires the flattening, staging and mart functions together.
Nothing runs until an action: each attribute is a DataFrame plan, and a query
that reads several marts gets one plan in which Catalyst prunes columns,
pushes filters to the scans and reuses shared exchanges.

Two ways in:

* :meth:`Warehouse.from_documents` flattens raw documents on the fly (Parquet
  payload tables or the JSON landing zone, as DataFrames);
* :meth:`Warehouse.from_landing` reads the ten stored landing tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from arenalake.operators import flatten as fl
from arenalake.operators import staging as st
from arenalake.plans import analytics as an
from arenalake.plans import marts as mt
from arenalake.sources.raw import read_table

# Landing table name -> the flattening that fills it, and which document kind it reads.
LANDING_TABLES = {
    "landing_players": ("players", fl.flatten_players),
    "landing_clans": ("clans", fl.flatten_clans),
    "landing_members": ("clans", fl.flatten_members),
    "landing_player_cards": ("players", fl.flatten_decks),
    "landing_player_support_card": ("players", fl.flatten_deck_support),
    "landing_battle_info": ("battle_logs", fl.flatten_battles),
    "landing_player_cards_battle_log": ("battle_logs", fl.flatten_team_cards),
    "landing_opp_cards_battle_log": ("battle_logs", fl.flatten_opponent_cards),
    "landing_cards": ("catalog", fl.flatten_cards),
    "landing_support_cards": ("catalog", fl.flatten_support_cards),
}
CATALOG_LANDING = ("landing_cards", "landing_support_cards")

# Payload table names of the four raw document kinds.
PAYLOAD_TABLES = {
    "players": "player_profiles",
    "clans": "clan_profiles",
    "battle_logs": "battle_logs",
    "catalog": "card_catalog",
}

STAGING_VIEWS = [
    "stg_players",
    "stg_clans",
    "stg_clan_members",
    "stg_cards",
    "stg_support_cards",
    "stg_player_cards",
    "stg_player_support_card",
    "stg_battle_info",
    "stg_player_cards_battle_log",
    "stg_opp_cards_battle_log",
]
DIMENSIONS = ["dim_cards", "dim_players", "dim_clans", "dim_game_modes", "dim_date"]
FACTS = ["fct_battles", "fct_cards_usage", "fct_player_card_holdings", "fct_player_daily_stats"]


class Warehouse:
    """Landing, staging and mart DataFrames of one game-data warehouse."""

    def __init__(
        self, spark: SparkSession, landing: dict[str, DataFrame], battle_logs: DataFrame | None = None
    ):
        """``battle_logs`` are the raw logs, where these are at hand: staging reads them with less shuffling."""
        self.spark = spark
        self.landing = landing
        self.battle_logs = battle_logs

    @classmethod
    def from_documents(cls, spark: SparkSession, documents: dict[str, DataFrame]) -> "Warehouse":
        """Flatten raw documents keyed by kind: players, clans, battle_logs, catalog."""
        landing = {
            name: fn(documents[kind]) for name, (kind, fn) in LANDING_TABLES.items()
        }
        return cls(spark, landing, documents["battle_logs"])

    @classmethod
    def from_payload_tables(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Flatten the Parquet payload tables stored under ``root``."""
        docs = {kind: read_table(spark, root, table) for kind, table in PAYLOAD_TABLES.items()}
        return cls.from_documents(spark, docs)

    @classmethod
    def from_landing(cls, spark: SparkSession, landing_root: str) -> "Warehouse":
        """Read the ten stored landing tables under ``landing_root``."""
        from arenalake.sources.landing import read_landing

        landing = {name: read_landing(spark, f"{landing_root}/{name}") for name in LANDING_TABLES}
        return cls(spark, landing)

    # Staging -------------------------------------------------------------
    @cached_property
    def stg_players(self) -> DataFrame:
        return st.stg_players(self.landing["landing_players"])

    @cached_property
    def stg_clans(self) -> DataFrame:
        return st.stg_clans(self.landing["landing_clans"])

    @cached_property
    def stg_clan_members(self) -> DataFrame:
        return st.stg_clan_members(self.landing["landing_members"])

    @cached_property
    def stg_cards(self) -> DataFrame:
        return st.stg_cards(self.landing["landing_cards"])

    @cached_property
    def stg_support_cards(self) -> DataFrame:
        return st.stg_support_cards(self.landing["landing_support_cards"])

    @cached_property
    def stg_player_cards(self) -> DataFrame:
        return st.stg_player_cards(self.landing["landing_player_cards"])

    @cached_property
    def stg_player_support_card(self) -> DataFrame:
        return st.stg_player_support_card(self.landing["landing_player_support_card"])

    @cached_property
    def stg_battle_info(self) -> DataFrame:
        if self.battle_logs is not None:
            return st.stg_battle_info(fl.battles_once(self.battle_logs))
        return st.stg_battle_info(self.landing["landing_battle_info"])

    @cached_property
    def stg_player_cards_battle_log(self) -> DataFrame:
        if self.battle_logs is not None:
            return st.stg_side_cards(fl.hands_once(self.battle_logs, "team"), "player")
        return st.stg_player_cards_battle_log(self.landing["landing_player_cards_battle_log"])

    @cached_property
    def stg_opp_cards_battle_log(self) -> DataFrame:
        if self.battle_logs is not None:
            return st.stg_side_cards(fl.hands_once(self.battle_logs, "opponent"), "opp")
        return st.stg_opp_cards_battle_log(self.landing["landing_opp_cards_battle_log"])

    # Marts ---------------------------------------------------------------
    @cached_property
    def dim_cards(self) -> DataFrame:
        return mt.dim_cards(self.stg_cards, self.stg_support_cards)

    @cached_property
    def dim_players(self) -> DataFrame:
        return mt.dim_players(self.stg_players)

    @cached_property
    def dim_clans(self) -> DataFrame:
        return mt.dim_clans(self.stg_clans)

    @cached_property
    def dim_game_modes(self) -> DataFrame:
        return mt.dim_game_modes(self.stg_battle_info)

    @cached_property
    def dim_date(self) -> DataFrame:
        return mt.dim_date(self.spark, mt.DIM_DATE_START, mt.DIM_DATE_END)

    @cached_property
    def fct_battles(self) -> DataFrame:
        return mt.fct_battles(self.stg_battle_info)

    @cached_property
    def fct_cards_usage(self) -> DataFrame:
        if self.battle_logs is not None:
            return mt.fct_cards_usage_from_hands(fl.hands_once(self.battle_logs, "team", "opponent"))
        return mt.fct_cards_usage_from_landing(
            self.landing["landing_player_cards_battle_log"],
            self.landing["landing_opp_cards_battle_log"],
        )

    @cached_property
    def player_card_usage(self) -> DataFrame:
        """The log owner's side of the usage fact (its 'Player' rows)."""
        return mt.player_card_usage(self.stg_player_cards_battle_log)

    @cached_property
    def player_hands(self) -> DataFrame:
        """The cards of :attr:`player_card_usage`, those of a battle and player in one row."""
        if self.battle_logs is not None:
            return st.whole_hands(fl.hands_once(self.battle_logs, "team"))
        return an.whole_hands(self.player_card_usage)

    @cached_property
    def fct_player_card_holdings(self) -> DataFrame:
        return mt.fct_player_card_holdings(self.stg_player_cards, self.stg_player_support_card)

    @cached_property
    def fct_player_daily_stats(self) -> DataFrame:
        return mt.fct_player_daily_stats(self.stg_players, self.stg_clan_members)

    def table(self, name: str) -> DataFrame:
        """Any landing, staging or mart table by name."""
        if name in self.landing:
            return self.landing[name]
        return getattr(self, name)


class StoredMarts:
    """Marts read back from a published build (see :mod:`arenalake.plans.runs`)."""

    def __init__(self, spark: SparkSession, tables: dict[str, list[str]]):
        self.spark = spark
        self._folders = tables

    def folders(self, table: str) -> list[str]:
        """The folders that hold a table."""
        return list(self._folders[table])

    def __getattr__(self, name: str) -> DataFrame:
        folders = self.__dict__.get("_folders", {})
        if name in folders:
            return self.spark.read.parquet(*folders[name])
        raise AttributeError(name)


def _reference_steps() -> dict[str, tuple[str, list[str]]]:
    """Each step with reference SQL: its SELECT and the steps it reads."""
    from arenalake.operators import flatten as f
    from arenalake.operators import staging as s
    from arenalake.plans import activity as ac
    from arenalake.plans import analytics as a
    from arenalake.plans import battles as b
    from arenalake.plans import decks as d
    from arenalake.plans import history as h
    from arenalake.plans import jobs as j
    from arenalake.plans import marts as m

    return {
        "flatten_cards": (f.FLATTEN_CARDS_SQL, []),
        "flatten_support_cards": (f.FLATTEN_SUPPORT_CARDS_SQL, []),
        "flatten_players": (f.FLATTEN_PLAYERS_SQL, []),
        "flatten_clans": (f.FLATTEN_CLANS_SQL, []),
        "flatten_decks": (f.FLATTEN_DECKS_SQL, []),
        "flatten_deck_support": (f.FLATTEN_DECK_SUPPORT_SQL, []),
        "flatten_members": (f.FLATTEN_MEMBERS_SQL, []),
        "identify_battles": (f.IDENTIFY_BATTLES_SQL, []),
        "flatten_battles": (f.FLATTEN_BATTLES_SQL, []),
        "flatten_team_cards": (f.FLATTEN_TEAM_CARDS_SQL, []),
        "flatten_opponent_cards": (f.FLATTEN_OPPONENT_CARDS_SQL, []),
        "stg_players": (s.STG_PLAYERS_SQL, ["flatten_players"]),
        "stg_clans": (s.STG_CLANS_SQL, ["flatten_clans"]),
        "stg_clan_members": (s.STG_CLAN_MEMBERS_SQL, ["flatten_members"]),
        "stg_cards": (s.STG_CARDS_SQL, ["flatten_cards"]),
        "stg_support_cards": (s.STG_SUPPORT_CARDS_SQL, ["flatten_support_cards"]),
        "stg_player_cards": (s.STG_PLAYER_CARDS_SQL, ["flatten_decks"]),
        "stg_player_support_card": (s.STG_PLAYER_SUPPORT_CARD_SQL, ["flatten_deck_support"]),
        "stg_battle_info": (s.STG_BATTLE_INFO_SQL, ["flatten_battles"]),
        "stg_player_cards_battle_log": (s.STG_PLAYER_CARDS_BATTLE_LOG_SQL, ["flatten_team_cards"]),
        "stg_opp_cards_battle_log": (s.STG_OPP_CARDS_BATTLE_LOG_SQL, ["flatten_opponent_cards"]),
        "dim_cards": (m.DIM_CARDS_SQL, ["stg_cards", "stg_support_cards"]),
        "dim_players": (m.DIM_PLAYERS_SQL, ["stg_players"]),
        "dim_clans": (m.DIM_CLANS_SQL, ["stg_clans"]),
        "dim_game_modes": (m.DIM_GAME_MODES_SQL, ["stg_battle_info"]),
        "fct_battles": (m.FCT_BATTLES_SQL, ["stg_battle_info"]),
        "fct_cards_usage": (
            m.FCT_CARDS_USAGE_SQL, ["stg_player_cards_battle_log", "stg_opp_cards_battle_log"]
        ),
        "fct_player_card_holdings": (
            m.FCT_PLAYER_CARD_HOLDINGS_SQL, ["stg_player_cards", "stg_player_support_card"]
        ),
        "fct_player_daily_stats": (m.FCT_PLAYER_DAILY_STATS_SQL, ["stg_players", "stg_clan_members"]),
        "card_win_rate_by_mode": (a.CARD_WIN_RATE_BY_MODE_SQL, ["fct_cards_usage", "fct_battles"]),
        "deck_win_rates": (a.DECK_WIN_RATES_SQL, ["fct_cards_usage", "fct_battles"]),
        "card_matchups": (a.CARD_MATCHUPS_SQL, ["fct_cards_usage", "fct_battles"]),
        "clan_weekly_donations": (a.CLAN_WEEKLY_DONATIONS_SQL, ["stg_clan_members"]),
        "player_weekly_summary": (a.PLAYER_WEEKLY_SUMMARY_SQL, ["fct_player_daily_stats"]),
        "card_upgrades": (a.CARD_UPGRADES_SQL, ["fct_player_card_holdings"]),
        "card_meta_trend": (a.CARD_META_TREND_SQL, ["fct_cards_usage", "fct_battles"]),
        "clan_activity_report": (a.CLAN_ACTIVITY_REPORT_SQL, ["stg_clan_members", "fct_player_daily_stats"]),
        "hourly_activity": (ac.HOURLY_ACTIVITY_SQL, ["stg_battle_info"]),
        "battle_decks": (d.BATTLE_DECKS_SQL, ["fct_cards_usage", "fct_battles"]),
        "card_combos": (d.CARD_COMBOS_SQL, ["battle_decks"]),
        "card_recommendations": (
            d.CARD_RECOMMENDATIONS_SQL, ["battle_decks", "fct_player_card_holdings", "dim_cards"]
        ),
        "player_history": (h.PLAYER_HISTORY_SQL, ["stg_players"]),
        "play_sessions": (b.PLAY_SESSIONS_SQL, ["stg_battle_info"]),
        "fetch_schedule": (b.FETCH_SCHEDULE_SQL, ["stg_battle_info"]),
        "clan_battle_record": (b.CLAN_BATTLE_RECORD_SQL, ["fct_battles", "player_history"]),
        "roster_changes": (h.ROSTER_CHANGES_SQL, ["stg_clan_members"]),
        "battle_log_coverage": (h.BATTLE_LOG_COVERAGE_SQL, ["stg_players", "flatten_battles", "stg_battle_info"]),
        "check_unique": (j.CHECK_UNIQUE_SQL, ["stg_cards"]),
        "check_not_null": (j.CHECK_NOT_NULL_SQL, ["flatten_players"]),
        "check_accepted_values": (j.CHECK_ACCEPTED_VALUES_SQL, ["dim_cards"]),
        "check_relationships": (j.CHECK_RELATIONSHIPS_SQL, ["fct_cards_usage", "dim_cards"]),
        "check_relationships_where": (j.CHECK_RELATIONSHIPS_WHERE_SQL, ["fct_cards_usage", "dim_players"]),
        "check_expression": (j.CHECK_EXPRESSION_SQL, ["fct_player_daily_stats"]),
        "check_accepted_range": (j.CHECK_ACCEPTED_RANGE_SQL, ["stg_battle_info"]),
        "check_at_least_one": (j.CHECK_AT_LEAST_ONE_SQL, ["stg_players"]),
        "check_cardinality_equality": (j.CHECK_CARDINALITY_EQUALITY_SQL, ["fct_battles", "fct_cards_usage"]),
        "check_equal_rowcount": (j.CHECK_EQUAL_ROWCOUNT_SQL, ["stg_battle_info", "fct_battles"]),
        "check_fewer_rows_than": (j.CHECK_FEWER_ROWS_THAN_SQL, ["fct_battles", "fct_cards_usage"]),
        "check_equality": (j.CHECK_EQUALITY_SQL, ["fct_battles", "fct_cards_usage"]),
        "check_exclusive_ranges": (j.CHECK_EXCLUSIVE_RANGES_SQL, ["stg_clan_members"]),
        "check_not_accepted_values": (j.CHECK_NOT_ACCEPTED_VALUES_SQL, ["stg_battle_info"]),
        "check_not_constant": (j.CHECK_NOT_CONSTANT_SQL, ["stg_players"]),
        "check_not_empty_string": (j.CHECK_NOT_EMPTY_STRING_SQL, ["stg_clan_members"]),
        "check_not_null_proportion": (j.CHECK_NOT_NULL_PROPORTION_SQL, ["stg_clan_members"]),
        "check_recency": (j.CHECK_RECENCY_SQL, ["stg_battle_info"]),
        "check_sequential_values": (j.CHECK_SEQUENTIAL_VALUES_SQL, ["stg_players"]),
        "check_unique_combination": (j.CHECK_UNIQUE_COMBINATION_SQL, ["stg_clan_members"]),
        "pivot_mode_counts": (j.PIVOT_MODE_COUNTS_SQL, ["stg_battle_info"]),
        "unpivot_player_counters": (j.UNPIVOT_PLAYER_COUNTERS_SQL, ["stg_players"]),
        "top_column_values": (j.TOP_COLUMN_VALUES_SQL, ["stg_battle_info"]),
        "select_except": (j.SELECT_EXCEPT_SQL, ["dim_players"]),
        "blank_to_null": (j.BLANK_TO_NULL_SQL, ["flatten_decks"]),
        "null_safe_measures": (j.NULL_SAFE_MEASURES_SQL, ["stg_players"]),
        "bucket_values": (j.BUCKET_VALUES_SQL, ["stg_players"]),
        "calendar_attributes": (j.CALENDAR_ATTRIBUTES_SQL, ["stg_players"]),
        "url_parts": (j.URL_PARTS_SQL, []),
        "normalize_timestamps": (j.NORMALIZE_TIMESTAMPS_SQL, ["stg_battle_info"]),
    }


def reference_sql(name: str) -> str:
    """Self-contained reference SQL of a step: its upstream steps become CTEs, payload tables stay views."""
    steps = _reference_steps()
    order: list[str] = []

    def visit(step: str) -> None:
        for dep in steps[step][1]:
            visit(dep)
        if step not in order:
            order.append(step)

    visit(name)
    upstream = [(s, steps[s][0]) for s in order if s != name]
    from arenalake.functions.sqltext import with_steps

    return with_steps(steps[name][0], *upstream)


def reference_sql_names() -> list[str]:
    """Steps that are queries of their own."""
    return [name for name in _reference_steps() if name != "battle_decks"]
