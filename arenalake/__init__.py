"""arenalake: a Spark-native warehouse for competitive card-battle game data.

Raw daily documents about players, clans, battle logs and the card catalog are
flattened into landing tables, typed and deduplicated into staging views,
modelled as a star schema with day-over-day measures, checked for quality and
queried for card and deck win rates, leaderboards and weekly rollups.
"""

__version__ = "0.1.0"
