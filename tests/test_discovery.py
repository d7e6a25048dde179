"""Tracked entities and the fetch manifest against a direct reading of the tables."""

from __future__ import annotations

from arenalake.plans import jobs
from arenalake.sources.raw import read_table


def _expected(spark, folder, day):
    ranks = [r for r in read_table(spark, folder, "clan_rankings").collect() if r.rankingDate == day]
    best = min((r["rank"] for r in ranks), default=None)
    top = {r.tag for r in ranks if r["rank"] == best}
    clans = read_table(spark, folder, "clan_profiles").collect()
    players = set()
    for c in clans:
        if c.tag in top and (c.year, c.month, c.day) == (day.year, day.month, day.day):
            for m in c.memberList or []:
                if m is not None and m.get("tag") is not None:
                    players.add(m["tag"])
    watch = read_table(spark, folder, "watch_list").collect()
    watched_clans = {t for w in watch for t in (w.clans or []) if t is not None}
    watched_players = {t for w in watch for t in (w.players or []) if t is not None}
    return {("clan", t) for t in top | watched_clans} | {("player", t) for t in players | watched_players}


def test_tracked_entities_and_manifest(spark, data_dir):
    folder = f"{data_dir}/odd"
    day = jobs._latest_landing_day(spark, folder)
    got = {(r.kind, r.tag) for r in jobs.tracked_entities(spark, folder).collect()}
    assert got == _expected(spark, folder, day)
    manifest = jobs.fetch_manifest(spark, folder).collect()
    kinds = {}
    for r in manifest:
        kinds.setdefault(r.kind, set()).add(r.tag)
    players = {t for k, t in got if k == "player"}
    assert kinds["player"] == players and kinds["battle_log"] == players
    assert kinds["catalog"] == {None}
    for r in manifest:
        if r.kind == "battle_log":
            assert r.request_path == "players/%23" + r.tag.lstrip("#").upper() + "/battlelog"
            assert r.storage_key.endswith(f"/{r.tag}.json")
