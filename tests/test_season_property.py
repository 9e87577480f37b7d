"""The season table equals a direct Python roll-up on generated match rows."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake import schema as S
from pitchlake.operators import seasons
from tests.compare import assert_same_rows
from tests.test_seasons import GOLDEN_COLUMNS, match_frame

# Made-up rows: a few team names (with a spaced variant and NULL), odd result
# codes, missing goals, and statistics that may be NULL, the -1 sentinel or -2.
TEAMS = st.sampled_from(["Alder", "Birch", "Birch ", None])
SEASONS = st.sampled_from(["2019-2020", "2019-20", "2019"])
STAT = st.one_of(st.none(), st.sampled_from([-2, -1, 0, 1, 5]))
ROW = st.tuples(SEASONS, TEAMS, TEAMS, st.one_of(st.none(), st.integers(0, 4)),
                st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["H", "A", "D", "h", "X", None]),
                *[STAT] * 12)


def direct(rows, perspective):
    out = defaultdict(lambda: [None, 0, 0, 0, 0] + [None] * 6)
    stems = list(S.STAT_COLUMNS)
    for season, home, away, hg, ag, result, *stats in rows:
        for side, team, goals in (("home", home, hg), ("away", away, ag)):
            acc = out[(season, team)]
            if goals is not None:
                acc[0] = (acc[0] or 0) + goals
            acc[1] += team is not None
            win, loss = ("H", "A") if side == "home" or perspective == "home" else ("A", "H")
            acc[2] += result == win
            acc[3] += result == loss
            acc[4] += result == "D"
            prefix = "HomeTeam" if side == "home" else "AwayTeam"
            for k, stem in enumerate(S.STAT_STEMS):
                v = stats[stems.index(prefix + stem)]
                if v is not None and v != -1:
                    acc[5 + k] = (acc[5 + k] or 0) + v
    return [(s, t, *v) for (s, t), v in out.items()]


@settings(max_examples=12, deadline=None)
@given(st.lists(ROW, min_size=0, max_size=25), st.sampled_from(["team", "home"]))
def test_season_table_equals_direct_rollup(spark, rows, perspective):
    full = [("2019-08-10", s, h, a, hg, ag, r, None, None, *stats) for s, h, a, hg, ag, r, *stats in rows]
    df = match_frame(spark, full, GOLDEN_COLUMNS)
    got = seasons.season_table(df, perspective=perspective).drop(*S.SEASON_BOUNDS)
    assert_same_rows([tuple(r) for r in got.collect()], direct(rows, perspective))
