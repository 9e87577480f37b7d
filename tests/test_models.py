"""Ratings, fits and estimates checked against direct computations on the driver.

The test tables are small, so plain Python and numpy can solve each problem
outright; the Spark jobs must agree.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.operators import current, estimates, models, ratings
from pitchlake.plans import queries as q
from pitchlake.sources import tables


@pytest.fixture(scope="module")
def played(spark, odd):
    return current.played_matches(tables.match_records(spark, odd), models.PRICES).cache()


@pytest.fixture(scope="module")
def league(spark, odd, played):
    return current.league_only(played, tables.competitions(spark, odd)).cache()


def test_elo_matches_direct_replay(league):
    got = {(r.Division, r.Team): r for r in ratings.elo(league).collect()}
    pdf = league.select(S.DIVISION, S.DATE, S.HOME_TEAM, S.AWAY_TEAM, "outcome").toPandas()
    expected = {}
    for div, g in pdf.groupby(S.DIVISION):
        rating, peak, n = {}, {}, {}
        for _, m in g.sort_values([S.DATE, S.HOME_TEAM, S.AWAY_TEAM]).iterrows():
            h, a = m[S.HOME_TEAM], m[S.AWAY_TEAM]
            rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
            s = {"H": 1.0, "D": 0.5, "A": 0.0}[m["outcome"]]
            e = 1 / (1 + 10 ** ((ra - rh) / 400))
            rating[h], rating[a] = rh + 20 * (s - e), ra - 20 * (s - e)
            for t in (h, a):
                n[t] = n.get(t, 0) + 1
                peak[t] = max(peak.get(t, 1500.0), rating[t])
        for t in rating:
            expected[(div, t)] = (n[t], rating[t], peak[t])
    assert set(got) == set(expected)
    for k, (n, r, p) in expected.items():
        assert got[k].matches == n
        assert math.isclose(got[k].rating, r, abs_tol=1e-9)
        assert math.isclose(got[k].peak, p, abs_tol=1e-9)


def test_pagerank_matches_linear_solve(played):
    got = {r.Team: r.score for r in ratings.pagerank(played).collect()}
    pdf = played.select(S.HOME_TEAM, S.AWAY_TEAM, "outcome").toPandas()
    nodes = sorted(set(pdf[S.HOME_TEAM]) | set(pdf[S.AWAY_TEAM]))
    idx = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for h, a, o in zip(pdf[S.HOME_TEAM], pdf[S.AWAY_TEAM], pdf["outcome"]):
        if o == "H":
            w[idx[a], idx[h]] += 1
        elif o == "A":
            w[idx[h], idx[a]] += 1
        else:
            w[idx[h], idx[a]] += 0.5
            w[idx[a], idx[h]] += 0.5
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out > 0, out, 1)[:, None], 1.0 / n)
    pr = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-12)
    for t, i in idx.items():
        assert math.isclose(got[t], pr[i], rel_tol=1e-9)


def test_massey_matches_least_squares(league):
    got = {(r.Division, r.season_year, r.Team): r for r in ratings.massey(league).collect()}
    pdf = league.select(S.DIVISION, "season_year", S.HOME_TEAM, S.AWAY_TEAM, S.HOME_GOALS,
                        S.AWAY_GOALS).toPandas()
    for (div, year), g in pdf.groupby([S.DIVISION, "season_year"]):
        teams = sorted(set(g[S.HOME_TEAM]) | set(g[S.AWAY_TEAM]))
        idx = {t: i for i, t in enumerate(teams)}
        a = np.zeros((len(g), len(teams)))
        for r, (h, w) in enumerate(zip(g[S.HOME_TEAM], g[S.AWAY_TEAM])):
            a[r, idx[h]] += 1
            a[r, idx[w]] -= 1
        y = (g[S.HOME_GOALS] - g[S.AWAY_GOALS]).to_numpy(float)
        sol = np.linalg.lstsq(a, y, rcond=None)[0]
        for t, i in idx.items():
            assert math.isclose(got[(div, year, t)].rating, sol[i], abs_tol=1e-7)


def _loglik(rows, params, mu, home):
    total = 0.0
    for h, a, n, hg, ag in rows:
        lh = mu + home + params[h][0] - params[a][1]
        la = mu + params[a][0] - params[h][1]
        total += hg * lh - n * math.exp(lh) + ag * la - n * math.exp(la)
    return total


def test_poisson_maximum_far_from_the_start():
    maximum = ratings._poisson_maximum()
    x = np.array([[1.0, 0, 0], [1, 1, 0], [1, 0, 1], [1, 1, 1]])
    w = np.ones(4)
    found = maximum(x, np.array([1.0, 1, 1, 1e6]), w)
    y = w * np.exp(x @ found)
    assert x.T @ y == pytest.approx(x.T @ np.array([1.0, 1, 1, 1e6]))  # expected totals equal the counted ones
    assert maximum(x, np.array([1.0, 0, 1, 0]), w) is None  # the second rate falls to zero
    assert maximum(x[:, [0, 1, 1]], np.ones(4), w) is None  # any split of one rate in two is as good
    assert maximum(x, np.array([0.0, 2, 3, 0]), w) is not None  # zeros alone don't rule a maximum out


def test_poisson_fit_is_a_constrained_maximum(league):
    fitted = ratings.poisson_strength(league).toPandas()
    pairs = ratings.pair_statistics(league).toPandas()
    rng = np.random.default_rng(7)
    assert len(fitted) > 0
    for (div, year), g in fitted.groupby([S.DIVISION, "season_year"]):
        assert abs(g["attack"].sum()) < 1e-8 and abs(g["defence"].sum()) < 1e-8
        params = {t: (a, d) for t, a, d in zip(g["Team"], g["attack"], g["defence"])}
        rows = [(h, a, n, hg, ag) for h, a, n, hg, ag, dv, yr in
                zip(pairs["home"], pairs["away"], pairs["n"], pairs["hg"], pairs["ag"],
                    pairs[S.DIVISION], pairs["season_year"])
                if dv == div and yr == year and h in params and a in params]
        mu, home = g["mu"].iloc[0], g["home"].iloc[0]
        best = _loglik(rows, params, mu, home)
        for _ in range(5):
            da = rng.normal(size=len(params)) * 1e-3
            dd = rng.normal(size=len(params)) * 1e-3
            da, dd = da - da.mean(), dd - dd.mean()
            moved = {t: (v[0] + da[i], v[1] + dd[i]) for i, (t, v) in enumerate(params.items())}
            assert _loglik(rows, moved, mu + 1e-3, home) <= best + 1e-9
            assert _loglik(rows, moved, mu, home - 1e-3) <= best + 1e-9


def test_outcome_model_quality(played):
    preds = models.outcome_model(played)
    feats = models.implied_features(played)
    test = feats.where(F.col("season_year") > 2019)
    joined = preds.join(test, list(S.MATCH_KEY)).toPandas()
    assert len(joined) == test.count() > 0
    probs = joined[["p_home", "p_draw", "p_away"]].to_numpy()
    assert (probs >= 0).all() and (probs <= 1).all()
    assert np.abs(probs.sum(axis=1) - 1).max() < 1e-9
    pick = joined["label"].astype(int).to_numpy()
    nll_model = -np.log(probs[np.arange(len(pick)), pick]).mean()
    implied = np.exp(joined[list(models.FEATURES)].to_numpy())
    nll_implied = -np.log(implied[np.arange(len(pick)), pick]).mean()
    train = feats.where(F.col("season_year") <= 2019).groupBy("label").count().toPandas()
    shares = dict(zip(train["label"].astype(int), train["count"] / train["count"].sum()))
    nll_const = -np.mean([math.log(shares[k]) for k in pick])
    assert nll_model <= nll_implied + 0.01
    assert nll_model < nll_const


def test_approximate_distinct_within_five_percent(spark, odd):
    got = {r.season_year: r for r in q.approx_distinct_teams_per_season(spark, odd).collect()}
    records = tables.match_records(spark, odd)
    from pitchlake.functions.columns import season_year
    names = records.select(season_year(S.SEASON).alias("y"),
                           F.explode(F.array(S.HOME_TEAM, S.AWAY_TEAM)).alias("t"))
    exact = {r.y: r.n for r in names.groupBy("y").agg(F.count_distinct("t").alias("n")).collect()}
    rows = {r.y: r.n for r in records.groupBy(season_year(S.SEASON).alias("y")).count()
            .withColumnRenamed("count", "n").collect()}
    for y, r in got.items():
        assert abs(r.teams_estimate - exact[y]) <= 0.05 * exact[y]
        assert r.rows == rows[y]


def test_quantiles_meet_rank_bounds(spark, odd):
    out = q.approx_goal_quantiles(spark, odd).collect()
    pdf = tables.match_records(spark, odd).toPandas()
    for r in out:
        g = pdf[pdf[S.DIVISION] == r.Division]
        goals = (g[S.HOME_GOALS] + g[S.AWAY_GOALS]).dropna().to_numpy()
        hs = g["HomeTeamShots"].where(g["HomeTeamShots"] != -1)
        as_ = g["AwayTeamShots"].where(g["AwayTeamShots"] != -1)
        shots = (hs + as_).dropna().to_numpy()
        assert r.n_goals == len(goals) and r.n_shots == len(shots)
        for values, p50, p90 in ((goals, r.goals_p50, r.goals_p90), (shots, r.shots_p50, r.shots_p90)):
            if len(values) == 0:
                assert p50 is None and p90 is None
                continue
            for qv, v in ((0.5, p50), (0.9, p90)):
                assert (values <= v).sum() >= (qv - 0.01) * len(values)
                assert (values >= v).sum() >= (1 - qv - 0.01) * len(values)


def test_sample_is_repeatable_and_about_a_tenth(spark, odd):
    a = sorted(tuple(r) for r in q.sampled_season_goal_totals(spark, odd).collect())
    b = sorted(tuple(r) for r in q.sampled_season_goal_totals(spark, odd).collect())
    assert a == b
    kept = sum(r[1] for r in a)
    total = tables.match_records(spark, odd).count()
    assert abs(kept - 0.1 * total) < 5 * math.sqrt(0.09 * total)


def test_regression_matches_numpy(spark, odd, played):
    got = {r.Division: r for r in q.goals_from_shots_regression(spark, odd).collect()}
    pts = estimates.goals_on_target_points(current.played_matches(
        tables.match_records(spark, odd), ("HomeTeamShotsOnTarget", "AwayTeamShotsOnTarget"))).toPandas()
    for div, g in pts.groupby(S.DIVISION):
        x, y = g["x"].to_numpy(), g["y"].to_numpy()
        slope, intercept = np.polyfit(x, y, 1)
        r2 = np.corrcoef(x, y)[0, 1] ** 2
        assert got[div].n == len(x)
        assert math.isclose(got[div].slope, slope, rel_tol=1e-7)
        assert math.isclose(got[div].intercept, intercept, rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(got[div].r2, r2, rel_tol=1e-7)
