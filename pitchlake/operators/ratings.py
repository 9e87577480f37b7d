"""Team ratings: Elo, PageRank, Massey and a Poisson strength model.

All inputs are frames of current, played matches
(``pitchlake.operators.current.played_matches``).

* Massey and Poisson fits reduce each league table to sufficient statistics
  with Spark aggregations (per ordered team pair), so the per-table solve in
  Python sees at most teams x teams rows however many matches were played.
* Elo is a recurrence in match order, so each Division's league matches are
  replayed in one task; only four narrow columns per match reach Python.  A
  Division's matches are bounded by its teams and the calendar (a team plays
  at most once a day).
* PageRank runs as Spark iterations over the aggregated result graph.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake import schema as S

ELO_START = 1500.0
ELO_K = 20.0


# Elo ------------------------------------------------------------------------------------------

ELO_SCHEMA = "Division string, Team string, matches long, rating double, peak double"


def _elo_replay(start: float, k: float):
    """Per-Division replay; self-contained so Python workers need only pandas."""
    def replay(pdf):
        import pandas as pd

        pdf = pdf.sort_values(["day", "home", "away"], kind="mergesort")
        rating, peak, played = {}, {}, {}
        for home, away, score in zip(pdf["home"], pdf["away"], pdf["score"]):
            rh, ra = rating.get(home, start), rating.get(away, start)
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
            delta = k * (score - expected)
            rating[home], rating[away] = rh + delta, ra - delta
            for team in (home, away):
                played[team] = played.get(team, 0) + 1
                peak[team] = max(peak.get(team, start), rating[team])
        division = pdf["Division"].iloc[0]
        teams = sorted(rating)
        return pd.DataFrame({"Division": [division] * len(teams), "Team": teams,
                             "matches": [played[t] for t in teams],
                             "rating": [rating[t] for t in teams], "peak": [peak[t] for t in teams]})
    return replay


def elo(matches: DataFrame, start: float = ELO_START, k: float = ELO_K) -> DataFrame:
    """Elo rating, matches and peak of every team in every Division, replayed in Date order."""
    score = F.when(F.col("outcome") == "H", 1.0).when(F.col("outcome") == "D", 0.5).otherwise(0.0)
    narrow = matches.select(
        S.DIVISION, F.unix_date(S.DATE).alias("day"),
        F.col(S.HOME_TEAM).alias("home"), F.col(S.AWAY_TEAM).alias("away"), score.alias("score"))
    return narrow.groupBy(S.DIVISION).applyInPandas(_elo_replay(start, k), ELO_SCHEMA)


# PageRank -------------------------------------------------------------------------------------

def result_graph(matches: DataFrame) -> DataFrame:
    """Weighted edges loser -> winner (1 per win) and both ways for a draw (0.5 each)."""
    home, away = F.col(S.HOME_TEAM), F.col(S.AWAY_TEAM)
    o = F.col("outcome")
    edges = matches.select(F.inline(F.array(
        F.struct(F.when(o == "H", away).when(o == "A", home).otherwise(home).alias("src"),
                 F.when(o == "H", home).when(o == "A", away).otherwise(away).alias("dst"),
                 F.when(o == "D", 0.5).otherwise(1.0).alias("w")),
        F.struct(away.alias("src"), home.alias("dst"),
                 F.when(o == "D", 0.5).otherwise(0.0).alias("w")))))
    return edges.where(F.col("w") > 0).groupBy("src", "dst").agg(F.sum("w").alias("w"))


def pagerank(matches: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_iter: int = 300,
             check_every: int = 10) -> DataFrame:
    """PageRank of teams on the loser-to-winner graph; scores sum to 1.

    Iterates y <- (1 - d)/N + d * M y on the edges only.  Because a node
    without out-edges spreads its score uniformly, exactly like the
    teleport term, the PageRank vector is y / sum(y); no per-iteration
    global sum is needed, so iterations chain without driver round-trips.
    Every ``check_every`` iterations the ranks are checkpointed (cutting the
    lineage) and the largest relative change decides whether to stop.
    Ranks that still change after ``max_iter`` iterations raise an error.
    """
    home, away = F.col(S.HOME_TEAM), F.col(S.AWAY_TEAM)
    nodes = matches.select(F.explode(F.array(home, away)).alias("node")).distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("Team"), F.lit(0.0).alias("score"))
    edges = result_graph(matches)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
             .checkpoint(eager=True))
    base = (1.0 - damping) / n
    ranks = nodes.select("node", F.lit(1.0 / n).alias("y"))
    zeros = nodes.select(F.col("node"), F.lit(0.0).alias("c"))
    previous = ranks.checkpoint(eager=True)
    ranks = previous
    for i in range(1, max_iter + 1):
        contrib = ranks.join(links, ranks.node == links.src).select(
            F.col("dst").alias("node"), (F.col("y") * F.col("p")).alias("c"))
        ranks = contrib.unionByName(zeros).groupBy("node").agg(
            (F.lit(base) + F.lit(damping) * F.sum("c")).alias("y"))
        if i % check_every == 0:
            ranks = ranks.checkpoint(eager=True)
            change = (ranks.join(previous.withColumnRenamed("y", "y0"), "node")
                      .agg(F.max(F.abs(F.col("y") - F.col("y0")) / F.col("y"))).first()[0])
            previous = ranks
            if change is not None and change < tol:
                break
    else:
        raise RuntimeError(f"PageRank has not settled after {max_iter} iterations")
    total = ranks.agg(F.sum("y")).first()[0]
    return ranks.select(F.col("node").alias("Team"), (F.col("y") / F.lit(total)).alias("score"))


# Massey ---------------------------------------------------------------------------------------

TABLE = (S.DIVISION, "season_year")
MASSEY_SCHEMA = "Division string, season_year int, Team string, played long, rating double"


def pair_statistics(matches: DataFrame) -> DataFrame:
    """Per league table and ordered (home, away) pair: matches and goals of each side."""
    return matches.groupBy(*TABLE, F.col(S.HOME_TEAM).alias("home"), F.col(S.AWAY_TEAM).alias("away")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(S.HOME_GOALS).cast("double").alias("hg"),
        F.sum(S.AWAY_GOALS).cast("double").alias("ag"))


def _massey_solver():
    """Per-table solve; self-contained so Python workers need only numpy and pandas."""
    def solve(pdf):
        import pandas as pd

        teams = sorted(set(pdf["home"]) | set(pdf["away"]))
        idx = {t: i for i, t in enumerate(teams)}
        m = len(teams)
        lap = np.zeros((m, m))
        rhs = np.zeros(m)
        played = np.zeros(m, dtype=np.int64)
        for h, a, n, hg, ag in zip(pdf["home"], pdf["away"], pdf["n"], pdf["hg"], pdf["ag"]):
            i, j = idx[h], idx[a]
            lap[i, i] += n
            lap[j, j] += n
            lap[i, j] -= n
            lap[j, i] -= n
            rhs[i] += hg - ag
            rhs[j] -= hg - ag
            played[i] += n
            if j != i:
                played[j] += n
        # The minimum-norm least-squares solution is orthogonal to each connected
        # group's indicator vector, i.e. its ratings sum to 0 within every group.
        ratings = np.linalg.pinv(lap, rcond=1e-10, hermitian=True) @ rhs
        return pd.DataFrame({"Division": pdf["Division"].iloc[0], "season_year": pdf["season_year"].iloc[0],
                             "Team": teams, "played": played, "rating": ratings})
    return solve


def massey(matches: DataFrame) -> DataFrame:
    """Least-squares ratings from goal differences per Division and season_year."""
    return pair_statistics(matches).groupBy(*TABLE).applyInPandas(_massey_solver(), MASSEY_SCHEMA)


# Poisson attack and defence ----------------------------------------------------------------------

POISSON_SCHEMA = ("Division string, season_year int, Team string, attack double, defence double, "
                  "mu double, home double")
MIN_MATCHES = 10


def _poisson_maximum():
    """The search for a Poisson model's parameters; self-contained so Python workers need only numpy."""
    def maximum(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray | None:
        """Parameters of the greatest likelihood of counts ``y`` with means ``w * exp(x @ parameters)``.

        None if no finite one exists, or more than one.  If the rows with a count above
        zero determine all parameters, one exists for certain; if not, parameters may
        grow without end, which shows in their size or in a singular system.
        """
        if np.linalg.matrix_rank(x) < x.shape[1]:
            return None
        certain = np.linalg.matrix_rank(x[y > 0]) == x.shape[1]

        def likelihood(theta: np.ndarray) -> float:
            with np.errstate(over="ignore"):
                return float(y @ (x @ theta) - (w * np.exp(x @ theta)).sum())

        theta = np.zeros(x.shape[1])
        theta[0] = np.log(y.sum() / w.sum())
        now, last = likelihood(theta), np.inf
        for _ in range(1000):
            mean = w * np.exp(x @ theta)
            try:
                step = np.linalg.solve(x.T @ (x * mean[:, None]), x.T @ (y - mean))
            except np.linalg.LinAlgError:
                break
            if not np.isfinite(step).all():
                break
            # a full step may overshoot far from the maximum
            while not likelihood(theta + step) >= now - 1e-9 * (1 + abs(now)):
                step = step / 2
            theta = theta + step
            now, size = likelihood(theta), np.abs(step).max()
            if size < 1e-12 or size < 1e-9 and size >= last:  # as near as rounding allows
                return theta
            if not certain and np.abs(theta).max() > 50:
                return None
            last = size
        if certain:
            raise ArithmeticError("the Poisson fit of a league table did not settle")
        return None
    return maximum


def _poisson_fitter(min_matches: int):
    """Per-table Newton fit; self-contained so Python workers need only numpy and pandas."""
    maximum = _poisson_maximum()

    def fit(pdf):
        import pandas as pd

        # Keep pairs of teams that each have at least min_matches matches in the table.
        played = pdf.groupby("home")["n"].sum().add(pdf.groupby("away")["n"].sum(), fill_value=0)
        regular = set(played[played >= min_matches].index)
        pdf = pdf[pdf["home"].isin(regular) & pdf["away"].isin(regular)]

        empty = pd.DataFrame({c: [] for c in ("Division", "season_year", "Team", "attack", "defence", "mu",
                                              "home")})
        teams = sorted(set(pdf["home"]) | set(pdf["away"]))
        m = len(teams)
        if m < 2:
            return empty
        idx = {t: i for i, t in enumerate(teams)}
        hi = np.array([idx[t] for t in pdf["home"]])
        ai = np.array([idx[t] for t in pdf["away"]])
        n = pdf["n"].to_numpy(float)
        hg = pdf["hg"].to_numpy(float)
        ag = pdf["ag"].to_numpy(float)
        scored = np.bincount(hi, hg, m) + np.bincount(ai, ag, m)
        conceded = np.bincount(hi, ag, m) + np.bincount(ai, hg, m)
        if (scored <= 0).any() or (conceded <= 0).any() or hg.sum() <= 0 or ag.sum() <= 0:
            return empty
        # Sum-to-zero coding: team k < m-1 has its own column, team m-1 is minus the sum.
        def coding(team_idx):
            z = np.zeros((len(team_idx), m - 1))
            for r, t in enumerate(team_idx):
                if t < m - 1:
                    z[r, t] = 1.0
                else:
                    z[r, :] = -1.0
            return z
        za_h, za_a = coding(hi), coding(ai)
        ones = np.ones((len(pdf), 1))
        # Rows for home goals: mu + home + attack_home - defence_away.
        x_home = np.hstack([ones, ones, za_h, -za_a])
        # Rows for away goals: mu + attack_away - defence_home.
        x_away = np.hstack([ones, np.zeros_like(ones), za_a, -za_h])
        x = np.vstack([x_home, x_away])
        y = np.concatenate([hg, ag])
        w = np.concatenate([n, n])
        theta = maximum(x, y, w)
        if theta is None:
            return empty
        attack = np.append(theta[2:m + 1], -theta[2:m + 1].sum())
        defence = np.append(theta[m + 1:], -theta[m + 1:].sum())
        return pd.DataFrame({"Division": pdf["Division"].iloc[0], "season_year": pdf["season_year"].iloc[0],
                             "Team": teams, "attack": attack, "defence": defence,
                             "mu": theta[0], "home": theta[1]})
    return fit


def poisson_strength(matches: DataFrame, min_matches: int = MIN_MATCHES) -> DataFrame:
    """Attack and defence strengths per league table by maximum likelihood.

    Only matches between teams with at least ``min_matches`` matches in the
    table are used; tables without a single finite maximum are left out, and a
    fit that has one but does not settle is an error.  Matches
    are read once and reduced to per-pair statistics; each table's fit (and
    its team filter) sees only that table's pairs.
    """
    return pair_statistics(matches).groupBy(*TABLE).applyInPandas(_poisson_fitter(min_matches),
                                                                  POISSON_SCHEMA)
