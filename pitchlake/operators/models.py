"""Outcome probabilities learned from pre-match odds.

A multinomial logistic regression (Spark ML, trained in the JVM across the
cluster) maps the log of the bookmaker's normalised implied probabilities to
home, draw and away probabilities.  With the identity map available to it,
the model can reproduce the market and learns only systematic corrections
(such as the favourite-longshot bias) from the training seasons.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.functions.columns import usable_price

PRICES = ("B365HomeTeam", "B365Draw", "B365AwayTeam")
LABELS = ("H", "D", "A")
FEATURES = ("log_p_home", "log_p_draw", "log_p_away")


def implied_features(matches: DataFrame) -> DataFrame:
    """Matches with three usable prices, their log normalised implied probabilities and label."""
    usable = matches.where(usable_price(PRICES[0]) & usable_price(PRICES[1]) & usable_price(PRICES[2]))
    inv = [1 / F.col(p) for p in PRICES]
    total = inv[0] + inv[1] + inv[2]
    label = (F.when(F.col("outcome") == "H", 0.0).when(F.col("outcome") == "D", 1.0)
              .when(F.col("outcome") == "A", 2.0))
    return usable.select("*", *[F.log(i / total).alias(f) for i, f in zip(inv, FEATURES)],
                         label.alias("label"))


def fit_outcome_model(train: DataFrame, reg: float = 0.0, max_iter: int = 200):
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(family="multinomial", regParam=reg, maxIter=max_iter, tol=1e-10,
                               standardization=False).fit(assembler.transform(train))
    return assembler, model


def predict_outcomes(assembler, model, matches: DataFrame, key=S.MATCH_KEY) -> DataFrame:
    """p_home, p_draw, p_away per match; each in [0, 1] and summing to 1."""
    scored = model.transform(assembler.transform(matches))
    p = vector_to_array("probability")
    total = p[0] + p[1] + p[2]
    return scored.select(*key, (p[0] / total).alias("p_home"), (p[1] / total).alias("p_draw"),
                         (p[2] / total).alias("p_away"))


def outcome_model(matches: DataFrame, last_training_year: int = 2019) -> DataFrame:
    """Train on seasons up to ``last_training_year`` and predict the later ones."""
    feats = implied_features(matches)
    train = feats.where(F.col("season_year") <= last_training_year)
    test = feats.where(F.col("season_year") > last_training_year)
    assembler, model = fit_outcome_model(train)
    return predict_outcomes(assembler, model, test)
