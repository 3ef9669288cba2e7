"""Category prediction for uncategorized statement lines, from merchant text.

Model, trained on the lines that carry a category:

1. *Merchant votes*: the most frequent category of each normalized
   merchant name (upper case, inner white space collapsed).
2. *Token naive Bayes* for merchants never seen in training: words of the
   name (letters only) with Laplace smoothing.  A class's score is
   ``log prior + |T| (log a - log(N_c + a V)) + sum over the name's words
   seen with the class of (log(n + a) - log a)``, so only (word, class)
   pairs that occur are joined; the most frequent class competes with an
   empty sum, so a name with no known word gets that class.  No name is
   ever paired with every class.

Predictions are made once per distinct name and joined back to the lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstar.functions.text import WHITESPACE
from cardstar.schema import DEFAULT_CATEGORY
from cardstar.session import reliable_checkpoint

SMOOTHING = 1.0


def merchant_key(name: Column) -> Column:
    """Upper-cased name with runs of white space collapsed and outer space removed."""
    collapsed = F.regexp_replace(F.upper(name), f"{WHITESPACE}+", " ")
    return F.trim(collapsed)


def merchant_words(key: Column) -> Column:
    """Distinct words."""
    words = F.split(key, r"[^\p{L}]+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) > 0))


@dataclass
class CategoryModel:
    votes: DataFrame  # key -> category
    word_scores: DataFrame  # word, category, log-ratio
    class_terms: DataFrame  # category, log prior, per-word penalty


def train(labelled: DataFrame, alpha: float = SMOOTHING) -> CategoryModel:
    """Fit the model on rows with ``nome_estabelecimento`` and ``nome_categoria``."""
    rows = labelled.select(
        merchant_key(F.col("nome_estabelecimento")).alias("_key"), F.col("nome_categoria").alias("_cat")
    )
    by_key = rows.groupBy("_key", "_cat").agg(F.count(F.lit(1)).alias("_n"))
    votes = by_key.groupBy("_key").agg(
        F.max(F.struct("_n", (-F.hash("_cat")).alias("_tie"), "_cat")).alias("_best")
    ).select("_key", F.col("_best._cat").alias("categoria_prevista"))

    words = by_key.select("_cat", "_n", F.explode(merchant_words(F.col("_key"))).alias("_word"))
    pair_counts = words.groupBy("_word", "_cat").agg(F.sum("_n").alias("_n"))
    vocabulary = pair_counts.select("_word").distinct().count()
    class_words = pair_counts.groupBy("_cat").agg(F.sum("_n").alias("_nc"))
    class_rows = by_key.groupBy("_cat").agg(F.sum("_n").alias("_rows"))
    all_rows = class_rows.agg(F.sum("_rows").alias("_all")).first()["_all"] or 0
    class_terms = class_rows.join(class_words, "_cat", "left").select(
        "_cat",
        (F.log(F.col("_rows")) - F.log(F.lit(max(all_rows, 1)))).alias("_prior"),
        (
            F.log(F.lit(alpha))
            - F.log(F.coalesce(F.col("_nc"), F.lit(0)) + F.lit(alpha * max(vocabulary, 1)))
        ).alias("_penalty"),
    )
    word_scores = pair_counts.select(
        "_word", "_cat", (F.log(F.col("_n") + F.lit(alpha)) - F.log(F.lit(alpha))).alias("_gain")
    )
    return CategoryModel(votes, word_scores, class_terms)


def predict_keys(model: CategoryModel, keys: DataFrame) -> DataFrame:
    """Category for each distinct ``_key``: the merchant vote, else naive Bayes."""
    keys = keys.select("_key").distinct()
    voted = keys.join(model.votes, "_key")
    unseen = keys.join(model.votes, "_key", "left_anti").withColumn("_words", merchant_words(F.col("_key")))
    sizes = unseen.select("_key", F.size("_words").alias("_t"))
    base = model.class_terms
    gains = (
        unseen.select("_key", F.explode("_words").alias("_word"))
        .join(model.word_scores, "_word")
        .groupBy("_key", "_cat")
        .agg(F.sum("_gain").alias("_gain"))
        .join(base, "_cat")
        .join(sizes, "_key")
        .select("_key", "_cat", (F.col("_prior") + F.col("_t") * F.col("_penalty") + F.col("_gain")).alias("_score"))
    )
    top = base.orderBy(F.desc("_prior"), "_cat").first()
    if top is None:
        return voted
    fallback = sizes.select(
        "_key",
        F.lit(top["_cat"]).alias("_cat"),
        (F.lit(top["_prior"]) + F.col("_t") * F.lit(top["_penalty"])).alias("_score"),
    )
    candidates = gains.unionByName(fallback)
    best = candidates.groupBy("_key").agg(
        F.max_by("_cat", F.struct("_score", (-F.hash("_cat")).alias("_tie"))).alias("categoria_prevista")
    )
    return voted.unionByName(best)


def category_inference(staging: DataFrame) -> DataFrame:
    """Predicted category of every uncategorized staging row.

    The staging rows are checkpointed once: training reads them several times.
    """
    staging = reliable_checkpoint(staging.select("id_entrega", "linha", "nome_estabelecimento", "nome_categoria"))
    labelled = staging.where(F.col("nome_categoria") != DEFAULT_CATEGORY)
    model = train(labelled)
    targets = staging.where(F.col("nome_categoria") == DEFAULT_CATEGORY).withColumn(
        "_key", merchant_key(F.col("nome_estabelecimento"))
    )
    predicted = predict_keys(model, targets)
    return targets.join(predicted, "_key").select(
        "id_entrega", "linha", "nome_estabelecimento", "categoria_prevista"
    )


def labelled_accuracy(staging: DataFrame) -> float:
    """Share of labelled rows whose prediction, with the label hidden, equals the label."""
    labelled = staging.where(F.col("nome_categoria") != DEFAULT_CATEGORY).withColumn(
        "_key", merchant_key(F.col("nome_estabelecimento"))
    )
    predicted = predict_keys(train(labelled), labelled)
    row = (
        labelled.join(predicted, "_key")
        .agg(F.avg((F.col("categoria_prevista") == F.col("nome_categoria")).cast("double")).alias("acc"))
        .first()
    )
    return float(row["acc"] or 0.0)
