"""Predict prices from texts with a linear model that never saw the product.

Items are dealt into folds by product.  Each fold's prices are predicted by a model of the other
folds: a linear regression of the log price on the category and on those frequent words whose
effect is beyond chance.  One count of the words, by fold, serves the tests of all models.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

#: The most frequent words are looked at; a word in a fifth of all texts is always among them.
VOCABULARY = 1000
#: Items from which on words are tested for an effect.
LEAST_TESTED = 20
#: The chance that any word without an effect passes the test.
FALSE_EFFECT = 0.01


def fold_of(category: Column, product: Column, folds: int) -> Column:
    """The fold of a product, from 0, by a hash of its names."""
    return F.pmod(F.xxhash64(category, product), F.lit(folds)).cast("int")


def deal_items(items: DataFrame, folds: int) -> DataFrame:
    """The columns that fitting needs, with log prices, the fold of each item's product and the ``words`` of its text."""
    dealt = items.select("item_id", "category", "price", "text", F.log("price").alias("log_price"),
                         fold_of(F.col("category"), F.col("parent_asin"), folds).alias("fold"))
    return PipelineModel(word_stages()).transform(dealt).drop("found", "text")


def word_stages() -> list:
    """Steps that add ``words``, the distinct words of ``text``."""
    words = r"array_distinct(filter(split(lower(text), '[^\\p{L}\\p{N}]+'), w -> w != ''))"
    return [SQLTransformer(statement=f"SELECT *, {words} AS found FROM __THIS__"),
            # A text without words has one of its own, so that it counts as well.
            SQLTransformer(statement="SELECT *, if(size(found) > 0, found, array('')) AS words FROM __THIS__")]


def telling_words(dealt: DataFrame) -> dict[int | None, list[str]]:
    """For each fold, the frequent words whose effect on log prices is beyond chance in the other
    folds; under None, those of all folds together."""
    price = F.col("log_price")
    folds = {r.fold: (r.n, r.total, r.squares) for r in dealt.groupBy("fold").agg(
        F.count("*").alias("n"), F.sum(price).alias("total"), F.sum(price * price).alias("squares")).collect()}
    held = dealt.select("fold", "log_price", F.explode("words").alias("word")).groupBy("word", "fold")
    held = held.agg(F.count("*").alias("n"), F.sum(price).alias("total")).groupBy("word")
    held = held.agg(F.sum("n").alias("n"), F.collect_list(F.struct("fold", "n", "total")).alias("folds"))
    frequent = held.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    least = NormalDist().inv_cdf(1 - FALSE_EFFECT / 2 / max(len(frequent), 1))
    telling = {}
    for left_out in [None, *folds]:
        n, total, squares = (sum(facts[k] for fold, facts in folds.items() if fold != left_out) for k in range(3))
        telling[left_out] = [r.word for r in frequent if n >= LEAST_TESTED and effect_score(
            n, total, squares, *(sum(f[k] for f in r.folds if f.fold != left_out) for k in ("n", "total"))) > least]
    return telling


def effect_score(n: int, total: float, squares: float, n_held: int, total_held: float) -> float:
    """The F test of a regression on one word, as the standard normal score of equal two-sided chance.

    ``n`` prices have the sum ``total`` and the sum of squares ``squares``; ``n_held`` of them, with
    the sum ``total_held``, are of texts that hold the word.
    """
    spread = n_held * (1 - n_held / n) * (squares - total * total / n)
    if spread <= 0:
        return 0.0
    explained = (total_held - n_held * total / n) ** 2 / spread
    if explained >= 1:
        return math.inf
    # Wallace's approximation of Student's t.
    free = n - 2
    return (8 * free + 1) / (8 * free + 3) * math.sqrt(-free * math.log1p(-explained))


def fit_reader(dealt: DataFrame, vocabulary: list[str]) -> PipelineModel:
    """Steps that make the vector ``category_flags`` and, if there is a vocabulary, ``word_flags`` from ``words``."""
    categories = Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="category_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="category_index", outputCol="category_flags", dropLast=False, handleInvalid="keep")]).fit(dealt)
    if not vocabulary:
        return categories
    flags = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="word_flags")
    return PipelineModel([flags.setBinary(True), *categories.stages])


def text_features(dealt: DataFrame, reader: PipelineModel) -> DataFrame:
    return reader.transform(dealt).drop("words", "category_index")


def price_stages(name: str, vocabulary: list[str], telling: list[str]) -> list:
    """Steps that add ``name``, the log price predicted from the category and the words ``telling``."""
    places = [k for k, word in enumerate(vocabulary) if word in set(telling)]
    chosen = [VectorSlicer(inputCol="word_flags", outputCol=f"{name}_words", indices=places)] if places else []
    joined = VectorAssembler(inputCols=["category_flags", *(step.getOutputCol() for step in chosen)], outputCol=f"{name}_flags")
    model = LinearRegression(featuresCol=f"{name}_flags", labelCol="log_price", predictionCol=name, solver="normal", regParam=0.01)
    return [*chosen, joined, model]


def predict_prices(items: DataFrame, folds: int = 5) -> DataFrame:
    """Cross-fitted price predictions: item_id, fold, price and predicted.

    ``items`` holds item_id, category, parent_asin, price (above 0) and text.  All items of one
    product (category and parent_asin) share a fold, so its own prices never touch its predictions.
    ``predicted`` is in dollars, above 0, and null only if the other folds are empty.  Without
    items there are no rows.
    """
    dealt = stored(deal_items(items, folds), "dealt-items")
    if dealt.isEmpty():
        return dealt.select("item_id", "fold", "price", F.lit(None).cast("double").alias("predicted"))
    telling = telling_words(dealt)
    del telling[None]
    vocabulary = sorted(set().union(*telling.values()))
    return cross_fit(stored(text_features(dealt, fit_reader(dealt, vocabulary)), "text-features"), vocabulary, telling)


def cross_fit(rows: DataFrame, vocabulary: list[str], telling: dict[int | None, list[str]]) -> DataFrame:
    """``predict_prices`` for stored items that have their ``text_features``, with the ``telling_words`` of each fold."""
    sizes = {r.fold: r["count"] for r in rows.groupBy("fold").count().collect()}
    others = {fold: sum(sizes.values()) - size for fold, size in sizes.items()}
    served = [fold for fold in others if others[fold]]
    if not served:
        return rows.select("item_id", "fold", "price", F.lit(None).cast("double").alias("predicted"))
    predicted = rows
    for fold in served:
        model = Pipeline(stages=price_stages(f"log_{fold}", vocabulary, telling[fold])).fit(rows.where(F.col("fold") != fold))
        predicted = model.transform(predicted).drop(f"log_{fold}_words", f"log_{fold}_flags")
    predicted = stored(predicted.drop("word_flags", "category_flags"), "log-predictions")
    # The regression aims at the mean log price; the error that counts is least around the median.
    others = {f: F.when(F.col("fold") != f, F.col("log_price")) for f in served}
    facts = predicted.agg(*[F.struct(F.percentile_approx(others[f] - F.col(f"log_{f}"), 0.5, 10_000).alias("shift"),
                                     F.min(others[f]).alias("low"), F.max(others[f]).alias("high")) for f in served]).first()
    own = F.coalesce(*[F.when(F.col("fold") == f, F.least(F.greatest(F.col(f"log_{f}") + seen.shift, F.lit(seen.low)), F.lit(seen.high)))
                       for f, seen in zip(served, facts)])
    return predicted.select("item_id", "fold", "price", F.exp(own).alias("predicted"))
