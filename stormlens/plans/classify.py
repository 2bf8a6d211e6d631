"""Learning report labels from tweet text with Spark MLlib.

The model sees tweet text only: letter-run tokens and adjacent-token pairs,
hashed into term counts and fed to a multinomial naive Bayes classifier.
Training is a single distributed aggregation of per-label term counts, and
hashing keeps the model's size fixed however large the vocabulary grows.
Units whose id is a multiple of ``holdout_modulus`` are held out of
training so their predictions measure accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlens.operators import spread_narrow
from stormlens.schema import ADVICE_LABELS, DAMAGE_LABELS

TEXT, LABEL_INDEX = "_text", "_y"
HOLDOUT_MODULUS = 5
# Hash buckets per token kind (words, word pairs); raise for large vocabularies.
HASH_BUCKETS = 1 << 14


def is_holdout(unit_id: str = "unit_id", modulus: int = HOLDOUT_MODULUS) -> Column:
    """True for units held out of training."""
    return F.coalesce(F.col(unit_id) % F.lit(modulus) == 0, F.lit(False))


def label_index(label_col: str, labels: Sequence[str]) -> Column:
    """Position of the label in ``sorted(labels)`` as a double; NULL for other values."""
    pairs = []
    for i, lab in enumerate(sorted(labels)):
        pairs += [F.lit(lab), F.lit(float(i))]
    return F.try_element_at(F.create_map(*pairs), F.col(label_col))


def text_pipeline(labels: Sequence[str], buckets: int = HASH_BUCKETS) -> Pipeline:
    """Tokenise, hash and classify; the last stage turns predictions back into label text."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol=TEXT, outputCol="_words", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        HashingTF(inputCol="_words", outputCol="_tf1", numFeatures=buckets),
        HashingTF(inputCol="_pairs", outputCol="_tf2", numFeatures=buckets),
        VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="_features"),
        NaiveBayes(featuresCol="_features", labelCol=LABEL_INDEX, predictionCol="_pred",
                   modelType="multinomial", smoothing=1.0),
        IndexToString(inputCol="_pred", outputCol="predicted_type", labels=sorted(labels)),
    ])


def train_classifier(
    reports: DataFrame, label_col: str, labels: Sequence[str], text_col: str = "tweet"
) -> PipelineModel:
    """Fit on rows with an exact known label, non-NULL text and a training unit.

    The classifier numbers only labels that occur, so the others are left out.
    """
    known = reports.where(F.col(label_col).isin(list(labels)) & F.col(text_col).isNotNull() & ~is_holdout())
    present = [r[0] for r in known.select(label_col).distinct().collect()]
    train = known.select(F.col(text_col).alias(TEXT), label_index(label_col, present).alias(LABEL_INDEX))
    return text_pipeline(present).fit(spread_narrow(train))


def predict_labels(model: PipelineModel, reports: DataFrame, label_col: str, text_col: str = "tweet") -> DataFrame:
    """(unit_id, label, predicted_type, holdout) for every row of ``reports``."""
    rows = reports.select("unit_id", F.col(label_col), F.coalesce(F.col(text_col), F.lit("")).alias(TEXT))
    scored = model.transform(spread_narrow(rows))
    return scored.select("unit_id", label_col, "predicted_type", is_holdout().alias("holdout"))


def damage_type_classifier(damage: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predicted damage label for every damage report; the model is saved to ``model_path``."""
    model = train_classifier(damage, "damage_type", DAMAGE_LABELS)
    if model_path:
        model.save(model_path)
    return predict_labels(model, damage, "damage_type")


def advice_type_classifier(advice: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predicted advice label for every advice report with text; the model is saved to ``model_path``."""
    model = train_classifier(advice, "advice_type", ADVICE_LABELS)
    if model_path:
        model.save(model_path)
    return predict_labels(model, advice.where(F.col("tweet").isNotNull()), "advice_type")


#: Steps into which the model's own probability is cut when its accuracy is measured.
CONFIDENCE_BANDS = 10


def _banded(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the label that the model gives their text and the band of its probability."""
    best = F.array_max(vector_to_array("probability"))
    band = F.least(F.floor(best * CONFIDENCE_BANDS), F.lit(CONFIDENCE_BANDS - 1)).cast("int")
    return model.transform(spread_narrow(rows)).withColumn("band", band)


def label_accuracy(model: PipelineModel, reports: DataFrame, label_col: str, labels: Sequence[str]) -> DataFrame:
    """How often the model is right on held-out units, per label it gives and band of its probability.

    ``confidence`` is the share of right answers with one right and one wrong
    added, so that bands with few reports claim neither certainty.
    """
    held_out = reports.where(F.col(label_col).isin(list(labels)) & F.col("tweet").isNotNull() & is_holdout())
    judged = _banded(model, held_out.select(F.col("tweet").alias(TEXT), F.col(label_col).alias("label")))
    right = F.count_if(F.col("label") == F.col("predicted_type"))
    return judged.groupBy("predicted_type", "band").agg(((right + 1) / (F.count("*") + 2)).alias("confidence"))


def label_collected_tweets(damage: DataFrame, tweets: DataFrame, model_path: str) -> DataFrame:
    """A damage label for every collected tweet, by a model learnt from the labelled reports.

    The model is saved to ``model_path`` and read back from there, so later
    deliveries can be labelled with the same one. Returns one row per tweet:
    ``tweet_id``, ``damage_type`` and ``confidence``, the accuracy measured on
    held-out reports that the model labelled alike and as surely; 0.5 where there
    were none. Tweets that read unlike any report may do worse than it says. A tweet without text gets the commonest kind of label at its
    low confidence.
    """
    train_classifier(damage, "damage_type", DAMAGE_LABELS).save(model_path)
    model = PipelineModel.load(model_path)
    once = tweets.select("tweet_id", F.coalesce("text", F.lit("")).alias(TEXT)).dropDuplicates(["tweet_id"])
    accuracy = label_accuracy(model, damage, "damage_type", DAMAGE_LABELS)  # a row per label and band at most
    return _banded(model, once).join(F.broadcast(accuracy), ["predicted_type", "band"], "left").select(
        "tweet_id", F.col("predicted_type").alias("damage_type"), F.coalesce("confidence", F.lit(0.5)).alias("confidence")
    )
