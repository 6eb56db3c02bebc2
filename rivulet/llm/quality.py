"""Quality classifier: a factorisation machine over words, structure and size.

Every document is a vector of hashed word frequencies, structure statistics (symbols, capitals,
repetition, line and word lengths) and size. A factorisation machine weighs each feature and, through
a few factors for each, all pairs of features: a word may mean something else in a text of capitals.
The pairs cost no more than the features, since their sum is half the difference between the square
of the factors' sum and the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.staging import staged

#: Structure and size as SQL over text, words and n (the number of words, at least 1), each about 0 to 1.
STRUCTURE = {
    "symbols": "least(1, regexp_count(text, '[#*$%&|<>]') / n)",
    "marks": "least(1, regexp_count(text, '[!?]') / n)",
    "capitals": "regexp_count(text, '[A-ZÀ-ÖØ-Þ]') / greatest(1, length(text))",
    "digits": "regexp_count(text, '[0-9]') / greatest(1, length(text))",
    "repetition": "1 - size(array_distinct(words)) / n",
    "word_length": "least(1, length(text) / n / 20)",
    "lines": "least(1, regexp_count(text, '\\n') / n)",
    "size": "least(1, ln(1 + n) / 12)",
}


def _features(docs: DataFrame) -> DataFrame:
    return (docs.withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("words", F.split(F.lower("text"), r"\s+"))
            .withColumn("n", F.greatest(F.size("words"), F.lit(1)))
            .selectExpr("*", *[f"cast({rule} AS double) AS {name}" for name, rule in STRUCTURE.items()]))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, buckets: int = 512, factors: int = 4,
          steps: int = 60) -> PipelineModel | None:
    """Fit the classifier to labelled documents; None unless both labels occur.

    docs: ``doc_id``, ``text``; labels: ``doc_id``, ``label`` (0 or 1; null ones are left out). At most
    ``max_rows`` labels are used, chosen by a hash of their doc_id, so that they are small enough to
    send to every task and no text is shuffled.
    """
    labels = labels.where("label IS NOT NULL").select(F.col("doc_id").alias("labelled"), F.col("label").cast("double"))
    share = max_rows / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < int(share * 1_000_000)).limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    vectors = PipelineModel(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=buckets),
        Normalizer(inputCol="counts", outputCol="frequencies"),
        VectorAssembler(inputCols=["frequencies", *STRUCTURE], outputCol="features"),
    ])
    sample = staged(vectors.transform(_features(rows)).select("features", "label").repartition(4))
    if sample.select("label").distinct().count() < 2:
        return None
    machine = FMClassifier(factorSize=factors, maxIter=steps, stepSize=0.05, regParam=1e-4, seed=7)
    return PipelineModel(stages=[vectors, machine.fit(sample)])


def accept(docs: DataFrame, model: PipelineModel | None, least: float) -> DataFrame:
    """The rows of docs, unchanged, whose text scores ``least`` or more. docs may have a column ``score`` of its own."""
    whole = docs.select("text", F.struct("*").alias("row"))
    return score_quality(whole, model, keep=["row"]).where(F.col("score") >= least).select("row.*")


def score_quality(docs: DataFrame, model: PipelineModel | None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of docs with score, the probability that the text is good.

    docs: ``text``. There is a row for each row of docs. Null and empty texts are scored as a text
    without words. Without a model every score is 0.5.
    """
    if model is None:
        return docs.select(*keep, F.lit(0.5).alias("score"))
    rows = model.transform(_features(docs.select("text", F.struct(*keep).alias("kept"))))
    return rows.select("kept.*", vector_to_array("probability")[1].alias("score"))
