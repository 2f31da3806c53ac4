"""Post sentiment learned from hand-made labels with Spark ML.

Text is tokenised into word runs and single symbols (emoji carry sentiment),
turned into binary token-presence vectors and classified by multinomial
logistic regression with an L1 penalty, which keeps the few words that carry
sentiment and drops filler. Training and scoring are distributed; the fitted
model is a small coefficient matrix, so scoring adds no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import WORD_RUN

TOKEN = WORD_RUN + r"|\p{So}"


def train_sentiment(labelled: DataFrame, text_col: str = "full_text", label_col: str = "sentiment",
                    reg: float = 0.01, min_docs: int = 2) -> PipelineModel:
    """Fit the text pipeline on labelled rows (deterministic for the same input)."""
    tok = RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=TOKEN, gaps=False,
                         toLowercase=True)
    vec = CountVectorizer(inputCol="_tokens", outputCol="_features", minDF=min_docs, binary=True,
                          vocabSize=2**31 - 1)
    index = StringIndexer(inputCol=label_col, outputCol="_y", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="_features", labelCol="_y", family="multinomial",
                            regParam=reg, elasticNetParam=1.0, maxIter=200)
    return Pipeline(stages=[tok, vec, index, lr]).fit(labelled)


def predict_sentiment(model: PipelineModel, posts: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the predicted ``sentiment`` label."""
    labels = model.stages[-2].labels
    scored = model.transform(posts)
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    return scored.select(*keep, label.alias("sentiment"))
