"""A document quality classifier, trained by two views that teach each other.

One classifier sees the text, the other only the record around it: source, language
and length.  Both start from labelled documents.  In each round, unlabelled documents
of which one view is sure join the other's training data with that label.  At the
end both are calibrated on labelled documents that neither was trained on, and
combined into one score for every document.

All documents take part.  Their features are written once to the work folder, a few
hundred bytes each, and Spark trains on them where they lie; only weights and the
chosen word forms reach the driver.  Scoring reads every text whole, once, and moves
nothing between tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from strata.llm.files import written
from strata.session import new_work_dir

#: Word forms that the text view looks for, and documents that must have each.
FORMS, LEAST_DOCUMENTS = 600, 5
#: Values of a record column that have a weight of their own.
VALUES = 50
ROUNDS, SURE = 3, 0.98
PENALTY, STEPS = 1e-4, 30
#: Word forms that a task counts before it hands them on.
COUNTED = 400_000
WORD = re.compile(r"\w+")


def word_forms(text: str) -> set[str]:
    """A text's words in lower case, and their beginnings."""
    words = set(WORD.findall(text.lower()))
    return words | {f"{w[:4]}-" for w in words if len(w) > 4} | {f"{w[:5]}-" for w in words if len(w) > 5}


def shape(text: str) -> list[float]:
    """Shares that tell prose from junk: capitals, signs, bars, repeated words."""
    words, n = text.split(), max(1, len(text))
    m = max(1, len(words))
    signs = sum(map(text.count, "*$&%#!|<>{}[]=_@"))
    capitals = sum(map(str.isupper, words))
    again = sum(map(eq, words, words[1:]))
    shares = (signs / n, capitals / m, words.count("|") / m, again / m, 1 - len(set(words)) / m, text.count("!") / n)
    return [*shares, *(x**0.5 for x in shares), np.log1p(m) / 10, len(text) / m / 10]


@dataclass
class Linear:
    """A weighted sum of features: the logarithm of the odds that a document is good."""

    weights: np.ndarray
    constant: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.constant


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class Model:
    """What scores a document; small enough to send to every task."""

    forms: dict[str, int]
    values: list[dict[str, int]]
    text: Linear | None = None
    record: Linear | None = None
    both: Linear | None = None

    def text_features(self, texts: list[str | None]) -> np.ndarray:
        x = np.zeros((len(texts), 14 + len(self.forms)), np.float32)
        for row, text in zip(x, texts, strict=True):
            row[:14] = shape(text or "")
            row[[14 + self.forms[f] for f in word_forms(text or "") & self.forms.keys()]] = 1
        return x

    def record_features(self, texts: list[str | None], columns: list[list[str | None]]) -> np.ndarray:
        size = np.log1p([len(t or "") for t in texts]) / 10
        x = [size, size**2, size**3]
        for known, column in zip(self.values, columns, strict=True):
            at = np.array([known.get(v or "", -1) for v in column])
            x += [at == i for i in range(len(known))]
        return np.array(x, np.float32).T


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents have each word form, and how many of those are good."""
    seen, fine = Counter(), Counter()

    def counts() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"form": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64()),
                                           "fine": pa.array([fine[f] for f in seen], pa.int64())})

    for b in batches:
        for text, good in zip(b.column(0), b.column(1).to_pylist(), strict=True):
            forms = word_forms(text.as_py() or "")
            seen.update(forms)
            if good:
                fine.update(forms)
            if len(seen) > COUNTED:
                yield counts()
                seen, fine = Counter(), Counter()
    yield counts()


def _associated(known: DataFrame, text: str, share: float) -> dict[str, int]:
    """The word forms whose documents differ most in how many of them are good."""
    forms = (known.select(text, "__good").mapInArrow(_counted, "form string, n long, fine long")
                  .groupBy("form").agg(F.sum("n").alias("n"), F.sum("fine").alias("fine")).filter(F.col("n") >= LEAST_DOCUMENTS))
    weight = F.abs(F.col("fine") - F.col("n") * share) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-6))
    return {r.form: i for i, r in enumerate(forms.orderBy(weight.desc(), "form").select("form").limit(FORMS).collect())}


def _vectors(x: np.ndarray) -> pa.StructArray:
    """The rows of a matrix as sparse vectors, the way Spark stores them."""
    row, at = np.nonzero(x)
    edges = pa.array(np.searchsorted(row, np.arange(len(x) + 1)), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(np.zeros(len(x)), pa.int8()), pa.array(np.full(len(x), x.shape[1]), pa.int32()),
         pa.ListArray.from_arrays(edges, pa.array(at, pa.int32())), pa.ListArray.from_arrays(edges, pa.array(x[row, at], pa.float64()))],
        ["type", "size", "indices", "values"])


FEATURES = StructType([StructField("good", BooleanType()), StructField("apart", BooleanType()),
                       StructField("text", VectorUDT()), StructField("record", VectorUDT())])


def _described(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Features for both views from columns good, apart, text and those of the record."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                good, apart, texts, *record = b.slice(at, 500).columns
                texts = texts.to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [good, apart, _vectors(model.text_features(texts)),
                     _vectors(model.record_features(texts, [c.to_pylist() for c in record]))], FEATURES.names)

    return described


def _fitted(rows: DataFrame, view: str) -> LogisticRegressionModel:
    """Logistic regression of ``label`` on a vector column, with a small penalty."""
    return LogisticRegression(featuresCol=view, labelCol="label", weightCol="weight", regParam=PENALTY, maxIter=STEPS,
                              rawPredictionCol=f"{view}_logit", probabilityCol=f"{view}_chance",
                              predictionCol=f"{view}_guess").fit(rows)


def _linear(fit: LogisticRegressionModel) -> Linear:
    return Linear(fit.coefficients.toArray(), float(fit.intercept))


def _taught(rows: DataFrame, teacher: LogisticRegressionModel, view: str, labelled: int) -> DataFrame:
    """Labelled documents and those that the view ``view`` is sure of.  The latter weigh
    no more than the former together, however many there are."""
    chance = vector_to_array(f"{view}_chance")[1]
    rows = (teacher.transform(rows).withColumn("label", F.coalesce(F.col("good"), chance > 0.5).cast("double"))
                   .filter(F.col("good").isNotNull() | (F.abs(chance - 0.5) > SURE - 0.5)))
    sure = rows.filter("good IS NULL").count()
    weight = F.when(F.col("good").isNotNull(), 1.0).otherwise(min(1.0, labelled / max(1, sure)))
    return rows.select("text", "record", "label", weight.alias("weight"))


def train(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, record: list[str], good: str) -> Model:
    """A model from all ``docs`` and the boolean ``good`` of ``labels``.

    Labels that are null are left out; a document with labels of both kinds is bad.
    With labels of one kind only, every document gets that; with none at all, every
    document is bad.  A fifth of the labelled documents, by a hash of the id, serves
    for calibration only.
    """
    known = (labels.filter(F.col(good).isNotNull()).groupBy(F.col(doc_id).alias("__id"))
                   .agg(F.bool_and(good).alias("__good")))
    rows = docs.join(written(known, F.lit(16)), F.col(doc_id) == F.col("__id"), "left")
    apart = F.col("__good").isNotNull() & (F.pmod(F.xxhash64(doc_id), F.lit(5)) == 0)
    lessons = rows.filter(F.col("__good").isNotNull() & ~apart)
    n, fine = lessons.agg(F.count(F.lit(1)), F.count_if("__good")).first()
    values = [{r[0]: i for i, r in enumerate(
        docs.groupBy(F.coalesce(F.col(c).cast("string"), F.lit("")).alias("v")).count()
            .orderBy(F.desc("count"), "v").limit(VALUES).collect())} for c in record]
    if fine in (0, n):
        model = Model({}, values)
        always = 4.0 if fine else -4.0
        model.text, model.record = Linear(np.zeros(14), always), Linear(np.zeros(3 + sum(map(len, values))), always)
        model.both = Linear(np.full(2, 0.5), 0.0)
        return model
    model = Model(_associated(lessons, text, fine / n), values)
    folder = new_work_dir(docs.sparkSession, "features")
    (rows.select("__good", apart, text, *(F.col(c).cast("string") for c in record))
         .mapInArrow(_described(model), FEATURES).write.parquet(folder))
    features = docs.sparkSession.read.parquet(folder)
    rows = features.filter("NOT apart")
    start = rows.filter("good IS NOT NULL").select("text", "record", F.col("good").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    one, two = _fitted(start, "text"), _fitted(start, "record")
    for _ in range(ROUNDS):
        one, two = _fitted(_taught(rows, two, "record", n), "text"), _fitted(_taught(rows, one, "text", n), "record")
    model.text, model.record = _linear(one), _linear(two)
    model.both = _calibrated(two.transform(one.transform(features.filter("apart"))))
    return model


def _calibrated(rows: DataFrame) -> Linear:
    """How to combine both views; their mean if the documents set apart are of one kind."""
    def bounded(view: str) -> Column:
        return F.greatest(F.lit(-10.0), F.least(F.lit(10.0), vector_to_array(f"{view}_logit")[1]))

    rows = rows.select(array_to_vector(F.array(bounded("text"), bounded("record"))).alias("both"),
                       F.col("good").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    if rows.select("label").distinct().count() < 2:
        return Linear(np.full(2, 0.5), 0.0)
    return _linear(_fitted(rows, "both"))


def score(docs: DataFrame, text: str, record: list[str], model: Model, returned: list[str]) -> DataFrame:
    """The columns ``returned`` of ``docs`` with ``text_score``, ``record_score``
    and ``quality``, each from 0 to 1.  A text without words has quality 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = list(dict.fromkeys([*returned, text, *record]))
    types = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in returned), "text_score double, record_score double, quality double"])

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                texts = part.column(columns.index(text)).to_pylist()
                others = [part.column(columns.index(c)).cast(pa.string()).to_pylist() for c in record]
                one, two = model.text.logit(model.text_features(texts)), model.record.logit(model.record_features(texts, others))
                both = _chance(model.both.logit(np.clip(np.stack((one, two), axis=1), -10, 10)))
                both[[not (t or "").strip() for t in texts]] = 0
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(columns.index(c)) for c in returned), *(pa.array(x.astype(float)) for x in (_chance(one), _chance(two), both))],
                    [*returned, "text_score", "record_score", "quality"])

    return docs.select(*columns).mapInArrow(mapped, schema)
