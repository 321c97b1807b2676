"""Score documents for quality with a factorisation machine.

The features of a document are its hashed words, buckets of a few measures of its structure, and
chosen metadata columns.  Besides a weight for each feature the model learns a short vector, and
the product of two features' vectors weighs their joint presence: many capitals mean more in a long
text than in a title.  The sum over all pairs is half the difference of the squared sum of the
vectors and the sum of their squares, so scoring takes time in proportion to the document's words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..operators.storage import stored
from .words import WORD

WORD_BUCKETS, MARK_BUCKETS = 4096, 1024
#: Length of the vector that each feature has.
FACTORS = 4
#: The model learns from at most so many labelled documents, drawn by the hash of their ids.
TRAINING_ROWS = 20_000
#: They are few, so few tasks take a step of the training each.
TRAINING_TASKS = 6


def _steps(value: Column, per_unit: int, most: int) -> Column:
    """``value`` in steps of 1 / per_unit, up to ``most`` steps."""
    return F.least(F.floor(value * per_unit), F.lit(most)).cast("string")


def _marks(text: Column, words: Column, metadata: dict[str, Column]) -> Column:
    """Measures of structure and metadata as strings: name and step."""
    n, chars = F.greatest(F.size(words), F.lit(1)), F.greatest(F.length(text), F.lit(1))
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    measures = {
        "length": _steps(F.log2(F.size(words) + 1), 1, 20),
        "word length": _steps(chars / n, 1, 20),
        "different words": _steps(F.size(F.array_distinct(words)) / n, 5, 5),
        "different lines": _steps(F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)), 5, 5),
        "symbols": _steps(F.regexp_count(text, F.lit(r"[#*$%&|<>_=~^\\]")) / n, 2, 2),
        "stops": _steps(F.regexp_count(text, F.lit(r"[.,;:!?]")) / n, 2, 4),
        "capitals": _steps(F.regexp_count(text, F.lit(r"\p{Lu}")) / chars, 10, 4),
        "digits": _steps(F.regexp_count(text, F.lit(r"[0-9]")) / chars, 10, 4),
    } | metadata
    return F.array(*[F.concat(F.lit(f"{name}: "), F.coalesce(value, F.lit("none"))) for name, value in measures.items()])


def featured(docs: DataFrame, metadata: Sequence[str] = ()) -> DataFrame:
    """``docs`` with the arrays ``_words`` and ``_marks`` in place of text and metadata."""
    def written(name: str) -> Column:
        numeric = isinstance(docs.schema[name].dataType, NumericType)
        return _steps(F.log2(F.greatest(F.col(name), F.lit(0)) + 1), 1, 60) if numeric else F.col(name).cast("string")

    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("_words", F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))
    return found.withColumn("_marks", _marks(text, F.col("_words"), {f"column {c}": written(c) for c in metadata})) \
        .drop("text", *metadata)


def train_classifier(labelled: DataFrame, label: str, metadata: Sequence[str] = ()) -> PipelineModel | None:
    """Learn ``label`` (0 or 1) from the text and the ``metadata`` columns of some documents.

    Rows without a label are left out.  Without any other rows there is no model.
    """
    rows = stored(featured(labelled.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("_label"),
                                                                           "text", *metadata), metadata), "training-rows")
    if rows.isEmpty():
        return None
    words = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_BUCKETS, binary=True)
    unit = Normalizer(inputCol="_counts", outputCol="_unit")  # a long text is no stronger than a short one
    marks = HashingTF(inputCol="_marks", outputCol="_flags", numFeatures=MARK_BUCKETS, binary=True)
    together = VectorAssembler(inputCols=["_unit", "_flags"], outputCol="_features")
    machine = FMClassifier(featuresCol="_features", labelCol="_label", probabilityCol="_probability", rawPredictionCol="_raw",
                           predictionCol="_predicted", factorSize=FACTORS, maxIter=100, stepSize=0.05, regParam=1e-4, seed=1)
    return Pipeline(stages=[words, unit, marks, together, machine]).fit(rows.coalesce(TRAINING_TASKS))


def quality_scores(docs: DataFrame, model: PipelineModel | None, metadata: Sequence[str] = ()) -> DataFrame:
    """The columns of ``docs`` but text and metadata, with ``score``, the probability of label 1.

    Null and empty texts are scored as texts without words; a null in metadata is a value of its
    own.  Repeated rows stay, and an empty table gives an empty result.  Without a model all scores
    are 0.5.
    """
    kept = [c for c in docs.columns if c != "text" and c not in metadata]
    if model is None:
        return docs.select(*kept, F.lit(0.5).alias("score"))
    scored = model.transform(featured(docs, metadata))
    return scored.select(*kept, vector_to_array("_probability")[1].alias("score"))


def held_out_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", metadata: Sequence[str] = ("n_chars",)) -> DataFrame:
    """Score all documents with a model that never saw the labels of a third of them.

    Input: doc_id, text and the ``metadata`` columns of the documents; doc_id and ``label`` of some.
    Output, one row per document: doc_id; held_out, whether it belongs to that third, as its id
    decides; score, from 0 to 1; predicted, 1 from a score of 0.5 on, else 0.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    drawn = labels.where(~held_out & F.col(label).isNotNull()).select("doc_id", F.col(label).alias("_label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    model = train_classifier(docs.select("doc_id", "text", *metadata).join(F.broadcast(drawn), "doc_id"), "_label", metadata)
    scored = quality_scores(docs.select("doc_id", "text", *metadata), model, metadata)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
