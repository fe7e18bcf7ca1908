"""Language identification: the language whose character model finds a text least surprising.

One interpolated Kneser-Ney model per language (``char_lm``) is learned from
labelled documents outside the held-out fifth. Documents of one more fifth are
kept from the models and set the two calibrated values: how steeply a lead in
cross-entropy turns into confidence, and the cross-entropy beyond which a text
is rejected as unlike any language known here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.llm.char_lm import CharModels
from maskscope.llm.text import as_bytes, checkpointed, read_table, rows_of

FOLDS = 5  # by the CRC-32 of the document id; fold 0 is held out, fold 1 calibrates
UNKNOWN = "und"
STEEPNESS = (1, 2, 4, 8, 16, 32, 64)  # candidates: confidence is a softmax of -steepness * cross-entropy
ACCEPTED_SHARE = 0.999  # of a language's calibration documents, the share its threshold accepts


def identify_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, accepted) for every row of ``docs``.

    ``lang_pred`` is the language with the lowest cross-entropy per byte; ties
    go to the first by name. A null text or one without a letter gets ``und``
    and score 0, and so does every text when nothing can be learned. Rows
    with a null id are never held out and never learned from. ``accepted`` is
    false when even the best language's cross-entropy is above its threshold.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    texts = docs.select("doc_id", "lang", fold.alias("fold"), F.col("text").rlike(r"\p{L}").alias("letters"), as_bytes().alias("text"))
    labelled = F.col("lang").isNotNull() & F.col("letters")
    learned = texts.where(labelled & (F.col("fold") > 1)).select(F.col("lang").alias("label"), "text")
    models = CharModels.fit(learned)
    labels = sorted(models.arrays)
    kind = docs.schema["doc_id"].dataType.simpleString()
    if not labels:
        return texts.select(
            "doc_id",
            F.coalesce(F.col("fold") == 0, F.lit(False)).alias("held_out"),
            F.lit(UNKNOWN).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            F.lit(False).alias("accepted"),
        )
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in rows_of(batches):
            found = known.cross_entropies(batch.column(4).to_pylist(), labels)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(4)] + [pa.array(found, pa.list_(pa.float64()))],
                ["doc_id", "lang", "fold", "letters", "entropies"],
            )

    measured = checkpointed(
        texts.mapInArrow(measure, f"doc_id {kind}, lang string, fold long, letters boolean, entropies array<double>")
    )
    best = F.array_min("entropies")
    at = F.array_position("entropies", best).cast("int")
    names = F.array(*[F.lit(x) for x in labels])

    def confidence(steepness: float):
        parts = F.transform("entropies", lambda x: F.exp((best - x) * steepness))
        return F.lit(1.0) / F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)

    tuning = measured.where((F.col("fold") == 1) & labelled).withColumn("right", F.element_at(names, at) == F.col("lang"))
    losses = tuning.agg(
        *[
            F.avg(-F.log(F.greatest(F.when(F.col("right"), confidence(s)).otherwise(1 - confidence(s)), F.lit(1e-12))))
            for s in STEEPNESS
        ]
    ).first()
    steepness = min(zip(losses, STEEPNESS))[1] if losses[0] is not None else STEEPNESS[len(STEEPNESS) // 2]
    limits = {
        r["lang"]: r["limit"]
        for r in tuning.where("right").groupBy("lang").agg(F.percentile_approx(best, ACCEPTED_SHARE, 10000).alias("limit")).collect()
    }
    limit = F.element_at(F.array(*[F.lit(float(limits.get(x, np.log(256)))) for x in labels]), at)
    readable = F.coalesce(F.col("letters"), F.lit(False))
    return measured.select(
        "doc_id",
        F.coalesce(F.col("fold") == 0, F.lit(False)).alias("held_out"),
        F.when(readable, F.element_at(names, at)).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(readable, confidence(steepness)).otherwise(0.0).alias("score"),
        (readable & (best <= limit)).alias("accepted"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, root, "documents"))
