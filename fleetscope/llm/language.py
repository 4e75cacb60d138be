"""Language identification with a string kernel.

Two texts are as similar as they share distinct n-grams of 1 to 3 characters
(a blended-spectrum presence kernel, scaled so that a text has similarity 1 to
itself). Landmark texts approximate the kernel (Nystrom), and one ridge
regression per language, that language against the rest, is fitted on their
similarities. Texts are scored in batches by matrix products.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fleetscope.session import ship_package

#: Labelled texts that a model learns from, per language, and those of them that serve as landmarks.
SAMPLE_PER_LANGUAGE, LANDMARKS_PER_LANGUAGE = 300, 50
#: The same over all languages; with many languages, each gets fewer.
SAMPLE, LANDMARKS = 30_000, 5_000
UNDETERMINED = "und"
#: Least share of known 3-grams. Of random letters some 0.1 to 0.3 are known, of texts in a learnt language 0.45 and more.
LEAST_FAMILIAR = 0.4

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_BATCH = 64


def grams(text: str) -> np.ndarray:
    """The distinct 1-, 2- and 3-grams of a text's letters, words parted by one space."""
    points = np.frombuffer(f" {_NOT_LETTERS.sub(' ', text.lower())} ".encode("utf-32-le", "replace"), "<u4")
    one = points.astype(np.int64)
    two = one[:-1] << 21 | one[1:]
    three = two[:-1] << 21 | one[2:]
    return np.concatenate([np.unique(one), np.unique(two), np.unique(three)])


@dataclass
class LanguageModel:
    languages: list[str]
    vocabulary: np.ndarray  # sorted grams of the landmarks
    landmarks: np.ndarray  # landmarks x vocabulary, scaled presence
    weights: np.ndarray  # landmarks x languages
    known: np.ndarray  # languages x vocabulary, whether a landmark of the language has it

    def similarities(self, found: list[np.ndarray]) -> np.ndarray:
        """Kernel values between texts, given by their grams, and the landmarks."""
        present = np.zeros((len(found), len(self.vocabulary)), np.float32)
        for row, own in zip(present, found):
            at = np.searchsorted(self.vocabulary, own)
            at[at == len(self.vocabulary)] = 0
            row[at[self.vocabulary[at] == own]] = 1 / np.sqrt(len(own))
        return present @ self.landmarks.T

    def familiar(self, own: np.ndarray, language: int) -> float:
        """Share of a text's 3-grams, given with its other grams, that landmarks of a language have.

        Two known ones are added, as a text of a few letters says little.
        """
        own = own[own >> 42 > 0]
        at = np.searchsorted(self.vocabulary, own)
        at[at == len(self.vocabulary)] = 0
        return float((np.count_nonzero((self.vocabulary[at] == own) & self.known[language, at]) + 2) / (len(own) + 2))

    def scores(self, found: list[np.ndarray]) -> np.ndarray:
        """One row per text, given by its grams, one value from 0 to 1 per language."""
        return np.clip((self.similarities(found) @ self.weights + 1) / 2, 0, 1)


def fit(texts: list[str], labels: list[str], landmarks_per_language: int = LANDMARKS_PER_LANGUAGE,
        ridge: float = 1e-2) -> LanguageModel:
    """Fit the landmarks' weights; the first texts of each language are its landmarks."""
    languages = sorted(set(labels))
    found, y = [grams(t) for t in texts], np.array([languages.index(x) for x in labels])
    chosen = np.concatenate([np.flatnonzero(y == k)[:landmarks_per_language] for k in range(len(languages))])
    vocabulary = np.unique(np.concatenate([found[i] for i in chosen]))
    presence = np.zeros((len(chosen), len(vocabulary)), np.float32)
    for row, i in zip(presence, chosen):
        row[np.searchsorted(vocabulary, found[i])] = 1 / np.sqrt(len(found[i]))
    known = np.array([(presence[y[chosen] == k] > 0).any(axis=0) for k in range(len(languages))])
    model = LanguageModel(languages, vocabulary, presence, np.empty(0), known)
    near = np.concatenate([model.similarities(found[i:i + _BATCH]) for i in range(0, len(found), _BATCH)])
    values, vectors = np.linalg.eigh(near[chosen].astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = near @ root
    targets = np.where(y[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Each language weighs the same, however many texts it has.
    share = (1 / np.bincount(y))[y][:, None]
    inner = features.T @ (features * share) + ridge * np.eye(features.shape[1])
    model.weights = (root @ np.linalg.solve(inner, features.T @ (targets * share))).astype(np.float32)
    return model


def learn(documents: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model on a bounded sample of the labelled documents for which ``usable`` holds.

    The sample is, for each language, the documents first in the order of a hash
    of their ids, so it is the same in each run. Every language is learnt; with more
    than 100, each gets an equal part of ``SAMPLE``, one text at least. None without
    labelled texts.
    """
    labelled = documents.where(usable & F.col(lang_col).isNotNull() & F.col(id_col).isNotNull()
                               & F.col(text_col).rlike(r"\p{L}"))
    languages = labelled.select(lang_col).distinct().count()
    if not languages:
        return None
    per_language = max(1, min(sample_per_language, SAMPLE // languages))
    order = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col)
    chosen = labelled.select(id_col, lang_col).withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_language)
    ids = [r[0] for r in chosen.select(id_col).collect()]  # at most SAMPLE, or one for each language
    sample = labelled.where(F.col(id_col).isin(ids)).select(lang_col, text_col).orderBy(
        F.xxhash64(id_col), id_col, text_col).limit(len(ids)).collect()
    return fit([r[1] for r in sample], [r[0] for r in sample], max(1, min(LANDMARKS_PER_LANGUAGE, LANDMARKS // languages)))


def identify(documents: DataFrame, model: LanguageModel | None, text_col: str = "text",
             columns: list[str] | None = None, least_familiar: float = 0.0) -> DataFrame:
    """Each document's ``columns`` (all by default) with ``lang_pred`` and its ``score`` from 0 to 1.

    Input columns of these two names are replaced. A text that is null or has no
    letter gets ``und`` with score 0, as does any text if there is no model. Of
    equal scores the first language by name wins. Scores only compare the learnt
    languages; a text in none of them has few letter sequences that its best one
    knows, and gets ``und`` too if their share is under ``least_familiar``.
    """
    columns = [c for c in columns or documents.columns if c not in ("lang_pred", "score")]
    if model is None:
        return documents.select(*columns, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column(0)
            best, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            lettered = [i for i, t in enumerate(texts) if t.is_valid and any(map(str.isalpha, t.as_py()))]
            for at in range(0, len(lettered), _BATCH):
                rows = lettered[at:at + _BATCH]
                found = [grams(texts[i].as_py()) for i in rows]
                for i, own, values in zip(rows, found, model.scores(found)):
                    language = int(values.argmax())
                    if not least_familiar or model.familiar(own, language) >= least_familiar:
                        best[i], score[i] = model.languages[language], values[language]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(best, pa.string()), pa.array(score)],
                                             [*columns, "lang_pred", "score"])

    rows = documents.select(F.col(text_col).alias("_text"), *columns)
    schema = T.StructType([*rows.schema.fields[1:], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(predict, schema)


def in_some_language(documents: DataFrame, model: LanguageModel | None, least_familiar: float = LEAST_FAMILIAR,
                     text_col: str = "text") -> DataFrame:
    """``documents`` whose text is in a learnt language, as told by its letter sequences; all columns as they were."""
    rows = documents.select(F.struct("*").alias("_document"), F.col(text_col).alias("_own_text"))
    return identify(rows, model, "_own_text", ["_document"], least_familiar).where(
        F.col("lang_pred") != UNDETERMINED).select("_document.*")
