"""Telling the language of texts with string kernels."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.sources.tables import read_table

UNKNOWN = "und"
#: Labelled texts the classifier learns from, per language, and landmarks among all of them, at most.
TRAINING_TEXTS, LANDMARKS = 300, 256
RIDGE = 1e-2
#: Below this score a text is taken to be in no language the classifier knows.
LEAST_SCORE = 0.25
#: A run belongs to a language if more than this share of its training texts have it. A text of which a smaller share of runs than
#: LEAST_KNOWN belongs to any one language is in none of them: held-out texts have 79% at least, and 95% of the texts in
#: a language left out of training have less than 73%.
COMMON, LEAST_KNOWN = 0.01, 0.75
#: Runs of one to three characters are hashed to so many places.
PLACES = 1 << 14
_FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


class Classifier(NamedTuple):
    """Languages, and for each place its weight for each of them and whether it belongs to them."""

    languages: list[str]
    weights: np.ndarray
    runs: np.ndarray


def spectrum(text: str | None) -> np.ndarray:
    """Which runs of one to three characters a text has, as 0 and 1 by hashed place. Case doesn't matter."""
    present = np.zeros(PLACES, np.float32)
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    runs = np.zeros(len(chars), np.uint32)
    for n, factor in enumerate(_FACTORS):
        runs = (runs[: len(chars) - n] + chars[n:]) * factor
        runs ^= runs >> np.uint32(15)
        present[runs & np.uint32(PLACES - 1)] = 1
        runs = runs[:-1]
    return present


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [i for i, text in enumerate(batch.column(1)) if has_letter(text.as_py())]
        bits = [np.packbits(spectrum(batch.column(1)[i].as_py()) > 0).tobytes() for i in kept]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(kept, pa.int32())), pa.array(bits, pa.binary())], ["lang", "bits"])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def train(labelled: DataFrame) -> Classifier:
    """Learn from ``labelled`` (doc_id, text, lang), of which up to TRAINING_TEXTS a language are used.

    The kernel of two texts is the share of runs that they have in common. Nyström features, the
    kernel with some landmark texts made orthogonal, stand in for the full kernel matrix;
    a ridge regression tells each language from the rest. As the kernel is an inner product, landmarks
    and regression fold into one weight per run and language. Rows without
    lang, or whose text has no letter, aren't used; without any, no language is known.
    """
    chosen = labelled.where("lang is not null and text is not null").select("lang", "doc_id")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = chosen.withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= TRAINING_TEXTS)
    # At most TRAINING_TEXTS ids a language: sent to all tasks, so that the texts needn't be shuffled to choose a few.
    texts = labelled.where("lang is not null").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = sorted(map(tuple, texts.select("lang", "text").mapInArrow(_spectra, "lang string, bits binary").collect()))
    languages = sorted({lang for lang, _ in rows})
    if not rows:
        return Classifier([], *np.zeros((2, PLACES, 0), np.float32))
    packed = np.array([np.frombuffer(bits, np.uint8) for _, bits in rows])
    own = np.searchsorted(languages, [lang for lang, _ in rows])

    def texts_at(places: np.ndarray) -> np.ndarray:
        return _unit(np.unpackbits(packed[places], axis=1).astype(np.float64))

    marks = texts_at(np.random.default_rng(0).permutation(len(rows))[:LANDMARKS])
    values, vectors = np.linalg.eigh(marks @ marks.T)
    good = values > 1e-8 * values[-1]
    basis = marks.T @ (vectors[:, good] / np.sqrt(values[good]))
    # Texts are unpacked a few at a time: memory grows with a few hundred numbers a text, not with PLACES.
    features = np.concatenate([texts_at(np.arange(i, min(i + 128, len(rows)))) @ basis for i in range(0, len(rows), 128)])
    target = np.where(own[:, None] == np.arange(len(languages)), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]), features.T @ target)
    runs = np.stack([np.unpackbits(packed[own == i], axis=1).mean(axis=0) > COMMON for i in range(len(languages))], axis=1)
    return Classifier(languages, (basis @ solved).astype(np.float32), runs.astype(np.float32))


def classify(texts: list[str | None], classifier: Classifier) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The languages of a batch of texts, their scores, and the greatest share of their runs that belongs to one language."""
    known = np.array([bool(classifier.languages) and has_letter(text) for text in texts], bool)
    languages, scores, shares = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts))
    if known.any():
        x = _unit(np.stack([spectrum(text) for text, k in zip(texts, known, strict=True) if k]))
        found = x @ classifier.weights
        languages[known] = np.array(classifier.languages, object)[found.argmax(axis=1)]
        scores[known] = np.clip((found.max(axis=1) + 1) / 2, 0, 1)
        shares[known] = (x @ classifier.runs).max(axis=1) / x.sum(axis=1)
    return languages, scores, shares


def _scored(docs: DataFrame, classifier: Classifier, result: Callable, schema: object) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                yield result(batch, *classify([text.as_py() for text in batch.column("text")], classifier))

    return docs.mapInArrow(score, schema)


def identify(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """The language of every text of ``docs`` (doc_id, text).

    Returns doc_id, lang_pred and score (0 to 1; from 0.5 on, the language's regression claims the text). Texts that are
    NULL or have no letter are ``und`` with score 0. One row per row; other columns are ignored.
    """
    def columns(batch: pa.RecordBatch, languages: np.ndarray, scores: np.ndarray, _: np.ndarray) -> pa.RecordBatch:
        arrays = [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
        return pa.RecordBatch.from_arrays(arrays, ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang_pred string, score double"
    return _scored(docs.select("doc_id", "text"), classifier, columns, schema)


def drop_unknown(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs``, with all its columns, without the texts that are in no language the classifier knows.

    These are ``und``, scored below LEAST_SCORE, or made of runs of which less than LEAST_KNOWN belongs to any one language.
    """
    def known(batch: pa.RecordBatch, languages: np.ndarray, scores: np.ndarray, shares: np.ndarray) -> pa.RecordBatch:
        kept = (languages != UNKNOWN) & (scores >= LEAST_SCORE) & (shares >= LEAST_KNOWN)
        return batch.filter(pa.array(kept, pa.bool_()))

    return _scored(docs, classifier, known, docs.schema)


#: Whether a document is held out from training: one in five, by its id.
HELD_OUT = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 5 = 0, false)"


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents from those that aren't held out.

    Returns doc_id, held_out, lang_pred and score.
    """
    docs = read_table(spark, folder, "documents")
    classifier = train(docs.where(f"not {HELD_OUT}"))
    return identify(docs, classifier).selectExpr("doc_id", f"{HELD_OUT} as held_out", "lang_pred", "score")
