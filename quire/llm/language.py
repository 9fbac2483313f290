"""Language identification in two steps: the family first, then the language within it.

Texts are described by how often each hashed letter trigram occurs.  Linear
support vector machines, one for every pair, choose first between language
families and then between the languages of the chosen family, so the second
step looks only at what tells close relatives apart.

The machines are trained where the job is started, on a bounded sample of
labelled documents per language (``per_language``, chosen by a hash of the
document id), for the languages with most documents (``max_languages``).
Prediction reads the whole text and nothing else.

Edge cases: a text that is null or has no letter is ``und`` with score 0, as is
every text if nothing is labelled; with one known language it is always chosen;
repeated rows and null ids are predicted like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.sources.catalog import table

BUCKET_BITS = 12
TEXTS_AT_ONCE = 200

# Families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu se",
    "turkic": "az kk ky tk tr tt ug uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Bytes as they count in a trigram: letters lower-cased, everything else in ASCII a gap.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()], np.uint32)


def _buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram buckets of all texts in a row, and where each text begins."""
    raw = [b"  " + (text or "").encode() + b" " for text in texts]
    codes = _LETTERS[np.frombuffer(b"".join(raw) + b"  ", np.uint8)]
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    return mixed >> np.uint32(32 - BUCKET_BITS), np.cumsum([0, *map(len, raw[:-1])])


def _profile(text: str) -> np.ndarray:
    buckets, _ = _buckets([text])
    return np.bincount(buckets, minlength=1 << BUCKET_BITS) * (30.0 / len(buckets))


def _train_pair(x: np.ndarray, y: np.ndarray, rounds: int = 300, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge loss) by accelerated gradient descent."""
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    x = np.hstack([x, np.ones((len(x), 1))])
    w = ahead = np.zeros(x.shape[1])
    rate = 1 / (2 * (weight[:, None] * x * x).sum() + ridge)
    for i in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        step = ahead + rate * (2 * x.T @ (weight * slack * y) - ridge * ahead)
        ahead, w = step + i / (i + 3) * (step - w), step
    return w[:-1], float(w[-1])


class LanguageModel:
    """Pairwise machines between families and between the languages of each family."""

    def __init__(self, profiles: np.ndarray, languages: list[str]):
        names = np.array(languages)
        families = np.array([_FAMILY_OF.get(x, x) for x in languages])
        self.families = sorted(set(families))
        self.members = {f: sorted(set(names[families == f])) for f in self.families}
        self._pairs: dict[tuple[str, str, bool], int] = {}
        machines = []
        for labels, classes, is_family in [(families, self.families, True)] + [
            (names, members, False) for members in self.members.values()
        ]:
            for a, b in combinations(classes, 2):
                chosen = (labels == a) | (labels == b)
                self._pairs[a, b, is_family] = len(machines)
                machines.append(_train_pair(profiles[chosen], np.where(labels[chosen] == a, 1.0, -1.0)))
        self._weights = np.array([30 * w for w, _ in machines], np.float32).reshape(-1, 1 << BUCKET_BITS)
        self._biases = np.array([b for _, b in machines])

    def _vote(self, classes: list[str], margins: np.ndarray, is_family: bool) -> tuple[np.ndarray, np.ndarray]:
        """For each text the class that wins its pairs most clearly, and its mean vote (0 to 1)."""
        votes = np.zeros((len(margins), len(classes)))
        for i, j in combinations(range(len(classes)), 2):
            margin = margins[:, self._pairs[classes[i], classes[j], is_family]]
            share = 1 / (1 + np.exp(-np.clip(3 * margin, -30, 30)))
            votes[:, i] += share
            votes[:, j] += 1 - share
        best = votes.argmax(1)
        score = votes[np.arange(len(votes)), best] / max(len(classes) - 1, 1)
        return best, score if len(classes) > 1 else np.ones(len(votes))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        buckets, begins = _buckets(texts)
        sizes = np.diff([*begins, len(buckets)])
        sums = [np.add.reduceat(w[buckets], begins, dtype=np.float64) / sizes for w in self._weights]
        margins = np.array(sums).reshape(-1, len(texts)).T + self._biases
        family, scores = self._vote(self.families, margins, True)
        names = np.empty(len(texts), object)
        for i, members in enumerate(self.members[f] for f in self.families):
            rows = np.flatnonzero(family == i)
            best, share = self._vote(members, margins[rows], False)
            names[rows] = np.array(members, object)[best]
            scores[rows] *= share
        return names.tolist(), scores


def train(labelled: DataFrame, per_language: int = 400, max_languages: int = 100) -> LanguageModel | None:
    """A model from (doc_id, text, lang); None without labels.

    About ``per_language`` documents of each language are read (more only where ids repeat).  Only the
    ``max_languages`` languages with most documents are learned, as every pair needs its own machine.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).withColumn(
        "draw", F.xxhash64("doc_id")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = rows.select("lang", "draw").withColumn("rank", rank).where(F.col("rank") <= per_language)
    # The more documents a language has, the smaller are the hashes that come first.
    last = drawn.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.max("draw").alias("last"))
    limits = last.orderBy(F.desc("n"), "last", "lang").limit(max_languages).collect()
    if not limits:
        return None
    within = F.lit(False)
    for limit in limits:
        within = within | ((F.col("lang") == limit.lang) & (F.col("draw") <= limit.last))

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [_profile(t).astype(np.float32).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["lang", "profile"])

    sample = rows.where(within).select("lang", "text").mapInArrow(profiles, "lang string, profile binary").collect()
    sample.sort(key=lambda r: (r.lang, bytes(r.profile)))
    return LanguageModel(np.array([np.frombuffer(r.profile, np.float32) for r in sample]), [r.lang for r in sample])


def identify(docs: DataFrame, model: LanguageModel | None, *keep: Column) -> DataFrame:
    """The columns ``keep`` of every document with ``lang_pred`` and ``score``, from its text alone."""
    chosen = docs.select(F.struct(*keep).alias("kept"), docs["text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                texts = part.column(1).to_pylist()
                names, scores = model.predict(texts) if model else (["und"] * len(texts), np.zeros(len(texts)))
                for j, text in enumerate(texts):
                    if not any(map(str.isalpha, text or "")):
                        names[j], scores[j] = "und", 0.0
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=["kept", "lang_pred", "score"],
                )

    kind = chosen.schema["kept"].dataType.simpleString()
    return chosen.mapInArrow(run, f"kept {kind}, lang_pred string, score double").select("kept.*", "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document: doc_id, held_out, lang_pred, score.

    Documents whose id hashes to remainder 2 of 4 are held out: the model never sees them.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify(docs, model, docs["doc_id"], held_out.alias("held_out"))
