"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Every 64-byte window of a document's running
text is compressed with both, and is flagged if the toxic dictionary saves enough bytes. A document's score depends on
how far the savings in flagged windows exceed the non-toxic baseline, either over the whole text or in its most toxic
passage, so that a long text cannot dilute a short attack. Matches need no word boundaries, so this also detects
inflected and concatenated insults, and phrases in scripts without spaces.

Zstandard's own trainer selects frequent substrings, which are the same harmless words in both classes. Here the toxic
dictionary holds the shingles that are far more common in toxic documents, and the non-toxic (``ordinary``) one holds
hard negatives: non-toxic text that would be mistaken for those shingles. The threshold and the score's scale are
calibrated by cross-validation, on documents held out from dictionary training.
"""

import base64
import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import accumulate, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    get,
    lit,
    log,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from modelyard.functions.arrays import pushdown_barrier
from modelyard.functions.matrices import to_matrix, to_vectors
from modelyard.functions.randomness import random_bits
from modelyard.llm.compression import (
    MIN_MATCH_LENGTH,
    Dictionaries,
    find_dictionary_matches,
    extract_shingles,
)
from modelyard.llm.frames import map_texts, null_to_empty
from modelyard.runtime import materialize, materialize_columns

LABELS_PER_CLASS = 10_000
DICTIONARY_BYTES = 32 << 10
SHINGLE_BYTES = 6
WINDOWS_PER_PASSAGE = 32
TOXICITY_THRESHOLD = 0.7
NUM_FOLDS = 4

# Minimum toxic to non-toxic rate ratio, and minimum log-likelihood ratio against chance, for a shingle to qualify
# for the toxic dictionary.
MIN_RATE_RATIO = 8
MIN_EVIDENCE = 6
# Offsets of the neighboring shingles that define a context. The outer ones fall outside a phrase of several characters.
CONTEXT_OFFSETS = (-6, -1, 1, 6)

# The cap on bytes saved per window, and the number of saved bytes that count as one match.
MAX_SAVING, BYTES_PER_FIND = 15, 4


class MeasuredWindows(NamedTuple):
    """Each window's text index (``owners``) and bytes saved (``savings``), in order, for a batch of size ``texts``."""

    texts: int
    owners: np.ndarray
    savings: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.LargeStringArray, dictionaries: Dictionaries
    ) -> "MeasuredWindows":
        """Compress every window of the texts with both dictionaries."""
        text_indices, savings = dictionaries.savings(texts)
        return cls(len(texts), text_indices, savings.clip(0, MAX_SAVING))

    def histograms(self) -> np.ndarray:
        """Return a histogram of bytes saved per window for each text."""
        num_bins = MAX_SAVING + 1
        return np.bincount(
            self.owners * num_bins + self.savings, minlength=self.texts * num_bins
        ).reshape(-1, num_bins)

    def worst_passages(self, min_saving: int) -> np.ndarray:
        """Return the highest match count in any passage of each text."""
        flagged = np.flatnonzero(self.savings >= min_saving)
        text_indices = self.owners[flagged]
        cumulative = np.append(0, self.savings[flagged].cumsum())
        maxima = np.zeros(self.texts)
        # Leave a gap after each text so that no passage spans two texts.
        positions = flagged + text_indices * WINDOWS_PER_PASSAGE
        np.maximum.at(
            maxima,
            text_indices,
            cumulative[positions.searchsorted(positions + WINDOWS_PER_PASSAGE)]
            - cumulative[:-1],
        )
        return maxima / BYTES_PER_FIND


def _estimate_match_counts(histograms: np.ndarray, min_saving: int) -> np.ndarray:
    return (
        histograms[:, min_saving:]
        @ np.arange(min_saving, MAX_SAVING + 1)
        / BYTES_PER_FIND
    )


def _log_poisson_deviance(
    observed: np.ndarray, expected: np.ndarray, num_trials: np.ndarray | int = 1
) -> np.ndarray:
    """Return the one-sided Poisson deviance of observed over expected match counts, on a log scale.

    The maximum of ``num_trials`` is penalized for multiple comparisons, enough that two nearby matches score no higher
    than two distant ones.
    """
    exceeds_expected = observed > expected
    ratio = np.divide(
        observed, expected, out=np.ones(len(observed)), where=exceeds_expected
    )
    deviance = np.where(
        exceeds_expected, observed * np.log(ratio) - observed + expected, 0
    )
    return np.log1p(np.maximum(0, deviance - 2 * np.log(num_trials)))


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def _fit_logistic(
    values: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression and return its loss, intercept and slope. A small ridge keeps them finite for any labels."""
    design = np.column_stack([np.ones(len(values)), values])
    ridge = 0.05
    coefficients = np.zeros(2)
    for _ in range(40):
        predicted = _sigmoid(design @ coefficients)
        hessian = (
            design.T * (weights * predicted * (1 - predicted))
        ) @ design + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (weights * (toxic - predicted)) - ridge * coefficients
        )
        coefficients += step / max(1, np.abs(step).max() / 2)
    loss = weights @ np.logaddexp(0, (1 - 2 * toxic) * (design @ coefficients))
    return float(loss), *coefficients.tolist()


@dataclass(frozen=True)
class Calibration:
    """The threshold for flagging a window, the baseline match rate (``chance``), and the deviance-to-score logistic curve."""

    min_saving: int
    chance: float
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls, histograms: np.ndarray, toxic: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Select the ``min_saving`` threshold that minimizes the weighted log loss."""
        window_counts = histograms.sum(axis=1)
        candidates = []
        for min_saving in range(1, MAX_SAVING + 1):
            match_counts = _estimate_match_counts(histograms, min_saving)
            baseline_rate = float(
                (match_counts[toxic == 0].sum() + 1)
                / (window_counts[toxic == 0].sum() + 2)
            )
            loss, intercept, slope = _fit_logistic(
                _log_poisson_deviance(match_counts, window_counts * baseline_rate),
                toxic,
                weights,
            )
            candidates.append(
                (loss, min_saving, baseline_rate, min(intercept, 0.0), slope)
            )
        return cls(*min(candidates)[1:])

    def allowing_for(self, non_toxic_histograms: np.ndarray) -> "Calibration":
        """Return a copy whose baseline match rate is at least the rate observed in the given non-toxic texts."""
        observed_rate = _estimate_match_counts(
            non_toxic_histograms, self.min_saving
        ).sum() / max(non_toxic_histograms.sum(), 1)
        return replace(self, chance=max(self.chance, float(observed_rate)))

    def scores(self, windows: MeasuredWindows) -> np.ndarray:
        """Return the probability that each text is toxic, as a whole or in any one passage."""
        histograms = windows.histograms()
        lengths = histograms.sum(axis=1)
        num_passages = np.maximum(1, lengths / WINDOWS_PER_PASSAGE)
        text_deviance = _log_poisson_deviance(
            _estimate_match_counts(histograms, self.min_saving), lengths * self.chance
        )
        passage_deviance = _log_poisson_deviance(
            windows.worst_passages(self.min_saving),
            lengths * self.chance / num_passages,
            num_passages,
        )
        return _sigmoid(
            self.intercept + self.slope * np.maximum(text_deviance, passage_deviance)
        )


def _stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    max_per_class: int,
) -> tuple[DataFrame, np.ndarray]:
    """Sample up to ``max_per_class`` documents per class, and return them with each class's inverse sampling rate."""
    valid_labels = labels.select(
        col(key).alias("id"), (col(label).cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    unique_labels = materialize(
        valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(unique_labels.groupBy("toxic").count().collect())
    class_samples = [
        unique_labels.filter(col("toxic") == toxic)
        .orderBy(random_bits("id"), "id")
        .limit(max_per_class)
        for toxic in (0, 1)
    ]
    texts = docs.select(col(key).alias("id"), null_to_empty(text).alias("text"))
    labelled = texts.join(broadcast(DataFrame.union(*class_samples)), "id")
    sample = labelled.groupBy("id", "toxic").agg(F.max("text").alias("text"))
    # Assign folds by text hash so that duplicates cannot leak between training and held-out folds.
    with_folds = sample.select(
        "toxic", "text", pmod(xxhash64("text"), NUM_FOLDS).alias("fold")
    )
    return materialize_columns(with_folds), np.array(
        [max(1, class_counts.get(toxic, 0) / max_per_class) for toxic in (0, 1)]
    )


def _count_shingles(sample: DataFrame, min_bytes: int) -> DataFrame:
    """Count ``ordinary`` occurrences and distinct ``toxic`` contexts per shingle (``stretch``) and ``fold``.

    Counting distinct contexts keeps near-duplicates of one toxic document from making all its text look toxic.
    """
    shingles = map_texts(
        lambda texts: extract_shingles(texts, min_bytes), "text", "array<binary>"
    )
    exploded = sample.select("toxic", "fold", pushdown_barrier(cut=shingles)).select(
        "*", posexplode("cut")
    )
    context_hash = xxhash64(
        *[get("cut", col("pos") + offset) for offset in CONTEXT_OFFSETS]
    )
    toxic_contexts = (
        exploded.filter("toxic = 1")
        .groupBy("col", context_hash)
        .agg(F.min("fold").alias("fold"), lit(1).alias("toxic"))
    )
    occurrences = toxic_contexts.select("col", "fold", "toxic").union(
        exploded.filter("toxic = 0").select("col", "fold", "toxic")
    )
    counts = [F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("ordinary")]
    return occurrences.groupBy(col("col").alias("stretch"), "fold").agg(*counts)


def _aggregate_fold_counts(counts: DataFrame) -> DataFrame:
    """Return one row per shingle with arrays of counts: entry ``f`` excludes fold ``f``, and the last covers all folds."""

    def sum_excluding_each_fold(name: str) -> Column:
        sums = [
            F.sum(when(col("fold") != fold, col(name)).otherwise(0))
            for fold in range(NUM_FOLDS + 1)
        ]
        return array(*sums).alias(name)

    return counts.groupBy("stretch").agg(
        sum_excluding_each_fold("toxic"), sum_excluding_each_fold("ordinary")
    )


def _rank_shingles(candidates: DataFrame, score: Column, max_bytes: int) -> list[bytes]:
    """Return shingles by descending ``score``, limited to the most that could fit in ``max_bytes``."""
    top_shingles = candidates.orderBy(score.desc(), "stretch").limit(
        max_bytes // MIN_MATCH_LENGTH
    )
    return top_shingles.select("stretch").toArrow()["stretch"].to_pylist()


def _truncate_to_budget(excerpts: Sequence[bytes], max_bytes: int) -> list[bytes]:
    end_offsets = accumulate(len(excerpt) + 1 for excerpt in excerpts)
    return [excerpt for excerpt, end in zip(excerpts, end_offsets) if end <= max_bytes]


def _drop_contained_excerpts(excerpts: Sequence[bytes]) -> list[bytes]:
    content = b"\n".join(excerpts)
    return [excerpt for excerpt in excerpts if content.count(excerpt) == 1]


def _select_toxic_excerpts(counts: DataFrame, fold: int, max_bytes: int) -> list[bytes]:
    toxic = col("toxic")[fold]
    non_toxic = col("ordinary")[fold]
    toxic_total, non_toxic_total = (
        total or 1 for total in counts.agg(F.sum(toxic), F.sum(non_toxic)).first()
    )

    def deviance(count: Column, total: int) -> Column:
        expected = (toxic + non_toxic) * (total / (toxic_total + non_toxic_total))
        return when(count > 0, count * log(count / expected)).otherwise(0.0)

    evidence = deviance(toxic, toxic_total) + deviance(non_toxic, non_toxic_total)
    is_discriminative = (
        toxic / toxic_total >= MIN_RATE_RATIO * non_toxic / non_toxic_total
    ) & (evidence >= MIN_EVIDENCE)
    return _truncate_to_budget(
        _rank_shingles(counts.filter(is_discriminative), evidence, max_bytes), max_bytes
    )


def _find_hard_negatives(
    counts: DataFrame, toxic: Sequence[Sequence[bytes]]
) -> DataFrame:
    """Count the substrings of non-toxic text that also occur inside a toxic excerpt, per held-out ``fold``."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, (excerpts, frequencies) in enumerate(
                zip(toxic, to_matrix(batch["ordinary"], np.int64).T)
            ):
                substrings, shingle_indices = find_dictionary_matches(
                    batch["stretch"].filter(frequencies > 0), b"\n".join(excerpts)
                )
                columns = [
                    np.full(len(substrings), fold),
                    substrings,
                    frequencies[frequencies > 0][shingle_indices],
                ]
                match_batch = pa.record_batch(columns, ["fold", "stretch", "n"])
                yield match_batch.filter(
                    pc.invert(pc.is_in(substrings, pa.array(excerpts, substrings.type)))
                )

    matches = counts.filter(col("ordinary")[NUM_FOLDS] > 0).mapInArrow(
        find_matches, "fold bigint, stretch binary, n bigint"
    )
    return materialize(
        matches.groupBy("fold", "stretch").agg(F.sum("n").alias("count"))
    )


def _train_dictionaries(counts: DataFrame, max_bytes: int) -> list[Dictionaries]:
    """Return one dictionary pair per held-out fold, followed by the pair trained on the full sample."""
    toxic = [
        _select_toxic_excerpts(counts, fold, max_bytes) for fold in range(NUM_FOLDS + 1)
    ]
    hard_negatives = _find_hard_negatives(counts, toxic)
    non_toxic = [
        _rank_shingles(
            hard_negatives.filter(col("fold") == fold), col("count"), max_bytes
        )
        for fold in range(NUM_FOLDS + 1)
    ]
    return [
        Dictionaries.of(
            positives,
            _truncate_to_budget(_drop_contained_excerpts(negatives), max_bytes),
        )
        for positives, negatives in zip(toxic, non_toxic)
    ]


def _compute_histograms(
    *subsets: tuple[DataFrame, Dictionaries]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the savings histograms and labels of sample subsets, each compressed with its own dictionaries."""

    def select_histograms(docs: DataFrame, dictionaries: Dictionaries) -> DataFrame:
        def compute_batch(texts: pa.Array) -> pa.Array:
            return to_vectors(MeasuredWindows.of(texts, dictionaries).histograms())

        return docs.select(map_texts(compute_batch, "text", "array<double>"), "toxic")

    histograms, toxic = (
        reduce(DataFrame.union, starmap(select_histograms, subsets)).toArrow().columns
    )
    return (
        pc.list_flatten(histograms).to_numpy().reshape(-1, MAX_SAVING + 1),
        toxic.to_numpy(),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Its dictionaries are bounded in size, and it is serialized in the task closure."""

    dictionaries: Dictionaries
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        labels_per_class: int = LABELS_PER_CLASS,
        dictionary_bytes: int = DICTIONARY_BYTES,
        stretch_bytes: int = SHINGLE_BYTES,
    ) -> "ToxicityModel":
        """Fit on the full texts of a random sample of at most ``labels_per_class`` documents per class.

        Each class contributes up to ``dictionary_bytes`` of its most discriminative text, in shingles of at least
        ``stretch_bytes``. Longer shingles capture phrases whose individual words are harmless.

        Labels with a null key or value are ignored. Keys are deduplicated: a key is toxic if any of its labels is, and
        uses its lexicographically greatest text if it has several.
        A text with no flagged windows never scores above 0.5, even if all labels are toxic or there are none.
        """
        sample, class_weights = _stratified_sample(
            docs, labels, key, text, label, labels_per_class
        )
        counts = materialize(
            _aggregate_fold_counts(_count_shingles(sample, stretch_bytes))
        )
        *fold_dictionaries, full_dictionaries = _train_dictionaries(
            counts, dictionary_bytes
        )
        held_out = [
            (sample.filter(col("fold") == fold), dictionaries)
            for fold, dictionaries in enumerate(fold_dictionaries)
        ]
        histograms, toxic = _compute_histograms(*held_out)
        # The full dictionaries are trained on more text, so their match rate on non-toxic text may be higher too.
        non_toxic_histograms, _ = _compute_histograms(
            (sample.filter("toxic = 0 AND fold = 0"), full_dictionaries)
        )
        return cls(
            full_dictionaries,
            Calibration.fit(histograms, toxic, class_weights[toxic]).allowing_for(
                non_toxic_histograms
            ),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null and empty texts score like texts with no flagged windows."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration.scores(MeasuredWindows.of(texts, self.dictionaries))
            )

        return map_texts(score_batch, text, "double")

    def to_json(self) -> str:
        """Serialize the model to JSON for :meth:`from_json`."""
        return json.dumps(
            asdict(self), default=lambda content: base64.b64encode(content).decode()
        )

    @classmethod
    def from_json(cls, serialized: str) -> "ToxicityModel":
        """Deserialize a model written by :meth:`to_json`."""
        state = json.loads(serialized)
        contents = {
            name: base64.b64decode(state["dictionaries"][name])
            for name in ("toxic", "ordinary")
        }
        return cls(Dictionaries(**contents), Calibration(**state["calibration"]))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add each text's ``score`` and ``predicted``, which is 1 when the score is at or above ``threshold``.

    Scores depend only on the text, so duplicates score the same. No shuffle is needed; empty input gives empty output.
    """
    scored = docs.withColumn("score", model.score(text))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(model.score(text) < threshold)
