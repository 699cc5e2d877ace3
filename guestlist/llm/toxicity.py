"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first normalized by `guestlist.llm.deobfuscation`, then scored by a logistic regression on *cues*: words and
word prefixes that are far more frequent in toxic examples than in clean ones. Cues are learned from the data with
Spark; there is no built-in word list.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize
from guestlist.llm.arrays import NOT_ALPHANUMERIC, RaggedArray, translate_bytes
from guestlist.llm.deobfuscation import Deobfuscator, fit_deobfuscator
from guestlist.llm.frames import column, hash_sample, map_texts

TOXICITY_THRESHOLD = 0.3

_SHORTEST_CUE, _LONGEST_CUE = 3, 12
# A cue's minimum toxic-to-clean frequency ratio and minimum G statistic (p < 0.001).
_MIN_LIFT, _MIN_SIGNIFICANCE = 4, 10.83
_DENSITY_CHARS = 2000
_L2_PENALTY = 0.05
_SEPARATORS_TO_SPACES = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``weights`` holds the bias, followed by a count weight and a density weight per cue."""

    deobfuscator: Deobfuscator
    cues: ahocorasick.Automaton
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features, values = _extract_features(
            self.cues, _normalize_texts(self.deobfuscator, texts)
        )
        return _sigmoid(
            RaggedArray(
                self.weights[features.values] * values, features.offsets
            ).reduce()
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 5_000,
    max_cues: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the deobfuscator on all ``docs`` and the classifier on at most ``examples_per_class`` documents per class.

    ``labels`` contains the ID column and ``toxic``. Labels that are not 0 or 1, or that match no document, are ignored.
    Duplicate labels resolve to the maximum. Near-duplicate texts count as one example so that their unrelated words
    do not become cues. If either class is empty or no cue separates the classes, every text scores close to 0.
    """
    deobfuscator = fit_deobfuscator(docs, text_col)
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    labeled = labels.select(
        column(id_col).alias("id"), F.col("toxic").cast("int")
    ).where("toxic IN (0, 1)")
    labeled = labeled.groupBy("id").agg(F.max("toxic").alias("toxic"))
    labeled = materialize(labeled.join(texts.select("id").distinct(), "id"))
    class_counts = labeled.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    fallback_model = ToxicityModel(
        deobfuscator, _build_cue_matcher([]), np.array([-10.0])
    )
    if not all(class_counts):
        return fallback_model

    clean, toxic = (
        hash_sample(
            labeled.where(labeled.toxic == n), "id", examples_per_class, class_counts[n]
        )
        for n in (0, 1)
    )
    examples = materialize(
        _deduplicate_examples(
            texts.join(F.broadcast(clean.union(toxic)), "id"), deobfuscator
        )
    )
    if not (cues := _build_cue_matcher(_select_cues(examples, max_cues))):
        return fallback_model

    def featurize(normalized_texts: pa.Array) -> Iterator[pa.Array]:
        features, values = _extract_features(cues, normalized_texts)
        yield from (
            features.to_lists(),
            RaggedArray(values, features.offsets).to_lists(),
        )

    table = (
        map_texts(
            examples, "words", "features array<int>, values array<double>", featurize
        )
        .drop("words")
        .toArrow()
    )
    table = table.sort_by([("signature", "ascending"), ("toxic", "ascending")])
    targets = table["toxic"].to_numpy()
    weights = _fit_logistic(
        RaggedArray.of_lists(table["features"]),
        RaggedArray.of_lists(table["values"]).values,
        targets,
    )
    # The classes were sampled separately, so correct the bias to match the true class priors.
    weights[0] += math.log(class_counts[1] / class_counts[0]) - math.log(
        targets.sum() / (1 - targets).sum()
    )
    return ToxicityModel(deobfuscator, cues, weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 that depends only on each document's full text.

    Documents scoring `TOXICITY_THRESHOLD` or higher should be rejected. Returns one row per input row, without a
    shuffle. Null and empty texts score the same as any text without cues. An existing ``score`` column is replaced.
    """
    return map_texts(docs, text_col, "score double", lambda texts: [model.score(texts)])


def _normalize_texts(deobfuscator: Deobfuscator, texts: pa.Array) -> pa.Array:
    """Deobfuscate texts and replace non-alphanumeric ASCII characters with spaces."""
    restored = RaggedArray.of_texts(deobfuscator.restore(texts))
    return (
        RaggedArray(
            translate_bytes(restored.values, _SEPARATORS_TO_SPACES), restored.offsets
        )
        .to_binary()
        .cast(pa.string())
    )


def _deduplicate_examples(sample: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Keep one example per label and MinHash ``signature``, with its normalized text in ``words``."""
    sample = sample.groupBy("id", "toxic").agg(F.max("text").alias("text"))
    sample = sample.repartition(sample.sparkSession.sparkContext.defaultParallelism)
    normalized = map_texts(
        sample,
        "text",
        "words string",
        lambda texts: [_normalize_texts(deobfuscator, texts)],
    )
    shingles = F.transform(
        "tokens", lambda _, start: F.xxhash64(F.slice("tokens", start + 1, 5))
    )
    hashed = normalized.withColumn("tokens", F.split("words", " ")).withColumn(
        "signature", F.array_min(shingles)
    )
    return hashed.groupBy("toxic", "signature").agg(F.max("words").alias("words"))


def _select_cues(examples: DataFrame, max_cues: int) -> list[str]:
    """Select the most significant cues by G-test. A cue with a trailing space matches a whole word."""
    n_clean, n_toxic = examples.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    words = F.array_distinct(
        F.transform(F.split("words", " "), lambda word: F.concat(word, F.lit(" ")))
    )

    def get_prefixes(word):
        lengths = F.sequence(
            F.lit(_SHORTEST_CUE), F.least(F.length(word), F.lit(_LONGEST_CUE))
        )
        return F.transform(lengths, lambda length: F.left(word, length))

    candidates = F.flatten(
        F.transform(
            F.filter(words, lambda word: F.length(word) >= _SHORTEST_CUE), get_prefixes
        )
    )
    counts = (
        examples.select(
            "toxic", F.explode_outer(F.array_distinct(candidates)).alias("cue")
        )
        .groupBy("cue")
        .agg(
            F.sum("toxic").alias("in_toxic"),
            F.sum(1 - F.col("toxic")).alias("in_clean"),
        )
    )
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")
    pooled_rate = (in_toxic + in_clean) / (n_toxic + n_clean)
    cells = [(in_toxic, n_toxic * pooled_rate), (in_clean, n_clean * pooled_rate)]
    cells += [
        (n_toxic - in_toxic, n_toxic * (1 - pooled_rate)),
        (n_clean - in_clean, n_clean * (1 - pooled_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(obs > 0, obs * F.log(F.try_divide(obs, exp))).otherwise(0)
        for obs, exp in cells
    )
    is_cue = (in_toxic * n_clean >= _MIN_LIFT * in_clean * n_toxic) & (
        g_statistic >= _MIN_SIGNIFICANCE
    )
    top_cues = (
        counts.where(F.col("cue").isNotNull() & is_cue)
        .orderBy(g_statistic.desc(), "cue")
        .limit(max_cues)
    )
    return [row.cue for row in top_cues.collect()]


def _build_cue_matcher(cues: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for cue_id, cue in enumerate(cues):
        automaton.add_word(" " + cue, cue_id)
    automaton.make_automaton()
    return automaton


def _extract_features(
    cues: ahocorasick.Automaton, texts: pa.Array
) -> tuple[RaggedArray, np.ndarray]:
    """Return the feature indices and values of a sparse matrix with one row per text."""
    features, values, lengths = [], [], []
    for text in texts.to_pylist():
        counts = (
            Counter(cue_id for _, cue_id in cues.iter(f" {text} ")) if len(cues) else {}
        )
        features.append(0)
        values.append(1.0)
        for cue_id, count in counts.items():
            features += 1 + 2 * cue_id, 2 + 2 * cue_id
            values += math.log1p(count), math.log1p(
                count * _DENSITY_CHARS / max(len(text), _DENSITY_CHARS)
            )
        lengths.append(1 + 2 * len(counts))
    return RaggedArray.of_lengths(
        np.array(features, np.int32), np.array(lengths)
    ), np.array(values)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _fit_logistic(
    features: RaggedArray, values: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression by Newton's method, solving each step with conjugate gradients."""
    rows = features.owners
    weights = np.zeros(features.values.max() + 1)

    def matvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(rows, vector[features.values] * values)

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(features.values, vector[rows] * values)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * targets) * matvec(candidate)).sum()
            + _L2_PENALTY / 2 * candidate @ candidate
        )

    for _ in range(20):
        predicted = _sigmoid(matvec(weights))
        direction = residual = rmatvec(targets - predicted) - _L2_PENALTY * weights
        step = np.zeros_like(weights)
        tolerance = max(1e-3 * residual @ residual, 1e-8)
        while (squared_norm := residual @ residual) > tolerance:
            hessian_product = (
                rmatvec(predicted * (1 - predicted) * matvec(direction))
                + _L2_PENALTY * direction
            )
            step_size = squared_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / squared_norm * direction
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return weights
