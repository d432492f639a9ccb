"""A toxicity classifier trained on confirmed toxic (positive) and unlabelled texts.

A known fraction of the unlabelled data, the class prior, is toxic. The risk on non-toxic text is
therefore the risk on all unlabelled text minus the prior times the risk on toxic text. Overfitting
drives this estimate below zero, which is impossible for the true risk, so training takes a gradient
ascent step on it whenever that happens (non-negative PU learning; Kiryo et al. 2017).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode_outer,
    expr,
    xxhash64,
)

from loanloom.llm.documents import (
    TEXT,
    TEXT_OR_EMPTY,
    sample_texts,
    repartition_small_input,
)
from loanloom.llm.tasks import add_text_analysis
from loanloom.ml.base import Stored
from loanloom.storage import materialize, scratch_space

_WORD = re.compile(r"\w+")
# Inflected forms of a word share a prefix, which is counted as a separate term.
_STEM_LENGTH = 5
# Term frequencies are per this many words. It is also added to each length to smooth short texts.
_RATE_WORDS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Up to ``sample_size`` distinct texts are used from each input. The features are up to
    ``max_terms`` terms overrepresented in toxic texts by at least ``min_evidence`` standard errors.
    """

    sample_size: int = 10_000
    max_terms: int = 2_000
    min_evidence: float = 3.0
    steps: int = 400
    learning_rate: float = 0.1
    weight_decay: float = 1e-5


@dataclass
class ToxicityModel(Stored):
    """A linear model over word and stem frequencies."""

    bias: float
    weights: dict[str, float]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` in [0, 1] for the full text, and ``predicted`` (1 if >= ``threshold``).

        Null or empty text scores the same as text with no known terms. Does not shuffle.
        """
        bias, weights = self.bias, self.weights

        def predict(text: str) -> tuple[float, int]:
            counts, tf_scale = _count_terms(text)
            known_terms = sorted(weights.keys() & counts.keys())
            score = float(
                _sigmoid(
                    bias + tf_scale * sum(weights[t] * counts[t] for t in known_terms)
                )
            )
            return score, int(score >= threshold)

        return add_text_analysis(docs, lambda: predict, "score double, predicted int")


def train_toxicity(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the ``text`` of both inputs. ``prior`` is the toxic fraction of ``unlabelled_df``.

    Null texts are treated as empty, texts are deduplicated, and row order does not matter. If
    either input is empty, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    combined_df = toxic_df.selectExpr(
        "TRUE AS toxic", f"{TEXT_OR_EMPTY} AS {TEXT}"
    ).union(unlabelled_df.selectExpr("FALSE AS toxic", f"{TEXT_OR_EMPTY} AS {TEXT}"))
    with scratch_space(toxic_df.sparkSession):
        sample_df = repartition_small_input(
            materialize(sample_texts(combined_df, "toxic", config.sample_size))
        )
        terms = _select_discriminative_terms(sample_df, config)
        vectorize = _build_vectorizer(terms)
        features_df = add_text_analysis(
            sample_df, lambda: vectorize, "terms array<int>, rates array<float>"
        )
        matrix = features_df.select(
            "toxic", xxhash64(TEXT).alias("draw"), "terms", "rates"
        ).toArrow()
    matrix = matrix.sort_by([("toxic", "ascending"), ("draw", "ascending")])
    term_indices, frequencies = (
        matrix[name].combine_chunks() for name in ("terms", "rates")
    )
    coo_arrays = (
        term_indices.value_parent_indices(),
        term_indices.flatten(),
        frequencies.flatten(),
    )
    *weights, bias = minimise_risk(
        [array.to_numpy() for array in coo_arrays],
        matrix["toxic"].to_numpy(),
        len(terms),
        prior,
        config,
    )
    return ToxicityModel(
        bias, {term: weight for term, weight in zip(terms, weights) if weight}
    )


def _count_terms(text: str) -> tuple[Counter, float]:
    """Return word and stem counts, and the factor that scales a count to a term frequency."""
    words = _WORD.findall(text.lower())
    stems = [f"{word[:_STEM_LENGTH]}-" for word in words if len(word) > _STEM_LENGTH]
    return Counter(words + stems), _RATE_WORDS / (len(words) + _RATE_WORDS)


def _select_discriminative_terms(
    sample_df: DataFrame, config: TrainingConfig
) -> list[str]:
    """Select terms with significantly higher document frequency in toxic than unlabelled texts."""
    toxic_rate = sample_df.agg(avg(col("toxic").cast("double"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return []
    terms_df = add_text_analysis(
        sample_df, lambda: _distinct_terms, "terms array<string>"
    )
    by_term = terms_df.select("toxic", explode_outer("terms").alias("term")).groupBy(
        "term"
    )
    z_score = f"(count_if(toxic) - {toxic_rate}D * count(1)) / sqrt({toxic_rate * (1 - toxic_rate)}D * count(1))"
    scored_df = by_term.agg(
        expr(z_score).alias("evidence"), count_if("toxic").alias("examples")
    )
    significant_df = scored_df.filter(
        f"term != '' AND examples > 1 AND evidence >= {config.min_evidence}"
    )
    top_rows = significant_df.orderBy(desc("evidence"), "term").take(config.max_terms)
    return [row.term for row in top_rows]


def _distinct_terms(text: str) -> tuple[list[str]]:
    counts, _ = _count_terms(text)
    return (list(counts),)


def _build_vectorizer(
    terms: Sequence[str],
) -> Callable[[str], tuple[list[int], list[float]]]:
    term_to_index = {term: index for index, term in enumerate(terms)}

    def vectorize(text: str) -> tuple[list[int], list[float]]:
        counts, tf_scale = _count_terms(text)
        known_terms = sorted(term_to_index.keys() & counts.keys())
        return [term_to_index[term] for term in known_terms], [
            counts[term] * tf_scale for term in known_terms
        ]

    return vectorize


def minimise_risk(
    coo_arrays: Sequence[np.ndarray],
    is_toxic: np.ndarray,
    n_features: int,
    prior: float,
    config: TrainingConfig,
) -> list[float]:
    """Minimise the sigmoid-loss PU risk with Adam; return the non-negative weights, then the bias.

    ``coo_arrays`` holds the row indices, column indices and values of a sparse feature matrix.
    """
    rows, columns, values = coo_arrays
    params = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    if not n_features:
        return params.tolist()
    pos_weights = prior * is_toxic / is_toxic.sum()
    neg_weights = ~is_toxic / (~is_toxic).sum() - pos_weights
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        scores = _sigmoid(
            params[-1] + np.bincount(rows, values * params[columns], len(is_toxic))
        )
        is_overfitting = neg_weights @ scores < 0
        logit_grads = (
            (-neg_weights if is_overfitting else neg_weights - pos_weights)
            * scores
            * (1 - scores)
        )
        weight_grads = np.bincount(columns, values * logit_grads[rows], n_features)
        gradient = np.append(
            weight_grads + config.weight_decay * params[:-1], logit_grads.sum()
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        scale = np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8
        params -= config.learning_rate * moment1 / (1 - 0.9**step) / scale
        params[:-1] = np.maximum(params[:-1], 0)
    return params.tolist()


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
