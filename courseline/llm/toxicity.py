"""Multi-label toxicity classification with a chain of sparse linear classifiers.

Each classifier predicts one category from bag-of-words features and the probabilities from earlier
classifiers in the chain. It is trained on their out-of-fold probabilities, which have the same
uncertainty as the probabilities it receives at inference time.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseline.llm.bags import CHUNK_BYTES, Bags
from courseline.llm.examples import UNKNOWN_LABEL, Terms, sample_examples
from courseline.llm.linear import fit_sparse_logistic, sigmoid
from courseline.llm.staging import workspace
from courseline.llm.texts import text_or_empty, text_slices

# Floor the standard deviation so near-constant style features cannot cause extreme scores later.
_MIN_STYLE_STDDEV = 0.05


class CategoryClassifier(NamedTuple):
    """Logistic regression model for a single category."""

    category: str
    terms: np.ndarray
    term_weights: np.ndarray
    earlier_weights: np.ndarray
    form_weights: np.ndarray
    bias: float

    def predict(self, bags: Bags, previous_probs: np.ndarray) -> np.ndarray:
        rows, columns, values = bags.features(self.terms)
        term_logits = np.bincount(rows, values * self.term_weights[columns], bags.size)
        dense_logits = (
            previous_probs @ self.earlier_weights + bags.forms @ self.form_weights
        )
        return sigmoid(self.bias + term_logits + dense_logits)


class ClassifierChain(NamedTuple):
    """Category classifiers in prediction order, with their out-of-fold accuracies."""

    links: list[CategoryClassifier]
    accuracy: dict[str, float]

    def probabilities(self, text: str | Column = "text") -> Column:
        """Return a struct of per-category probabilities. Null text is treated as empty."""
        classifiers = self.links
        categories = [classifier.category for classifier in classifiers]

        @F.arrow_udf(", ".join(f"`{name}` double" for name in categories))
        def predict(texts: pa.Array) -> pa.Array:
            probs = np.empty((len(texts), len(classifiers)))
            for chunk in text_slices(texts, CHUNK_BYTES):
                bags = Bags.of(texts[chunk].to_pylist())
                for index, classifier in enumerate(classifiers):
                    probs[chunk, index] = classifier.predict(bags, probs[chunk, :index])
            return pa.StructArray.from_arrays(list(probs.T), categories)

        return predict(text_or_empty(text))


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    by_form: Collection[str] = (),
    num_folds: int = 4,
    max_terms: int = 1024,
    max_examples: int = 20_000,
    max_example_bytes: int = 48 << 20,
) -> ClassifierChain:
    """Fit one classifier per category, in the given order, from the 0/1 columns of `labels`.

    Labelled documents are sampled by id hash. The sample has at most `max_examples` untruncated
    texts, and no more are added once `max_example_bytes` is reached. Each classifier uses the
    `max_terms` terms most indicative of its category. Term weights are non-negative, so padding
    with benign text cannot mask a toxic passage. Categories in `by_form`, such as spam or shouting,
    also use style features: the proportions of symbols, capitals, digits and repeated words.

    A null label is unknown and is skipped for that category only. Examples are deduplicated by id
    and by text, and are positive if any duplicate is. Labels without a document are ignored.
    A category with no positive examples (e.g. with empty inputs) gets a probability near 0.
    """
    if num_folds < 2 or not categories:
        raise ValueError("a chain needs at least one category and two folds")
    with workspace(docs.sparkSession) as scratch:
        examples = sample_examples(
            docs,
            labels,
            categories,
            num_folds,
            max_examples,
            max_example_bytes,
            scratch,
        )
        top_terms = examples.telling_terms(max_terms)
        vocabulary = np.unique(
            np.concatenate([selected.terms for selected in top_terms.values()])
        )
        bags, targets, fold_ids = examples.fetch(vocabulary)
    oof_probs = np.zeros(targets.shape)
    classifiers, accuracy = [], {}
    for index, category in enumerate(categories):
        target = targets[:, index]
        previous_probs = oof_probs[:, :index]
        # The last iteration holds out no fold and fits the final classifier.
        for holdout_fold in range(num_folds + 1):
            holdout_mask, selected = (
                fold_ids == holdout_fold,
                top_terms[index, holdout_fold],
            )
            train_target = np.where(holdout_mask, UNKNOWN_LABEL, target)
            model = _fit_category_classifier(
                category,
                bags,
                selected,
                previous_probs,
                train_target,
                category in by_form,
            )
            oof_probs[holdout_mask, index] = model.predict(bags, previous_probs)[
                holdout_mask
            ]
        classifiers.append(model)
        is_correct = (oof_probs[:, index] >= 0.5) == target
        accuracy[category] = float(is_correct.sum() / max(1, (target >= 0).sum()))
    return ClassifierChain(classifiers, accuracy)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return `doc_id` and one probability per category for every row, including duplicates.

    Texts are not truncated. A null or empty text has no terms, and null ids are passed through.
    """
    return docs.select("doc_id", chain.probabilities().alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Keep rows that score below `threshold` in all of `categories`, preserving all columns."""
    scored_df = docs.select(
        F.struct("*").alias("row"), chain.probabilities().alias("found")
    )
    max_prob = F.array_max(
        F.array(*(F.col("found")[category] for category in categories))
    )
    return scored_df.filter(max_prob < threshold).select("row.*")


def _fit_category_classifier(
    category: str,
    bags: Bags,
    selected_terms: Terms,
    previous_probs: np.ndarray,
    target: np.ndarray,
    by_form: bool,
) -> CategoryClassifier:
    """Fit a logistic regression on the selected terms and the earlier classifiers' probabilities.

    Term features are scaled by their log-count ratios. Style features are standardised for the fit
    if `by_form` is set, and zeroed out otherwise.
    """
    terms, ratios = selected_terms
    rows, columns, values = bags.features(terms)
    mean, scale = np.zeros((2, bags.forms.shape[1]))
    if by_form and (target >= 0).any():
        styles = bags.forms[target >= 0]
        mean = styles.mean(axis=0)
        scale = 1 / np.maximum(styles.std(axis=0), _MIN_STYLE_STDDEV)
    dense_features = np.hstack([previous_probs, (bags.forms - mean) * scale])
    weights, dense_weights, bias = fit_sparse_logistic(
        (rows, columns, values * ratios[columns]), len(terms), dense_features, target
    )
    previous_weights, standardised_weights = np.split(
        dense_weights, [previous_probs.shape[1]]
    )
    style_weights = standardised_weights * scale
    bias -= float(mean @ style_weights)
    return CategoryClassifier(
        category, terms, weights * ratios, previous_weights, style_weights, bias
    )
