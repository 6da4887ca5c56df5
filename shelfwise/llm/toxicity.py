"""A sentence-level toxicity classifier trained on document labels (multiple-instance learning).

A logistic model over words and word stems predicts the probability that each sentence is toxic.
The document probability is their noisy-OR, ``1 - prod(1 - p)``. Training maximises the likelihood
of the document labels, so a single toxic sentence is enough to explain a positive label. As a
result, scores are not diluted in long documents, and the model can locate the toxic sentences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.learning import Adam, SampleLimits, sigmoid, training_sample
from shelfwise.llm.minhash import SIGNATURE_SCHEMA, MinHash
from shelfwise.llm.texts import (
    ALPHANUMERIC,
    SPACE,
    HashIndex,
    TextBuffer,
    TokenizedTexts,
    replace_unicode_punctuation,
    chunks,
    run_ids,
    to_struct_array,
    apply_text_kernel,
)
from shelfwise.llm.workers import release_memory
from shelfwise.operators.arrow import to_lists
from shelfwise.runtime import materialize

THRESHOLD = 0.5
SAMPLE_LIMITS = SampleLimits(documents=20_000, text_bytes=64 << 20)
MAX_TERMS = 20_000

_RESULT_SCHEMA = (
    "toxicity double, offending array<struct<start long, end long, score double>>"
)
_STEM_BYTES = (4, 6)
_MAX_TERM_COUNT_PER_DOCUMENT = 4
_MIN_RATIO = 3
_STEPS, _RATE, _PRIOR_PRECISION = 400, 0.3, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's logit is ``bias`` plus the ``weights`` of its ``terms`` (sorted hashes)."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    limits: SampleLimits = SAMPLE_LIMITS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit the model on a sample, capped by ``limits``, of the documents labelled 0 or 1.

    Spark counts the sample's terms and encodes its sentences using the ``max_terms`` most
    discriminative ones; only the encoded sample is collected to the driver. If either class is
    missing, every text scores near 0.
    """
    sample = training_sample(docs, labels, label_col, limits)
    selected_terms = _select_discriminative_terms(sample, max_terms).toArrow()
    hashes = selected_terms["term"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    if not len(order):
        return ToxicityModel(hashes, np.zeros(0), bias=-30.0)
    encode = partial(_encode, HashIndex(hashes))
    bags = apply_text_kernel(
        sample, encode, "n_sentences long, marked array<array<int>>"
    )
    bags = (
        bags.drop("text").toArrow().filter(pc.field("n_sentences") > 0).sort_by("draw")
    )
    weights, bias = _maximise_likelihood(
        bags, selected_terms["log_ratio"].to_numpy()[order]
    )
    is_active = weights > 0
    return ToxicityModel(hashes[order][is_active], weights[is_active], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the ``offending`` sentence spans, in text order.

    A sentence ends at a line break, or at ``.``, ``!`` or ``?`` followed by whitespace, and spans
    the code points ``[start, end)``. It is flagged if its score reaches ``threshold``. If only the
    document score does, the highest-scoring sentence is flagged, along with any ties.

    Null texts and texts without words score 0. Rows of any length are scored independently.
    Existing columns with the output names are overwritten, and empty input gives empty output.
    """
    return apply_text_kernel(docs, partial(_score, model, threshold), _RESULT_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all columns unchanged."""
    scored = score_toxicity(
        docs.select("text", F.struct("*").alias("row")), model, threshold
    )
    return scored.filter(F.col("toxicity") < threshold).select("row.*")


class _Sentences:
    """Sentence segmentation and term extraction for a chunk of texts."""

    def __init__(self, column: pa.Array) -> None:
        self.texts = TextBuffer(replace_unicode_punctuation(column))
        data = self.texts.data
        whitespace = np.flatnonzero(data[1:] <= SPACE) + 1
        is_end = (data[whitespace] == ord("\n")) | np.isin(
            data[whitespace - 1], list(b".!?")
        )
        sentences, self.bounds = self.texts.cut(whitespace[is_end] + 1)
        self.rows = self.texts.offsets.searchsorted(self.bounds[:-1], "right") - 1
        self.words = TokenizedTexts(pc.utf8_lower(sentences), ALPHANUMERIC)

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence id and hash of every word and stem."""
        words = self.words
        word_to_sentence = self.words.rows()
        sentence_ids = [word_to_sentence]
        hashes = [words.hashes()]
        for stem_bytes in _STEM_BYTES:
            eligible_words = np.flatnonzero(words.ends - words.starts >= stem_bytes)
            sentence_ids.append(word_to_sentence[eligible_words])
            hashes.append(words.hashes(eligible_words, stem_bytes))
        return np.concatenate(sentence_ids), np.concatenate(hashes)

    def known_terms(self, index: HashIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence id and term id of every term found in ``index``."""
        sentence_ids, hashes = self.terms()
        matches, term_ids = index.find(hashes)
        return sentence_ids[matches], term_ids


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates from a bounded sample, as their rare words would seem discriminative."""
    minhash = MinHash(shingle_words=3, threshold=0.5, samples=32, miss_rate=0.02)
    buckets = apply_text_kernel(sample, minhash.sign, SIGNATURE_SCHEMA).selectExpr(
        "draw", "label", "explode_outer(bands) AS bucket"
    )
    min_draws = buckets.selectExpr(
        "draw", "min(draw) OVER (PARTITION BY label, bucket) AS first"
    )
    duplicates = min_draws.filter("first < draw").select("draw").distinct()
    return sample.join(F.broadcast(duplicates), "draw", "left_anti")


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> DataFrame:
    """Select terms significantly more frequent under label 1, with their log frequency ratios.

    The G-test threshold grows with the number of terms, so about one false positive is expected.
    """
    counts = materialize(
        _deduplicate_sample(sample)
        .mapInArrow(
            _count_terms, "term long, uses long, toxic_uses long, toxic_documents long"
        )
        .groupBy("term")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("uses", "toxic_uses", "toxic_documents")
            )
        )
    )
    n_terms, toxic_fraction = counts.selectExpr(
        "count(*)", "sum(toxic_uses) / sum(uses)"
    ).first()
    toxic = F.col("toxic_uses")
    clean = F.col("uses") - F.col("toxic_uses")
    priors = (toxic_fraction or 0.0, 1 - (toxic_fraction or 0.0))
    g_statistic = 2 * sum(
        F.zeroifnull(observed * F.ln(F.try_divide(observed, F.col("uses") * prior)))
        for observed, prior in zip((toxic, clean), priors)
    )
    ratio = F.try_divide(
        (toxic + priors[0]) * priors[1], (clean + priors[1]) * priors[0]
    )
    is_significant = (g_statistic >= 2 * math.log(n_terms + 1) - 3) & (
        F.col("toxic_documents") > 1
    )
    return (
        counts.filter(is_significant & (ratio >= _MIN_RATIO))
        .select("term", g_statistic.alias("g"), F.ln(ratio).alias("log_ratio"))
        .orderBy(F.desc("g"), "term")
        .limit(max_terms)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts for each chunk of texts, capping each term's count per document."""
    for batch in batches:
        for chunk in chunks(batch["text"], 2 << 20):
            sentences = _Sentences(batch["text"][chunk])
            sentence_ids, hashes = sentences.terms()
            terms = pa.table(
                {"term": hashes.view(np.int64), "row": sentences.rows[sentence_ids]}
            )
            terms = terms.group_by(["term", "row"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            counts = np.minimum(
                terms["count_all"].to_numpy(), _MAX_TERM_COUNT_PER_DOCUMENT
            )
            is_toxic = batch["label"][chunk].to_numpy()[terms["row"].to_numpy()]
            stats = {
                "uses": counts,
                "toxic_uses": counts * is_toxic,
                "toxic_documents": is_toxic,
            }
            by_term = pa.table({"term": terms["term"], **stats}).group_by(
                "term", use_threads=False
            )
            sums = by_term.aggregate([(name, "sum") for name in stats])
            yield from sums.rename_columns(["term", *stats]).to_batches()
        release_memory()


def _encode(index: HashIndex, texts: pa.Array) -> pa.StructArray:
    """Encode each text as its sentence count and the term ids of sentences with indexed terms."""
    sentences = _Sentences(texts)
    sentence_ids, term_ids = sentences.known_terms(index)
    matched_ids, counts = np.unique(sentence_ids, return_counts=True)
    terms = to_lists(
        term_ids[np.argsort(sentence_ids, kind="stable")].astype(np.int32), counts
    )
    return to_struct_array(
        n_sentences=np.bincount(
            sentences.rows[sentences.words.counts > 0], minlength=len(texts)
        ),
        marked=to_lists(
            terms, np.bincount(sentences.rows[matched_ids], minlength=len(texts))
        ),
    )


def _maximise_likelihood(
    bags: pa.Table, log_ratio: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a bias and non-negative weights, with a Gaussian prior centred on the terms' log ratios.

    With ``hazard = -log P(clean)``, the sum of the softplus of the sentence logits, the loss is
    ``hazard`` for a clean document and ``-log(1 - exp(-hazard))`` for a toxic one. A zero-mean
    prior would shrink away toxic terms that only co-occur with other toxic terms in the sample.
    """
    matched = bags["marked"].combine_chunks()
    n_matched = matched.value_lengths().to_numpy()
    doc_ids = run_ids(n_matched)
    sent_ids = run_ids(matched.flatten().value_lengths().to_numpy())
    term_ids = matched.flatten().flatten().to_numpy()
    n_unmatched = bags["n_sentences"].to_numpy() - n_matched
    is_toxic = bags["label"].to_numpy() == 1

    weights, bias = log_ratio.copy(), np.full(1, -7.0)
    optimiser = Adam({"weights": weights, "bias": bias})
    for step in range(_STEPS):
        logits = bias + np.bincount(sent_ids, weights[term_ids], len(doc_ids))
        hazard = np.bincount(doc_ids, np.logaddexp(0, logits), len(bags))
        hazard += n_unmatched * np.logaddexp(0, bias)
        hazard_grad = np.where(is_toxic, -1 / np.expm1(np.clip(hazard, 1e-12, 50)), 1.0)
        logit_grad = hazard_grad[doc_ids] * sigmoid(logits)
        prior_grad = _PRIOR_PRECISION * (weights - log_ratio)
        gradients = {
            "weights": np.bincount(term_ids, logit_grad[sent_ids], len(weights))
            + prior_grad,
            "bias": logit_grad.sum()
            + sigmoid(bias) * (hazard_grad * n_unmatched).sum(),
        }
        optimiser.step(gradients, _RATE * (1 - step / _STEPS))
        np.maximum(weights, 0, out=weights)
    return weights, bias.item()


def _score(model: ToxicityModel, threshold: float, texts: pa.Array) -> pa.StructArray:
    sentences = _Sentences(texts)
    rows = sentences.rows
    sentence_ids, term_ids = sentences.known_terms(HashIndex(model.terms))
    logits = model.bias + np.bincount(sentence_ids, model.weights[term_ids], len(rows))
    hazards = np.logaddexp(0, logits) * (sentences.words.counts > 0)
    scores = np.abs(np.expm1(-hazards))
    toxicity = np.abs(np.expm1(-np.bincount(rows, hazards, len(texts))))

    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, rows, scores)
    cutoffs = np.where(toxicity >= threshold, np.minimum(max_scores, threshold), np.inf)
    flagged = np.flatnonzero(scores >= cutoffs[rows])
    byte_spans = [sentences.bounds[flagged], sentences.bounds[flagged + 1]]
    start, end = sentences.texts.characters_before(rows[flagged], byte_spans)
    offending = to_struct_array(start=start, end=end, score=scores[flagged])
    counts = np.bincount(rows[flagged], minlength=len(texts))
    return to_struct_array(toxicity=toxicity, offending=to_lists(offending, counts))
