"""Toxicity scoring by k-nearest-neighbour voting, using exact TF-IDF cosine similarity.

Abuse is often a few words in a long text, so neighbours over the full vocabulary would match on
topic rather than tone. Features are therefore limited to discriminative terms: words and stems that
are many times more frequent under one label than the other. Term weights are sqrt(count) x IDF. A
scored text has an extra dimension of weight sqrt(word count), so a long text with an isolated term
has low similarity to every example. Only the examples and one count per term and task are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    log,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lateclock.llm.block_max import BlockMaxIndex
from lateclock.llm.texts import (
    sizes_to_offsets,
    from_bytes,
    chunk_rows,
    chunk_texts,
    to_bytes,
    to_lists,
    sanitize_text,
)
from lateclock.llm.training import Calibration, calibrate, labelled_examples
from lateclock.schemas import LONG, STRING, schema
from lateclock.workspace import drop_materialized

TOXICITY_THRESHOLD = 0.5
STEM_LETTERS = 5
# Critical value of the G statistic at p = 0.001.
G_TEST_CRITICAL_VALUE = 10.83
# More examples mean more chance matches, so the threshold is at least this times ln(n_examples).
PER_LOG_EXAMPLES = 2.5
# In large samples even stop words like "and" are significant, so also require a minimum lift.
MIN_LIFT = 5
# A neighbour's vote is its cosine similarity to this power. The prior avoids log(0) with no votes.
VOTE_POWER, PRIOR_VOTE = 4, 0.1

_CHUNK_BYTES = 2 << 20
_SKETCH_WORDS = 4
_WORD_BYTES = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)
_TOXICITY_SCHEMA = (
    "score double, terms array<string>, "
    "neighbours array<struct<doc_id: long, label: int, similarity: double>>"
)


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term count matrix in COO format, sorted by text and term."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.texts, np.arange(len(self.n_words) + 1))

    def unit_weights(self, idf: np.ndarray, with_length: bool) -> np.ndarray:
        weights = np.sqrt(self.counts) * idf[self.terms]
        squared_norms = np.bincount(self.texts, weights**2, len(self.n_words))
        return weights / np.sqrt(squared_norms + self.n_words * with_length)[self.texts]


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model: the vocabulary, indexed examples and vote-to-probability calibration."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbours: int
    calibration: Calibration | None = None

    def nearest(self, term_counts: TermCounts, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's k nearest example indices and cosine similarities, zero-padded."""
        weights = term_counts.unit_weights(self.idf, with_length=True)
        offsets = term_counts.bounds()
        indices = np.zeros((len(term_counts.n_words), k), np.int64)
        similarities = np.zeros(indices.shape)
        for doc_idx in np.flatnonzero(np.diff(offsets)):
            doc_slice = slice(offsets[doc_idx], offsets[doc_idx + 1])
            rows, scores = self.index.search(
                term_counts.terms[doc_slice], weights[doc_slice], k
            )
            indices[doc_idx, : len(rows)], similarities[doc_idx, : len(rows)] = (
                rows,
                scores,
            )
        return indices, similarities

    def votes(self, indices: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        """Return the log of each text's smoothed vote totals for the clean and toxic labels."""
        doc_idx, ranks = np.nonzero(similarities)
        bins = 2 * doc_idx + self.example_labels[indices[doc_idx, ranks]]
        votes = np.bincount(
            bins, similarities[doc_idx, ranks] ** VOTE_POWER, 2 * len(similarities)
        )
        return np.log(votes.reshape(-1, 2) + PRIOR_VOTE)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    n_neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model on `labels` (`doc_id`, `label`: 1 for toxic), computing IDF over all of `docs`.

    Model size is bounded by `max_examples` sampled texts times `max_terms` terms. Calibration uses
    leave-one-out votes. With no examples, the model scores every text 0.5.
    """
    examples = labelled_examples(docs, labels, max_examples)
    vocabulary = _select_significant_terms(examples, max_terms)
    idf = _compute_idf(docs, vocabulary)
    example_ids, example_labels, term_counts = _count_example_terms(
        examples, vocabulary
    )
    drop_materialized(examples)
    weights = term_counts.unit_weights(idf, with_length=False)
    index = BlockMaxIndex(
        term_counts.texts, term_counts.terms, weights, len(vocabulary)
    )
    model = ToxicityModel(
        vocabulary, idf, index, example_ids, example_labels, n_neighbours
    )

    nearest, similarities = model.nearest(term_counts, n_neighbours + 1)
    is_not_self = nearest != np.arange(len(example_ids))[:, None]
    similarities *= is_not_self & (np.cumsum(is_not_self, axis=1) <= n_neighbours)
    return replace(
        model, calibration=calibrate(model.votes(nearest, similarities), example_labels)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` struct column with the `score` and its supporting evidence.

    The evidence is the matched vocabulary `terms` and the `neighbours`, nearest first. Text with no
    matching terms, including null or empty text, has no neighbours and gets the zero-vote score.
    Ties between examples are broken by a hash of their text, so identical texts score the same.
    """

    @arrow_udf(_TOXICITY_SCHEMA)
    def score_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunk_texts(arrays, _CHUNK_BYTES):
            term_counts = count_terms(texts, model.vocabulary)
            indices, similarities = model.nearest(term_counts, model.neighbours)
            valid = similarities > 0
            ids = model.example_ids[indices[valid]]
            labels = model.example_labels[indices[valid]]
            neighbours = _to_struct_array(
                doc_id=ids, label=labels, similarity=similarities[valid]
            )
            yield _to_struct_array(
                score=model.calibration(model.votes(indices, similarities)),
                terms=to_lists(
                    model.vocabulary.take(term_counts.terms), term_counts.bounds()
                ),
                neighbours=to_lists(neighbours, sizes_to_offsets(valid.sum(axis=1))),
            )

    return docs.withColumn("toxicity", score_texts(sanitize_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return rows scoring below `threshold` unchanged, or all rows if the vocabulary is empty."""
    if not len(model.vocabulary):
        return docs
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("toxicity.score") < threshold).select("row.*")


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> TermCounts:
    terms, doc_idx, n_words = _extract_terms(texts)
    term_idx = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    in_vocab = term_idx >= 0
    n_terms = max(len(vocabulary), 1)
    keys, counts = np.unique(
        doc_idx[in_vocab] * n_terms + term_idx[in_vocab], return_counts=True
    )
    return TermCounts(keys // n_terms, keys % n_terms, counts, n_words)


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all words and stems, the source text index of each, and the word count per text.

    A word is a lowercased run of letters and digits. Words longer than `STEM_LETTERS` also yield a
    prefix of that length as their stem.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, offsets = to_bytes(normalized)
    word_lists = pc.ascii_split_whitespace(
        from_bytes(_WORD_BYTES[data], offsets).view(pa.string())
    )
    words = word_lists.flatten()
    doc_idx = word_lists.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    is_word = lengths > 0
    has_stem = lengths > STEM_LETTERS
    stems = pc.utf8_slice_codeunits(words.filter(has_stem), 0, STEM_LETTERS)
    return (
        pa.concat_arrays([words.filter(is_word), stems]),
        np.concatenate([doc_idx[is_word], doc_idx[has_stem]]),
        np.bincount(doc_idx[is_word], minlength=len(texts)),
    )


def _to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _deduplicate_examples(examples: DataFrame) -> pa.Table:
    """Return the `doc_id` and `label` of one example per label and near-duplicate group.

    Texts are near-duplicates if they share a bottom-k sketch (their smallest word hashes).
    """
    hashes = transform(split("text", r"\s+"), lambda word: xxhash64(word))
    sketch = F.slice(sort_array(array_distinct(hashes)), 1, _SKETCH_WORDS)
    deduped = examples.groupBy("label", sketch.alias("sketch")).agg(
        F.min("doc_id").alias("doc_id")
    )
    return deduped.drop("sketch").toArrow()


def _select_significant_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms most significantly associated with either label, using the G-test.

    Term frequency is sublinear, 1 + ln(count), and a term must occur in at least two texts with
    that label. Near-duplicates count once; otherwise every word of a heavily duplicated text would
    appear predictive of its label.
    """
    deduped = _deduplicate_examples(examples)
    n_toxic = int(deduped["label"].to_numpy().sum())
    n_clean = len(deduped) - n_toxic
    ids = deduped["doc_id"].combine_chunks()
    if not n_clean or not n_toxic:
        return pa.array([], pa.string())
    columns = ["term", "toxic_texts", "clean_texts", "toxic", "clean"]

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deduped_batches = (
            batch.filter(pc.is_in(batch["doc_id"], ids)) for batch in batches
        )
        for batch in chunk_rows(deduped_batches, "text", _CHUNK_BYTES):
            terms, parent_idx, _ = _extract_terms(batch["text"])
            encoded = terms.dictionary_encode()
            keys = encoded.indices.to_numpy().astype(np.int64) * len(batch) + parent_idx
            keys, counts = np.unique(keys, return_counts=True)
            term_idx, doc_idx = np.divmod(keys, len(batch))
            # Use fixed-point thousandths so the totals do not depend on summation order.
            tf, label = (
                np.rint(1000 * (1 + np.log(counts))),
                batch["label"].to_numpy()[doc_idx],
            )
            sums = [
                np.bincount(term_idx, w * mask)
                for w in (1, tf)
                for mask in (label, 1 - label)
            ]
            yield pa.record_batch(
                [encoded.dictionary, *np.array(sums, np.int64)], columns
            )

    def log_likelihood(tf: Column, n_texts: int) -> Column:
        return when(tf > 0, tf * log(tf / n_texts)).otherwise(0)

    toxic_tf = col("toxic") / 1000
    clean_tf = col("clean") / 1000
    per_label_ll = log_likelihood(toxic_tf, n_toxic) + log_likelihood(clean_tf, n_clean)
    g_stat = 2 * (per_label_ll - log_likelihood(toxic_tf + clean_tf, n_toxic + n_clean))
    is_toxic = (col("toxic_texts") > 1) & (
        toxic_tf / n_toxic > MIN_LIFT * clean_tf / n_clean
    )
    is_clean = (col("clean_texts") > 1) & (
        clean_tf / n_clean > MIN_LIFT * toxic_tf / n_toxic
    )
    threshold = max(G_TEST_CRITICAL_VALUE, PER_LOG_EXAMPLES * math.log(len(ids)))
    top_terms = (
        examples.mapInArrow(
            count_by_label, schema(term=STRING, **dict.fromkeys(columns[1:], LONG))
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in columns[1:]))
        .filter((is_toxic | is_clean) & (g_stat > threshold))
        .orderBy(g_stat.desc(), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.string())


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed IDF over `docs`. An extra counter tracks the document count."""
    n_terms = len(vocabulary)

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms + 1, np.int64)
        for texts in chunk_texts((batch["text"] for batch in batches), _CHUNK_BYTES):
            counts += np.bincount(
                count_terms(texts, vocabulary).terms, minlength=n_terms + 1
            )
            counts[n_terms] += len(texts)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "held": counts[counts > 0]}
        )

    doc_freq = np.zeros(n_terms + 1)
    partial_counts = docs.select(sanitize_text()).mapInArrow(
        count_docs, "term long, held long"
    )
    for term_idx, count in partial_counts.groupBy("term").sum("held").collect():
        doc_freq[term_idx] = count
    return 1 + np.log((1 + doc_freq[n_terms]) / (1 + doc_freq[:n_terms]))


def _count_example_terms(
    examples: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, TermCounts]:
    """Return the ids, labels and term counts of the examples, sorted by text hash."""

    @arrow_udf("terms array<long>, counts array<long>, n_words long")
    def vectorize(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunk_texts(arrays, _CHUNK_BYTES):
            matrix = count_terms(texts, vocabulary)
            terms, counts = (
                to_lists(v, matrix.bounds()) for v in (matrix.terms, matrix.counts)
            )
            yield _to_struct_array(terms=terms, counts=counts, n_words=matrix.n_words)

    vectorized = examples.withColumns(
        {"place": xxhash64("text"), "found": vectorize("text")}
    )
    table = (
        vectorized.select("doc_id", "label", "place", "found.*")
        .toArrow()
        .sort_by("place")
    )
    terms, counts = (table[name].combine_chunks() for name in ("terms", "counts"))
    term_counts = TermCounts(
        terms.value_parent_indices().to_numpy(),
        terms.flatten().to_numpy(),
        counts.flatten().to_numpy(),
        table["n_words"].to_numpy(),
    )
    return table["doc_id"].to_numpy(), table["label"].to_numpy(), term_counts
