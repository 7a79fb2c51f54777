"""Score toxicity with a k-nearest-neighbour classifier using TF-IDF cosine similarity.

A few words can make a long text toxic, and neighbours over the full vocabulary merely share its language and topic.
Vectors are therefore restricted to *cue words*: words that a G-test on the examples associates with the toxic label.
A block-max index retrieves the exact nearest examples, which cast a similarity-weighted vote and are returned as
evidence. A logistic regression fitted on the examples' leave-one-out votes calibrates the score. It also accounts for
the number of cue words supporting a vote, which cosine similarity does not capture.

Only fitting uses a sample, with a bounded number of labelled documents. Scoring is a single narrow transformation
with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourpanel.llm.block_max import BlockMaxIndex, SparseVector
from labourpanel.llm.frames import (
    sample_by_hash,
    pack_columns,
    materialise_with_stats,
    unpack_columns,
)
from labourpanel.llm.near_duplicates import find_near_duplicate_classes
from labourpanel.llm.text import chunk_batches, tokenise_words, slice_texts
from labourpanel.session import materialise, run_concurrently

# Minimum G statistic (p of about 0.0001) and toxicity odds ratio for a word to be selected as a cue word.
MIN_G_STATISTIC = 15.0
MIN_ODDS_RATIO = 30.0

# A neighbour's weight is cosine / (1 + NEIGHBOUR_WEIGHT_OFFSET - cosine).
# The overall toxic share acts as a prior with weight PRIOR_WEIGHT.
NEIGHBOUR_WEIGHT_OFFSET = 0.1
PRIOR_WEIGHT = 0.5

# Maximum number of distinct example vectors whose leave-one-out votes are used for calibration.
CALIBRATION_VECTORS = 2000

_EVIDENCE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "cosine": pa.float64(),
        "toxic": pa.int64(),
        "examples": pa.int64(),
    }
)
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "cue_words": pa.list_(pa.string()),
        "evidence": pa.list_(_EVIDENCE_TYPE),
    }
)
_PREDICTION_DDL = "score double, cue_words array<string>, evidence array<struct<doc_id:long,cosine:double,toxic:long,examples:long>>"


@dataclass(frozen=True)
class CueVocabulary:
    words: list[str]
    idf: np.ndarray

    def bags(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's bag of cue words as sorted term ids, one per occurrence."""
        vocabulary = pa.array(self.words, texts.type)
        for chunk in slice_texts(texts):
            tokens = tokenise_words(texts[chunk])
            term_ids = (
                pc.index_in(tokens.distinct, vocabulary)
                .fill_null(-1)
                .to_numpy()[tokens.codes]
            )
            positions = np.flatnonzero(term_ids >= 0)
            yield from map(
                np.sort,
                np.split(
                    term_ids[positions],
                    np.searchsorted(positions, np.cumsum(tokens.lengths)[:-1]),
                ),
            )

    def vector(self, bag: np.ndarray) -> SparseVector:
        """Return the L2-normalised TF-IDF vector of a bag of words, with logarithmic term frequencies."""
        term_ids, counts = np.unique(bag, return_counts=True)
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        return term_ids, weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model. Index row ``i`` represents ``examples[i]`` documents sharing a vector, ``toxic[i]`` of them toxic."""

    cues: CueVocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    examples: np.ndarray
    neighbours: int
    toxic_share: float
    share_without_cues: float
    calibration: tuple[float, ...] = (1.0, 0.0, 0.0)

    def ballot(
        self,
        vector: SparseVector,
        cosines: np.ndarray,
        toxic_counts: np.ndarray,
        example_counts: np.ndarray,
    ) -> tuple[float, ...]:
        """Return the calibration features: weighted vote log-odds, 1 / distinct cue word count, and an intercept."""
        weights = cosines / (1 + NEIGHBOUR_WEIGHT_OFFSET - cosines)
        toxic_weight = weights @ toxic_counts + PRIOR_WEIGHT * self.toxic_share
        clean_weight = weights @ (example_counts - toxic_counts) + PRIOR_WEIGHT * (
            1 - self.toxic_share
        )
        return math.log(toxic_weight / clean_weight), 1 / len(vector[0]), 1.0

    def judge(self, bag: np.ndarray) -> tuple[float, list[str], list[tuple]]:
        if not len(bag):
            return self.share_without_cues, [], []
        vector = self.cues.vector(bag)
        rows, cosines = self.index.nearest(vector, self.neighbours)
        log_odds = np.dot(
            self.calibration,
            self.ballot(vector, cosines, self.toxic[rows], self.examples[rows]),
        )
        evidence = (self.doc_ids[rows], cosines, self.toxic[rows], self.examples[rows])
        cue_words = [self.cues.words[term_id] for term_id in vector[0]]
        return (
            float(_logistic(log_odds)),
            cue_words,
            list(zip(*(column.tolist() for column in evidence))),
        )


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``is_toxic`` and ``text`` for up to ``max_examples`` deduplicated labelled documents.

    Duplicates would make their ordinary words look predictive, so each class of verified near duplicates with the
    same label counts once. Texts that only share a passage are all kept.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("is_toxic")
    ).dropna()
    sample = sample_by_hash(
        materialise_with_stats(
            valid_labels.groupBy("doc_id").agg(F.max("is_toxic").alias("is_toxic"))
        ),
        max_examples,
        "doc_id",
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = materialise(
        labelled.groupBy("doc_id", "is_toxic").agg(
            F.make_valid_utf8(F.max("text")).alias("text")
        )
    )

    def find_representatives(is_toxic: bool) -> DataFrame:
        classes = find_near_duplicate_classes(
            texts.filter(F.col("is_toxic") == is_toxic)
        )
        return classes.filter("is_representative").select("doc_id")

    toxic_ids, clean_ids = run_concurrently(
        texts.sparkSession,
        lambda: find_representatives(True),
        lambda: find_representatives(False),
    )
    return texts.join(
        materialise_with_stats(toxic_ids.union(clean_ids)).side, "doc_id", "left_semi"
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        tokens = tokenise_words(batch["text"])
        pairs = np.sort(
            tokens.codes.astype(np.int64) * batch.num_rows + tokens.owners()
        )
        codes, doc_indices = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], batch.num_rows
        )
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        toxic_counts, clean_counts = (
            np.bincount(codes[mask], minlength=len(tokens.distinct))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"word": tokens.distinct, "toxic": toxic_counts, "clean": clean_counts}
        )


def _select_cue_words(
    examples: DataFrame, total_toxic: int, total_clean: int, max_words: int
) -> CueVocabulary:
    partial_counts = examples.select("is_toxic", "text").mapInArrow(
        _count_document_frequencies, "word string, toxic long, clean long"
    )
    doc_freqs = partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood(n_toxic: Column, n_clean: Column) -> Column:
        return sum(
            F.coalesce(n * F.log(F.try_divide(n, n_toxic + n_clean)), F.lit(0.0))
            for n in (n_toxic, n_clean)
        )

    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(F.lit(total_toxic), F.lit(total_clean))
    )
    odds_ratio = (
        (toxic + 0.5)
        / (clean + 0.5)
        * (total_clean - clean + 0.5)
        / (total_toxic - toxic + 0.5)
    )
    candidates = doc_freqs.withColumn("g", g_statistic).filter(
        (F.col("g") >= MIN_G_STATISTIC) & (odds_ratio >= MIN_ODDS_RATIO)
    )
    cues = candidates.orderBy(F.desc("g"), "word").limit(max_words).collect()
    cue_doc_freqs = np.array([cue.toxic + cue.clean for cue in cues])
    return CueVocabulary(
        [cue.word for cue in cues],
        1 + np.log((1 + total_toxic + total_clean) / (1 + cue_doc_freqs)),
    )


def _calibrate_model(
    model: ToxicityModel, vectors: list[SparseVector]
) -> ToxicityModel:
    """Fit Platt scaling on leave-one-out votes, regularised towards the identity calibration."""
    samples = []
    for row in range(0, len(vectors), len(vectors) // CALIBRATION_VECTORS + 1):
        rows, cosines = model.index.nearest(
            vectors[row], model.neighbours + int(model.examples[row] == 1)
        )
        for label, count in (
            (1, model.toxic[row]),
            (0, model.examples[row] - model.toxic[row]),
        ):
            if count:
                leave_one_out_counts = model.toxic[rows] - label * (
                    rows == row
                ), model.examples[rows] - (rows == row)
                samples.append(
                    (
                        label,
                        count,
                        *model.ballot(vectors[row], cosines, *leave_one_out_counts),
                    )
                )
    identity = np.array(model.calibration)
    sample_matrix = np.array(samples).reshape(-1, 2 + len(identity))
    labels = sample_matrix[:, 0]
    counts = sample_matrix[:, 1]
    features = sample_matrix[:, 2:]

    def loss(coefs: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ coefs) - labels * (features @ coefs)
        ) + 0.5 * sum((coefs - identity) ** 2)

    coefs, step = identity, np.ones(len(identity))
    while np.abs(step).max() > 1e-9:
        probs = _logistic(features @ coefs)
        hessian = (features.T * counts * probs * (1 - probs)) @ features + np.eye(
            len(identity)
        )
        step = np.linalg.solve(
            hessian, features.T @ (counts * (labels - probs)) - (coefs - identity)
        )
        while loss(coefs + step) >= loss(coefs) and np.abs(step).max() > 1e-9:
            step /= 2
        coefs = coefs + step
    return replace(model, calibration=tuple(coefs.tolist()))


def fit_model(
    documents: DataFrame,
    labels: DataFrame,
    num_neighbours: int = 15,
    max_examples: int = 100_000,
    max_words: int = 20_000,
    max_postings: int = 1_000_000,
) -> ToxicityModel:
    """Fit a model on the documents that have a ``toxic`` label in ``labels``, joined on ``doc_id``.

    The model is sent to every executor, so its size is bounded: it samples at most ``max_examples`` labelled ids by
    hash, keeps the ``max_words`` most significant cue words, and indexes example vectors in hash order up to
    ``max_postings``. Rows with a null id or label are ignored, an id with conflicting labels counts as toxic, and an
    id with several texts uses the lexicographically greatest. Without any labels, every score is 0.
    """
    examples = _sample_examples(documents, labels, max_examples)
    total_toxic, total_clean = examples.agg(
        F.count_if("is_toxic"), F.count_if(~F.col("is_toxic"))
    ).first()
    cues = _select_cue_words(examples, total_toxic, total_clean, max_words)

    def encode_bags(texts: pa.Array) -> pa.Array:
        return pa.array(list(cues.bags(texts)), pa.list_(pa.int32()))

    by_bag = examples.withColumn(
        "bag", F.arrow_udf(encode_bags, "array<int>")("text")
    ).groupBy("bag")
    agg_exprs = (
        F.min("doc_id").alias("doc_id"),
        F.count_if("is_toxic").alias("toxic"),
        F.count("*").alias("examples"),
    )
    toxic_share = total_toxic / (total_toxic + total_clean + 1)
    share_without_cues = toxic_share
    entries = []
    remaining_postings = max_postings
    for row in (
        by_bag.agg(*agg_exprs)
        .orderBy(F.size("bag") > 0, F.xxhash64("bag"))
        .toLocalIterator(True)
    ):
        if not row.bag:
            share_without_cues = (row.toxic + toxic_share) / (row.examples + 1)
        elif (remaining_postings := remaining_postings - len(set(row.bag))) >= 0:
            entries.append((cues.vector(np.array(row.bag)), row[1:]))
        else:
            break
    # Sort by term ids so that vectors with the same terms share blocks, which tightens the block-max bounds.
    entries.sort(key=lambda entry: entry[0][0].tolist())
    vectors = [vector for vector, _ in entries]
    metadata = (
        np.array([row_metadata for _, row_metadata in entries], np.int64)
        .reshape(-1, 3)
        .T
    )
    index = BlockMaxIndex(vectors, len(cues.words))
    return _calibrate_model(
        ToxicityModel(
            cues, index, *metadata, num_neighbours, toxic_share, share_without_cues
        ),
        vectors,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, the text's ``cue_words``, and the nearest examples as ``evidence``.

    The score depends only on the full ``text``. A text without cue words, including null or empty text, has no
    neighbours and gets the toxic share of the examples without cue words. Ties between neighbours are broken
    deterministically. All rows are returned, including duplicates. Existing columns with the same names as the new
    ones are replaced.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.judge(bag) for bag in model.cues.bags(texts)], _PREDICTION_TYPE
        )

    scored = pack_columns(
        documents,
        judgement=F.arrow_udf(predict, _PREDICTION_DDL)(F.make_valid_utf8("text")),
    )
    return unpack_columns(
        scored.select("row", "judgement.*"), "score", "cue_words", "evidence"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, with all columns unchanged."""
    scored = score_toxicity(pack_columns(documents, text=F.col("text")), model)
    return unpack_columns(scored.filter(F.col("score") < threshold))
