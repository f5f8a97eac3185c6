"""BM25 term weights computed from corpus-level statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p

from storelytics.llm.batches import split_words, iter_text_slices

K1, B = 1.2, 0.75


def compute_idf(counts_df: DataFrame, num_docs: int) -> DataFrame:
    """Compute the `idf` of each `term` from the partial document frequencies in `holders`."""
    doc_freq = F.sum("holders")
    idf = log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    return counts_df.groupBy("term").agg(idf.alias("idf"))


def tf_saturation(
    term_freq: np.ndarray, doc_length: np.ndarray, avg_doc_length: float
) -> np.ndarray:
    """Compute the BM25 term frequency factor, normalized by document length in words."""
    return (
        term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * doc_length / avg_doc_length))
    )


def distinct_terms(df: DataFrame, owner: str) -> DataFrame:
    """Tokenize `text` and return each distinct `term` per value of the integer column `owner`."""

    def extract_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            tokens = split_words(texts)
            term_ids, row_indices, _ = tokens.postings()
            terms = tokens.vocabulary.take(term_ids).cast(pa.string())
            yield pa.record_batch(
                {owner: batch[owner].take(row_indices), "term": terms}
            )

    df = df.select(col(owner).cast("long"), "text")
    return df.mapInArrow(extract_terms, f"{owner} long, term string").distinct()
