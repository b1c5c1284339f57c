"""Convert between documents and inverted index postings without shuffling one row per word.

Postings outnumber documents about 100 to 1, so they are processed within each task. Each batch of
documents becomes a segment sorted by word, which lets Parquet skip the pages of a stored segment
that cannot contain a query term. Functions that run on executors are nested so that they are
serialized by value and executors do not need this package installed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, collect_list

from chartspark.operators.documents import has_duplicate_visits

# Approximate number of postings buffered in memory while grouping them by visit.
_REGROUPED_ROWS = 1_000_000


def document_text() -> Column:
    """Join a document's section texts with newlines."""
    return array_join("sections.section_text", "\n")


def build_visit_texts(documents: DataFrame) -> DataFrame:
    """Return one ``text`` per visit_id, with its sections separated by newlines."""
    texts_df = documents.select("visit_id", document_text().alias("text"))
    if not has_duplicate_visits(documents):
        return texts_df
    return texts_df.groupBy("visit_id").agg(
        array_join(collect_list("text"), "\n").alias("text")
    )


def build_postings(texts: DataFrame, tokens: Column) -> DataFrame:
    """Return each visit's ``word``, ``frequency`` and ``token_count`` postings.

    ``texts`` is the output of ``build_visit_texts``. A token with a trailing space is indexed
    without the space, and also as a bigram with the next token.
    """

    def extract_terms(token_lists: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct words and bigrams, and each occurrence's term id and row index."""
        encoded = token_lists.flatten().dictionary_encode()
        row_indices = pc.list_parent_indices(token_lists).to_numpy()
        token_ids = encoded.indices.to_numpy()
        trimmed = pc.utf8_rtrim(encoded.dictionary, " ").dictionary_encode()
        words = trimmed.dictionary
        term_ids = trimmed.indices.to_numpy().astype("int64")[token_ids]
        has_trailing_space = pc.ends_with(encoded.dictionary, " ").to_numpy(
            zero_copy_only=False
        )
        bigram_starts = np.flatnonzero(has_trailing_space[token_ids])
        bigrams = pa.array(
            term_ids[bigram_starts] * len(words) + term_ids[bigram_starts + 1]
        ).dictionary_encode()
        bigram_words = map(
            words.take, np.divmod(bigrams.dictionary.to_numpy(), len(words))
        )
        bigram_texts = pc.binary_join_element_wise(
            *bigram_words, pa.scalar(" ", words.type)
        )
        term_ids = np.concatenate([term_ids, bigrams.indices.to_numpy() + len(words)])
        return (
            pa.concat_arrays([words, bigram_texts]),
            term_ids,
            np.concatenate([row_indices, row_indices[bigram_starts]]),
        )

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, term_ids, row_indices = extract_terms(batch["tokens"])
            sort_indices = pc.sort_indices(terms).to_numpy()
            posting_keys = np.argsort(sort_indices)[term_ids] * len(batch) + row_indices
            posting_keys, frequencies = np.unique(posting_keys, return_counts=True)
            term_ranks, row_indices = np.divmod(posting_keys, len(batch))
            yield pa.record_batch(
                {
                    "word": terms.take(sort_indices[term_ranks]),
                    "visit_id": batch["visit_id"].take(row_indices),
                    "frequency": frequencies,
                    "token_count": pc.list_value_length(batch["tokens"])
                    .cast("int64")
                    .take(row_indices),
                }
            )

    tokenized_df = texts.select(col("visit_id").cast("long"), tokens.alias("tokens"))
    schema = "word string, visit_id long, frequency long, token_count long"
    return tokenized_df.mapInArrow(build_segments, schema)


def group_postings_by_visit(postings: DataFrame) -> DataFrame:
    """Group stored postings into rows of visit_id, generation, ``tokens`` and ``frequencies``.

    Both lists are space-delimited strings, which are cheapest to shuffle. A visit may span
    several rows.
    """
    max_buffered_rows = _REGROUPED_ROWS

    def aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        keys = ["visit_id", "generation"]
        grouped = table.group_by(keys, use_threads=False)
        aggregated = grouped.aggregate([("token", "list"), ("frequency", "list")])
        separator = pa.scalar(" ", table["token"].type)
        delimited_columns = {
            name: pc.binary_join(
                aggregated[column].cast(pa.list_(separator.type)), separator
            )
            for name, column in (
                ("tokens", "token_list"),
                ("frequencies", "frequency_list"),
            )
        }
        return pa.table(
            {key: aggregated[key] for key in keys} | delimited_columns
        ).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += len(batch)
            if row_count >= max_buffered_rows:
                yield from aggregate_batches(buffer)
                buffer, row_count = [], 0
        if row_count:
            yield from aggregate_batches(buffer)

    schema = "visit_id long, generation long, tokens string, frequencies string"
    return postings.mapInArrow(aggregate_partition, schema)
