"""Item co-occurrence counts, computed without enumerating the pairs in each basket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import row_count, sum_columns

_BLOCK_CELLS = 1 << 22
# Below this line count, products of counts are exact in float64, which is much faster than int64.
_EXACT_IN_DOUBLES = 1 << 26


def count_cooccurrences(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """Return the non-zero entries of the symmetric item co-occurrence matrix.

    Entries count pairs of lines in the same basket. A basket with m lines of one item and n of
    another adds m * n to their off-diagonal entries, and m * (m - 1) to the first item's diagonal.
    This is computed by multiplying the basket-by-item count matrix with its transpose. Lines are
    pre-aggregated by basket and item, so even a very large basket reduces to one count per item.
    Each task then computes a partial matrix for its own baskets, and Spark sums the results.
    ``item`` should have low cardinality, such as a subcategory, as the matrix grows quadratically.

    The result has the columns ``<item>_a``, ``<item>_b`` and ``pair_count``. An extra row with
    both items null counts the baskets with at least two lines, including lines with a null item.
    """
    output_cols = [f"{item}_a", f"{item}_b", "pair_count"]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            baskets = batch.column("entries")
            entries = baskets.flatten()
            basket_indices = baskets.value_parent_indices().to_numpy()
            num_multiline_baskets = (
                np.bincount(basket_indices, entries.field("lines").to_numpy()) >= 2
            ).sum()
            yield pa.record_batch(
                [*[pa.nulls(1, pa.string())] * 2, [int(num_multiline_baskets)]],
                names=output_cols,
            )

            has_item = entries.field(item).is_valid().to_numpy(zero_copy_only=False)
            entries = entries.filter(has_item)
            basket_indices = basket_indices[has_item]
            items = entries.field(item).dictionary_encode()
            item_indices = items.indices.to_numpy()
            counts = entries.field("lines").to_numpy()

            dtype = np.float64 if counts.sum() < _EXACT_IN_DOUBLES else np.int64
            rows_per_block = max(1, _BLOCK_CELLS // max(len(items.dictionary), 1))
            for start_row in range(0, len(baskets), rows_per_block):
                block_slice = slice(
                    *np.searchsorted(
                        basket_indices, (start_row, start_row + rows_per_block)
                    )
                )
                # Allocate columns only for the items that occur in this block's baskets.
                block_items, col_indices = np.unique(
                    item_indices[block_slice], return_inverse=True
                )
                block = np.zeros(
                    (min(rows_per_block, len(baskets) - start_row), len(block_items)),
                    dtype,
                )
                block[basket_indices[block_slice] - start_row, col_indices] = counts[
                    block_slice
                ]
                pair_counts = block.T @ block - np.diag(block.sum(axis=0))
                a, b = pair_counts.nonzero()
                item_arrays = [
                    items.dictionary.take(block_items[indices]) for indices in (a, b)
                ]
                yield pa.record_batch(
                    [*item_arrays, pair_counts[a, b].astype(np.int64)],
                    names=output_cols,
                )

    line_counts = (
        lines.dropna(subset=basket).groupBy(basket, item).agg(row_count("lines"))
    )
    return (
        line_counts.groupBy(basket)
        .agg(F.collect_list(F.struct(item, "lines")).alias("entries"))
        .select("entries")
        .mapInArrow(
            compute_partial_counts,
            f"{output_cols[0]} string, {output_cols[1]} string, pair_count bigint",
        )
        .groupBy(output_cols[:2])
        .agg(*sum_columns("pair_count"))
    )
