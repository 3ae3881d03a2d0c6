"""Connected components in few jobs, for operators that may run Python on the executors."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from pricewarden.llm.components import contract_edges, merge_components
from pricewarden.llm.kernels.union_find import find_component_roots
from pricewarden.operators.sizing import task_rows
from pricewarden.sources.scratch import materialize


def quick_components(links: DataFrame) -> DataFrame:
    """The ``connected_components`` of checkpointed links.

    A contraction takes a dozen shuffles however few links are left. It is therefore repeated only
    until they are counted to be no more than a task may hold, and union-find settles those.
    """
    if (size := links.count()) > task_rows(links.sparkSession):
        trees, between = contract_edges(links, size)
        return merge_components(trees, quick_components(between))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            table = pa.Table.from_batches(held)
            found = find_component_roots(zip(*table.to_pydict().values()))
            yield pa.record_batch([list(found), list(found.values())], table.schema)

    ends = links.select("a", "b").toDF("node", "root")
    return materialize(ends.coalesce(1).mapInArrow(settle, ends.schema))
