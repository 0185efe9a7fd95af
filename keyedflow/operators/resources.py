"""Per-task resources around a mapping function.

``map_with_resource`` opens one resource per task (a connection, a client, a
model) before the task's first row, uses it for every batch of rows, and
closes it once after the last one - also when the task fails.  Rows travel in
Arrow batches through ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame


def map_with_resource(
    df: DataFrame,
    open_resource: Callable[[], Any],
    fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
    schema: str,
    close_resource: Callable[[Any], None] | None = None,
) -> DataFrame:
    """Map each Arrow batch with ``fn(resource, batch)``.

    ``open_resource`` runs on the executor once per task; ``close_resource``
    (default: the resource's ``close`` method) runs in a ``finally`` block.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            if close_resource is not None:
                close_resource(resource)
            elif hasattr(resource, "close"):
                resource.close()

    return df.mapInPandas(run, schema)
