"""Run queries on all datasets concurrently, since one job on small data leaves most cores idle."""

from collections.abc import Callable, Collection
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import SparkSession

from tests.compare import to_arrow


class QueryRunner:
    """Run queries in a thread pool. Call with a query and a dataset directory to get the result."""

    def __init__(self, spark: SparkSession, folders: Collection[str]):
        self._spark, self._folders = spark, folders
        self._pool = ThreadPoolExecutor(max_workers=6)
        self._results: dict[tuple[Callable, str], Future] = {}

    def __call__(self, query: Callable, folder: str) -> pa.Table:
        self.start(query)
        return self._results[query, folder].result()

    def start(self, query: Callable) -> None:
        for folder in self._folders:
            if (query, folder) not in self._results:
                self._results[query, folder] = self._pool.submit(
                    self._result_of, query, folder
                )

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _result_of(self, query: Callable, folder: str) -> pa.Table:
        return to_arrow(query(self._spark, folder))
