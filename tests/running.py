"""Running many small queries, with the usual plans or with those for very large inputs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgersift import settings
from ledgersift.queries import Query

# These make a few hundred rows take the plans of a huge input: split keys, tiles and no broadcasts.
LARGE_SCALE_CONF = {
    settings.HOT_KEY_ROWS: "3",
    settings.BROADCAST_ROWS: "0",
    settings.TILE_ROWS: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_concurrently(
    spark: SparkSession,
    queries: Collection[Query],
    folder: str,
    options: Mapping[str, str],
) -> Callable[[Query], DataFrame]:
    """Run the queries several at a time, as small ones mostly wait on planning.

    The returned function gives a query's result, or raises its error.
    """

    def run(query: Query) -> DataFrame:
        session = spark.newSession()
        for name, value in options.items():
            session.conf.set(name, value)
        result = query(session, folder)
        return session.createDataFrame(result.toArrow(), result.schema)

    streams = [query for query in queries if query.__name__.startswith("stream_")]
    # PySpark sets up its callbacks for the first stream without a lock, so streams go one by one.
    with ThreadPoolExecutor(5) as pool, ThreadPoolExecutor(1) as queue:
        runs = {
            query: (queue if query in streams else pool).submit(run, query)
            for query in queries
        }
    return lambda query: runs[query].result()
