"""Create a Spark session, run independent jobs concurrently, and summarize their errors."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 12
_CANCEL_INTERVAL_SECONDS = 0.25
_DEFAULTS_LOCK = Lock()
_defaults_in_use: list[tuple[int, str]] = []

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the jobs. Without `master`, spark-submit chooses the cluster.

    The library works in any session: results depend on neither its time zone nor its ANSI mode.
    """
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def copy_session(spark: SparkSession) -> SparkSession:
    """Clone the session so its configuration can be changed without affecting the original."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the caller has already set it.

    Contexts may overlap across threads; the value is unset when the last one exits.
    """
    key = id(spark), name
    with _DEFAULTS_LOCK:
        use_default = key in _defaults_in_use or spark.conf.get(name, None) is None
        if use_default:
            spark.conf.set(name, value)
            _defaults_in_use.append(key)
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            if use_default:
                _defaults_in_use.remove(key)
                if key not in _defaults_in_use:
                    spark.conf.unset(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `action` to every item, running the resulting Spark jobs concurrently.

    This keeps a small table from leaving the cluster idle while a large one is queued. The first
    error cancels the jobs of the other calls, and is raised once all calls have finished.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    sc = spark.sparkContext
    job_tag = f"tallyhouse-{uuid4().hex}"

    def run_with_tag(item: T) -> R:
        sc.addJobTag(job_tag)
        return action(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), item)
            for item in items
        ]
        done, pending = wait(futures, return_when=FIRST_EXCEPTION)
        failed = [
            future for future in done if isinstance(future.exception(), Exception)
        ]
        while failed and pending:
            sc.cancelJobsWithTag(job_tag)
            pending = wait(pending, _CANCEL_INTERVAL_SECONDS).not_done
    if failed:
        raise failed[0].exception()
    return [future.result() for future in futures]


def summarize_error(error: Exception) -> str:
    """Return a one-line error summary. For JVM errors, list the causes without stack traces."""
    if not isinstance(error, Py4JJavaError):
        return " ".join(str(error).split()) or type(error).__name__
    messages = []
    cause = error.java_exception
    while cause is not None:
        messages.append((cause.getMessage() or cause.toString()).partition("\n")[0])
        cause = cause.getCause()
    return " ".join(dict.fromkeys(messages))
