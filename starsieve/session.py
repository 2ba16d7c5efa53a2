"""Start a Spark session and run independent Spark actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_WRITE_SETTINGS = {
    # The JVM does not JIT-compile methods above this size, which codegen for wide rows would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Use concurrent writers to avoid a sort when writing to a small number of partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}
SETTINGS = {
    **_WRITE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Incremental loads and micro-batches repeat the same plans, so keep their compiled code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark re-renders the plan for its listeners after every stage; simple mode is the cheapest.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Above maxFields, codegen emits many small methods, which are JIT-compiled far sooner than one large one.
_WIDE_ROW_SETTINGS = {**_WRITE_SETTINGS, "spark.sql.codegen.maxFields": "35"}

# Per session: the number of active ``wide_rows`` scopes, and the settings to unset when the last exits.
_active_scope_counts: Counter[str] = Counter()
_overridden_settings: dict[str, list[str]] = {}
_scopes_lock = Lock()


def build_session(
    name: str = "starsieve",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for the jobs. Their results do not depend on these settings."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: str | int
) -> Iterator[None]:
    """Override a session setting and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the codegen and write settings for wide rows, skipping any already set.

    Scopes may nest and overlap across threads. The settings apply until the last one exits, since a
    write that was planned without a sort must also run without one.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _scopes_lock:
        if not _active_scope_counts[session_id]:
            unset_keys = [
                key for key in _WIDE_ROW_SETTINGS if spark.conf.get(key, None) is None
            ]
            _overridden_settings[session_id] = unset_keys
            for key in unset_keys:
                spark.conf.set(key, _WIDE_ROW_SETTINGS[key])
        _active_scope_counts[session_id] += 1
    try:
        yield
    finally:
        with _scopes_lock:
            _active_scope_counts[session_id] -= 1
            if not _active_scope_counts[session_id]:
                del _active_scope_counts[session_id]
                for key in _overridden_settings.pop(session_id):
                    spark.conf.unset(key)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        wrapped_actions = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]
