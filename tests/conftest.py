import itertools
import os
import signal
import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests import invented
from tickloom import settings
from tickloom.sources.database import Database
from tickloom.sources.files import Location

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A Spark session with a time zone far from UTC and New York, to catch code that depends on it."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.system.home={base_dir} {FAST_STARTUP_JVM_OPTIONS}",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """A small synthetic market dataset with every kind of edge-case row and enough days for daily statistics."""
    return invented.write(invented.market(days=26), tmp_path_factory.mktemp("odd"))


@pytest.fixture
def database() -> Database:
    """An embedded in-memory Derby database that opens no network port."""
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3)


@pytest.fixture
def own_signals() -> Iterator[None]:
    """Restore the original signal handlers after the CLI has replaced them."""
    handlers = {
        signum: signal.getsignal(signum) for signum in (signal.SIGINT, signal.SIGTERM)
    }
    yield
    for signum, handler in handlers.items():
        signal.signal(signum, handler)


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    """Lower the limits so that the skewed symbol is split into short segments and joins cannot broadcast."""
    spark.conf.set(settings.MAX_GROUP_ROWS_KEY, 240)
    spark.conf.set(settings.MAX_BROADCAST_BYTES_KEY, 50)
    yield
    spark.conf.unset(settings.MAX_GROUP_ROWS_KEY)
    spark.conf.unset(settings.MAX_BROADCAST_BYTES_KEY)


@pytest.fixture
def stop_at_each_rename(monkeypatch) -> Callable[[Callable[[], object]], None]:
    """Return a function that retries a job with injected failures until it completes.

    Every write is committed by a rename, and the n-th attempt fails right after its n-th rename.
    """

    def run_with_failures(job: Callable[[], object]) -> None:
        original_move_to = Location.move_to
        for attempt in itertools.count(1):
            move_counter = itertools.count(1)

            def move_then_fail(
                source, target, move_counter=move_counter, attempt=attempt
            ):
                original_move_to(source, target)
                if next(move_counter) == attempt:
                    raise RuntimeError("stopped by the test")

            with monkeypatch.context() as patch:
                patch.setattr(Location, "move_to", move_then_fail)
                try:
                    job()
                    assert attempt > 1
                    return
                except (RuntimeError, StreamingQueryException) as error:
                    assert "stopped by the test" in str(error)

    return run_with_failures
