"""Helpers for measuring the disk usage of jobs in a local Spark session."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from time import sleep
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from broadsheet.workspace import get_shared_dir


@contextmanager
def bytes_added(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function returning the size of the shuffle and shared files created since entry."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    directories = [*local_dirs, urlparse(get_shared_dir(spark)).path]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path for directory in directories for path in Path(directory).rglob("*")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size if path.is_file() else 0
        return sizes

    initial_sizes = get_file_sizes()
    yield lambda: sum(
        size for path, size in get_file_sizes().items() if path not in initial_sizes
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the size of new shuffle files seen while ``job`` runs, including any it deletes."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    directories = [Path(directory) for directory in local_dirs]
    sizes = {}

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for directory in directories
            for path in directory.glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    is_done = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while not is_done:
            sleep(0.05)
            is_done = future.done()
            for path in list_shuffle_files() - initial_files:
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
    future.result()
    return sum(sizes.values())
