"""File-backed models that are loaded lazily on the workers."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, BinaryIO

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from modelyard.runtime import load_once_per_worker
from modelyard.sources import filesystem

# Deserializes a model from an open binary file and returns a callable that maps a batch of inputs to a matrix.
ModelLoader = Callable[[BinaryIO], Callable[[Any], np.ndarray]]


def _get_file_version(fs: FileSystem, path: str) -> str:
    info = fs.get_file_info(path)
    if not info.is_file:
        raise FileNotFoundError(path)
    return f"{info.size} bytes at {info.mtime_ns}"


@dataclass(frozen=True)
class SavedModel:
    """A lazy-loading model proxy, usable wherever the library accepts a text encoder or a function of a matrix.

    Tasks receive only the path and the loader. Each Python worker reads the file directly from shared storage on
    first use and caches the model for later tasks and queries. The driver never loads the model, so it can be large
    and does not need to be picklable.
    """

    system: FileSystem
    path: str
    version: str
    loader: ModelLoader
    loader_digest: str

    @classmethod
    def at(cls, spark: SparkSession, path: str, loader: ModelLoader) -> "SavedModel":
        """Create a proxy pinned to the file's current version. An overwritten file counts as a different model."""
        fs, fs_path = filesystem.for_tasks(spark, path)
        digest = hashlib.sha256(cloudpickle.dumps(loader)).hexdigest()
        return cls(fs, fs_path, _get_file_version(fs, fs_path), loader, digest)

    def __call__(self, inputs: Any) -> np.ndarray:
        return load_once_per_worker(
            f"{self.path}, {self.version}, {self.loader_digest}", self._load
        )(inputs)

    def _load(self) -> Callable[[Any], np.ndarray]:
        with self.system.open_input_file(self.path) as file:
            model = self.loader(file)
        # Fail if the file has changed, so a late-starting worker cannot use different weights from the others.
        if _get_file_version(self.system, self.path) != self.version:
            raise RuntimeError(f"{self.path} was replaced while it was in use")
        return model
