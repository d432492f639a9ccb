"""Base classes for Spark ML estimators and models with JSON persistence."""

from __future__ import annotations

import dataclasses
import importlib
from typing import Any, ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.ml.wrapper import JavaModel

from loanloom.storage import read_json, write_json

# Spark ML reads a stage's class from this path, so these models can load within a PipelineModel.
_METADATA_PATH = "metadata/part-00000"


def _qualified_class_name(kind: type) -> str:
    return f"{kind.__module__}.{kind.__name__}"


class Stored(MLWritable, MLReadable):
    """Save/load mixin for dataclasses holding JSON values, MLlib models or other Persistables."""

    _kinds: ClassVar[dict[str, type[Stored]]] = {}

    def __init_subclass__(cls, **kwargs: Any) -> None:
        super().__init_subclass__(**kwargs)
        Stored._kinds[_qualified_class_name(cls)] = cls

    def save(self, path: str) -> None:
        """Save this instance to the directory ``path``, overwriting any previously saved state."""
        self.write().saveImpl(path)

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class Learner(Stored, Estimator):
    """An estimator whose parameters are dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class Fitted(Stored, Model):
    """A model that stores its fitted state in dataclass fields. ``transform`` is lazy."""

    def __post_init__(self) -> None:
        Model.__init__(self)


class _Writer(MLWriter):
    def __init__(self, instance: Stored) -> None:
        super().__init__()
        self._instance = instance

    def saveImpl(self, path: str) -> None:
        write_json(
            self.sparkSession,
            f"{path}/{_METADATA_PATH}",
            _serialize(self._instance, path),
        )


class _Reader(MLReader):
    def __init__(self, kind: type[Stored]) -> None:
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> Stored:
        instance = _deserialize(
            read_json(self.sparkSession, f"{path}/{_METADATA_PATH}"), path
        )
        if not isinstance(instance, self._kind):
            raise TypeError(
                f"{path} holds a {type(instance).__name__}, not a {self._kind.__name__}"
            )
        return instance


def _serialize(instance: Stored | JavaModel, path: str) -> dict:
    """Serialize to a JSON dict, saving MLlib models in subdirectories named after their fields."""
    if isinstance(instance, JavaModel):
        instance.write().overwrite().save(path)
        return {
            "mllib": _qualified_class_name(type(instance)).removeprefix("pyspark.ml.")
        }
    state = {
        field.name: getattr(instance, field.name)
        for field in dataclasses.fields(instance)
    }
    children = {
        name: _serialize(child, f"{path}/{name}")
        for name, child in state.items()
        if isinstance(child, Stored | JavaModel)
    }
    values = {name: value for name, value in state.items() if name not in children}
    return {
        "class": _qualified_class_name(type(instance)),
        "values": values,
        "parts": children,
    }


def _deserialize(metadata: dict, path: str) -> Stored | JavaModel:
    if "mllib" in metadata:
        module, _, name = metadata["mllib"].rpartition(".")
        return getattr(importlib.import_module(f"pyspark.ml.{module}"), name).load(path)
    children = {
        name: _deserialize(child, f"{path}/{name}")
        for name, child in metadata["parts"].items()
    }
    return Stored._kinds[metadata["class"]](**metadata["values"], **children)
