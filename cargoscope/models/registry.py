"""Saved models under the storage root, with one current version of each.

The versions of a model share a folder named after its kind, which carries a
number that changes with the training code, and its input tables. Training
writes a new version and makes it current only once every part is saved,
so a failure leaves the earlier version in use. Jobs that apply a model take the
current version, however the inputs have changed since. Training jobs
train again only when they have.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import SparkSession

from cargoscope.sources.parts import current_parts, new_folder, publish
from cargoscope.sources.store import fingerprint, home

T = TypeVar("T")


def _home(spark: SparkSession, kind: str, inputs: Sequence[str]) -> str:
    return home(spark, f"models/{kind}", "|".join(sorted(inputs)))


def model_path(spark: SparkSession, kind: str, inputs: Sequence[str]) -> str | None:
    """The folder of the current version, or None before the first."""
    return current_parts(spark, _home(spark, kind, inputs)).get("model")


def train_if_changed(spark: SparkSession, kind: str, inputs: Sequence[str], train: Callable[[str], object]) -> str:
    """The folder of a version trained on the present state of the inputs, training it if there is none."""
    folder, state = _home(spark, kind, inputs), fingerprint(spark, inputs)
    current = current_parts(spark, folder)
    if current.get("inputs") != state:
        current = {"model": new_folder(folder), "inputs": state}
        train(current["model"])
        publish(spark, folder, current)
    return current["model"]


def load_or_train(spark: SparkSession, kind: str, inputs: Sequence[str],
                  train: Callable[[str], object], load: Callable[[str], T]) -> T:
    """The current version, training the first one when there is none."""
    return load(model_path(spark, kind, inputs) or train_if_changed(spark, kind, inputs, train))
