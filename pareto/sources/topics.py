"""The point topics a skyline service reads, and their shape."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TopicSpec:
    """A point topic: its name, number of coordinates and declared range
    ``[0, max_value)`` on every axis.  Snapshot requests for it arrive on
    ``<name>.snap``."""

    name: str
    dims: int
    max_value: int

    @property
    def request_topic(self) -> str:
        return f"{self.name}.snap"

    @property
    def columns(self) -> list[str]:
        return coordinate_names(self.dims)


def coordinate_names(d: int) -> list[str]:
    return [f"x{i}" for i in range(d)]


# The service's quality-of-service topics: name, coordinates, exclusive maximum.
SERVICE_TOPICS = (
    TopicSpec("svc.qos.d4", 4, 1_000_000),
    TopicSpec("svc.qos.d3", 3, 10_000),
    TopicSpec("svc.qos.d2", 2, 100_000),
)


def topic(name: str, topics=SERVICE_TOPICS) -> TopicSpec:
    for t in topics:
        if t.name == name:
            return t
    raise ValueError(f"unknown point topic {name!r}")


def max_dims(topics=SERVICE_TOPICS) -> int:
    return max(t.dims for t in topics)
