"""Groups slot keys of a doctor that requests link with each other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Keys that a task groups before it passes them on, which bounds its memory.
KEYS_AT_ONCE = 100_000

_SCHEMA = "doctor_name string, key string, root string"


def _find(root: dict, a):
    """The smallest member of ``a``'s group; ``root`` leads every member there."""
    while root.setdefault(a, a) != a:
        root[a] = a = root[root[a]]
    return a


def _link(root: dict, links: Iterable[tuple]) -> None:
    for a, b in links:
        a, b = _find(root, a), _find(root, b)
        root[max(a, b)] = min(a, b)


def _groups(root: dict) -> pa.RecordBatch:
    found = [(*key, _find(root, key)[1]) for key in list(root)]
    doctors, keys, roots = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_pydict({"doctor_name": pa.array(doctors, pa.string()), "key": pa.array(keys, pa.string()),
                                       "root": pa.array(roots, pa.string())})


def reduce_links(batches: Iterable[pa.RecordBatch], keys_at_once: int = KEYS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """One link per key for every stretch of ``batches`` with about so many keys.

    Links of different stretches still have to be joined.
    """
    root: dict = {}
    for batch in batches:
        _link(root, (((d, a), (d, b)) for d, a, b in zip(*batch.to_pydict().values())))
        if len(root) >= keys_at_once:
            yield _groups(root)
            root = {}
    yield _groups(root)


def join_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The groups of one doctor's keys. Only the keys are held, however many tasks send links for them."""
    root: dict = {}
    for batch in batches:
        _link(root, (((d, a), (d, b)) for d, a, b in zip(*batch.to_pydict().values())))
    yield _groups(root)


def key_groups(links: DataFrame) -> DataFrame:
    """Per key named in ``links`` (doctor_name, key, root): the smallest key of its group.

    A link joins ``key`` and ``root``, which may be equal. Every task first reduces its
    own links, so that few of a doctor's many requests for the same slots meet in the
    doctor's group.
    """
    reduced = links.select("doctor_name", "key", "root").mapInArrow(lambda batches: reduce_links(batches), _SCHEMA)
    return reduced.groupBy("doctor_name").applyInArrow(join_links, _SCHEMA)
