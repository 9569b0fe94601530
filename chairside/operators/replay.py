"""Replay book, cancel and reschedule requests against the slot table in seq order.

Each request sees the effects of every earlier one (``slot_states`` says what
they are). Only few of them depend on each other, though:

* A cancel or reschedule can only succeed if the patient held the old slot at
  some time: at the start, or through some request of the log. All others change
  nothing.
* A slot that no request can free or fill by moving an appointment is *calm*: its
  first booking wins, and every other outcome follows from when that came. Calm
  slots take joins and aggregates alone.
* The other slots are grouped: reschedules link the old and the new one. Each
  group is served in seq order. Groups are small, also those of a doctor whom
  most requests name, and are dealt over the tasks independently of the doctor.

The slot side is reduced before it is shuffled: rows that share (doctor, date_slot,
is_available, patient_id) always change together, so one *class* stands for them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.operators.linked_keys import key_groups
from chairside.operators.slot_states import SlotStates
from chairside.session import stage

CLASS_KEY = ["doctor_name", "date_slot", "init_avail", "init_holder"]

REQUEST_COLUMNS = ["seq", "received_at", "op", "doctor_name", "slot", "new_slot", "id_number"]

# Requests and slot classes whose outcomes are passed on together, at most.
ROWS_AT_ONCE = 20_000

# What serving a group needs to know of its slot classes and requests.
_SERVE_BY = ["doctor_name", "root", "seq", "op", "slot", "new_slot", "id_number", "init_avail", "init_holder"]

_CHANGE = pa.schema([
    ("seq", pa.int64()), ("op", pa.string()), ("doctor_name", pa.string()), ("slot", pa.string()),
    ("init_avail", pa.bool_()), ("init_holder", pa.int64()), ("cur_avail", pa.bool_()), ("cur_holder", pa.int64())])


@dataclass
class Replay:
    """What a replayed log did.

    ``outcomes`` holds the request columns and ``status``; ``slots`` every input
    row with its new is_available and patient_id; ``history`` the state of each
    class (``CLASS_KEY``) after every request that changed it: seq, op,
    cur_avail, cur_holder.
    """
    outcomes: DataFrame
    slots: DataFrame
    history: DataFrame


def slot_classes(slots: DataFrame) -> DataFrame:
    """Distinct (doctor, date_slot, is_available, patient_id)."""
    return slots.select("doctor_name", "date_slot", F.col("is_available").alias("init_avail"),
                        F.col("patient_id").alias("init_holder")).distinct()


def _target() -> Column:
    """The slot that a request wants to take, or that it wants to free if it takes none."""
    return F.when(F.col("op") == "reschedule", F.col("new_slot")).otherwise(F.col("slot"))


def _restless_keys(slots: DataFrame, changes: DataFrame) -> DataFrame:
    """(doctor_name, key, root) of all slots that a request may free or move an appointment to."""
    holders = slots.filter("patient_id is not null").select(
        "doctor_name", F.col("date_slot").alias("slot"), F.col("patient_id").alias("id_number"))
    holders = holders.unionByName(changes.filter("op != 'cancel'").select(
        "doctor_name", _target().alias("slot"), "id_number"))
    able = changes.filter("op != 'book'").join(holders, ["doctor_name", "slot", "id_number"], "left_semi")
    return stage(key_groups(able.select("doctor_name", F.col("slot").alias("key"), _target().alias("root"))), "key-groups")


def _serve(batches: Iterable[pa.RecordBatch], rows_at_once: int) -> Iterator[pa.RecordBatch]:
    """Serve groups one after the other: requests with their status, and classes as they changed.

    A group's classes come first, then its requests in seq order. Only the classes
    are held, so a group may have any number of requests.
    """
    group, states, classes = None, SlotStates(), []
    for batch in batches:
        for start in range(0, batch.num_rows, rows_at_once):
            part = pa.Table.from_batches([batch.slice(start, rows_at_once)])
            statuses, changes = [], []
            for doctor, root, seq, op, slot, new_slot, patient, available, holder in zip(
                    *part.select(_SERVE_BY).to_pydict().values()):
                if group != (doctor, root):
                    group, states, classes = (doctor, root), SlotStates(), []
                if op is None:
                    states.add(slot, available, holder)
                    classes.append((doctor, slot, available, holder))
                    continue
                before = {c: states.state(c) for c in states.of(slot)} if op == "reschedule" and slot == new_slot else {}
                status, written = states.apply(op, slot, new_slot, patient)
                statuses.append(status)
                for c in dict.fromkeys(written):
                    now = states.state(c)
                    if before.get(c) != now:
                        changes.append((seq, op, *classes[c], *now))
            asked = part.filter(pc.is_valid(part["op"])).drop_columns("root").append_column(
                "status", pa.array(statuses, pa.string()))
            columns = zip(*changes) if changes else [()] * len(_CHANGE)
            changed = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _CHANGE)], schema=_CHANGE)
            yield from pa.concat_tables([asked, changed], promote_options="default").combine_chunks().to_batches()


def _serve_groups(requests: DataFrame, classes: DataFrame, rows_at_once: int) -> DataFrame:
    """Serve requests (with their ``root``) and classes (with their ``group``), a group in one task."""
    asked = requests.select(*REQUEST_COLUMNS, "root", F.lit(None).cast("boolean").alias("init_avail"),
                            F.lit(None).cast("bigint").alias("init_holder"))
    rows = asked.unionByName(classes.select("doctor_name", F.col("group").alias("root"), F.col("date_slot").alias("slot"),
                                            "init_avail", "init_holder"), allowMissingColumns=True)
    ordered = rows.repartition("doctor_name", "root").sortWithinPartitions(
        "doctor_name", "root", F.col("op").isNotNull(), "seq")
    served = ", ".join(f"{name} {kind}" for name, kind in rows.drop("root").dtypes)
    return ordered.mapInArrow(lambda batches: _serve(batches, rows_at_once),
                              f"{served}, status string, cur_avail boolean, cur_holder bigint")


def _deal(slots: DataFrame, changes: DataFrame, roots: DataFrame) -> DataFrame:
    """Requests for linked slots with the ``root`` of their group, and those for calm slots with their ``status``.

    All that is known of a slot meets its requests in one place, so requests are shuffled once.
    """
    key = ["doctor_name", "target"]
    keys = slots.groupBy("doctor_name", F.col("date_slot").alias("target")).agg(
        F.coalesce(F.bool_or("is_available"), F.lit(False)).alias("open"))
    dealt = changes.withColumn("target", _target()).join(roots.toDF("doctor_name", "target", "root"), key, "left").join(
        keys, key, "left").withColumn("first", F.min(F.when(F.col("op") == "book", F.col("seq"))).over(Window.partitionBy(key)))
    # Whether the slot is open at the request's turn.
    still_open = F.col("open") & (F.col("first").isNull() | (F.col("seq") <= F.col("first")))
    status = (F.when(F.col("op") == "cancel", "not_found")
              .when(F.col("op") == "reschedule", F.when(still_open, "not_found").otherwise("new_slot_unavailable"))
              .when(F.col("open").isNull(), "no_slot").when(still_open, "booked").otherwise("already_booked"))
    return dealt.select(*REQUEST_COLUMNS, "root", F.when(F.col("root").isNull(), status).alias("status"))


def replay(slots: DataFrame, changes: DataFrame, rows_at_once: int = ROWS_AT_ONCE) -> Replay:
    """Apply valid change requests in seq order.

    ``slots`` is the working slot table. ``changes`` holds valid requests
    (``REQUEST_COLUMNS``) with op book, cancel or reschedule, each seq once. Both are
    read several times, so pass stored tables.
    """
    roots = _restless_keys(slots, changes)
    dealt = stage(_deal(slots, changes, roots), "dealt-requests")
    linked, calm = dealt.filter("root is not null"), dealt.filter("root is null")
    classes = slots.select("doctor_name", "date_slot", "is_available", "patient_id").join(
        roots.toDF("doctor_name", "date_slot", "group"), ["doctor_name", "date_slot"]).toDF(*CLASS_KEY, "group").distinct()
    served = stage(_serve_groups(linked, classes, rows_at_once), "served")
    outcome = [*REQUEST_COLUMNS, "status"]
    changed = served.filter("status is null").withColumnRenamed("slot", "date_slot").select(
        *CLASS_KEY, "seq", "op", "cur_avail", "cur_holder")

    won = calm.filter("status = 'booked'").select("doctor_name", F.col("slot").alias("date_slot"), "seq", "op",
                                                  F.lit(False).alias("cur_avail"), F.col("id_number").alias("cur_holder"))
    taken = slots.filter("is_available").select("doctor_name", "date_slot", "is_available", "patient_id").join(
        won, ["doctor_name", "date_slot"]).toDF(*CLASS_KEY, "seq", "op", "cur_avail", "cur_holder").distinct()
    return Replay(served.filter("status is not null").select(outcome).unionByName(calm.select(outcome)),
                  _final_slots(slots, won, last_states(changed)), changed.unionByName(taken))


def _final_slots(slots: DataFrame, won: DataFrame, classes: DataFrame) -> DataFrame:
    """Each slot row after the log: open rows of a key in ``won`` are taken, and ``classes`` end in their state."""
    ends = won.select("doctor_name", "date_slot", "cur_avail", "cur_holder", F.lit(True).alias("calm")).unionByName(
        classes.withColumn("calm", F.lit(False)), allowMissingColumns=True)
    ends = ends.select([F.col(c).alias(f"_{c}") for c in ends.columns])
    same = F.col("is_available").eqNullSafe(F.col("_init_avail")) & F.col("patient_id").eqNullSafe(F.col("_init_holder"))
    joined = slots.join(ends, (F.col("doctor_name") == F.col("_doctor_name")) & (F.col("date_slot") == F.col("_date_slot"))
                        & F.when(F.col("_calm"), F.col("is_available")).otherwise(same), "left")
    return _with_states(joined, slots.columns, "_calm is not null", "_cur_avail", "_cur_holder")


def _with_states(joined: DataFrame, columns: list[str], changed: str, available: str, holder: str) -> DataFrame:
    """Slot rows with another availability and holder where ``changed``."""
    states = {"is_available": available, "patient_id": holder}
    return joined.select(*[F.when(F.expr(changed), F.col(states[c])).otherwise(F.col(c)).alias(c)
                           if c in states else c for c in columns])


def last_states(history: DataFrame) -> DataFrame:
    """The state each class of ``history`` ends in."""
    last = history.groupBy(*CLASS_KEY).agg(F.max(F.struct("seq", "cur_avail", "cur_holder")).alias("_last"))
    return last.select(*CLASS_KEY, "_last.cur_avail", "_last.cur_holder")


def apply_class_states(slots: DataFrame, classes: DataFrame) -> DataFrame:
    """Rewrite each slot row's availability and holder from its class's state."""
    state = classes.select(*[F.col(k).alias(f"_{k}") for k in CLASS_KEY], F.col("cur_avail").alias("_avail"),
                           F.col("cur_holder").alias("_holder"), F.lit(True).alias("_changed"))
    joined = slots.join(state, (F.col("doctor_name") == F.col("_doctor_name"))
                        & (F.col("date_slot") == F.col("_date_slot"))
                        & F.col("is_available").eqNullSafe(F.col("_init_avail"))
                        & F.col("patient_id").eqNullSafe(F.col("_init_holder")), "left")
    return _with_states(joined, slots.columns, "_changed", "_avail", "_holder")
