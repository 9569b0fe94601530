"""What each booking function does to the slots it names, one request at a time.

* book (slot, patient): if a row of the key is open, every open row becomes
  (taken, patient) -> 'booked'; else 'already_booked' if the key has rows, else
  'no_slot'.
* cancel (slot, patient): rows of the key that the patient holds become (open, no
  patient), whatever their availability -> 'cancelled'; else 'not_found'.
* reschedule (slot -> new slot, patient): 'new_slot_unavailable' unless a row of
  the new key is open; then 'not_found' unless the patient holds a row of the old
  key; else cancel the old key and book the new one -> 'rescheduled'.
"""

from __future__ import annotations


class SlotStates:
    """Availability and holder of slot rows, found by their key (doctor, date and time).

    Rows that share key, availability and holder always change together, so
    callers add one *class* for all of them.
    """

    def __init__(self):
        self.available: list[bool | None] = []
        self.holder: list[int | None] = []
        self._of_key: dict = {}

    def add(self, key, available: bool | None, holder: int | None) -> int:
        """Add a class; returns its number."""
        self._of_key.setdefault(key, []).append(len(self.available))
        self.available.append(available)
        self.holder.append(holder)
        return len(self.available) - 1

    def of(self, key) -> list[int]:
        """The classes of a key."""
        return self._of_key.get(key, [])

    def state(self, c: int) -> tuple[bool | None, int | None]:
        """Availability and holder of a class."""
        return self.available[c], self.holder[c]

    def apply(self, op: str, key, new_key, patient: int) -> tuple[str, list[int]]:
        """Status of one request, and the classes it wrote to."""
        if op == "book":
            return self._book(key, patient)
        if op == "cancel":
            return self._cancel(key, patient)
        if not self._open(new_key):
            return "new_slot_unavailable", []
        status, freed = self._cancel(key, patient)
        if not freed:
            return status, []
        return "rescheduled", freed + self._book(new_key, patient)[1]

    def _open(self, key) -> list[int]:
        return [c for c in self._of_key.get(key, ()) if self.available[c]]

    def _book(self, key, patient: int) -> tuple[str, list[int]]:
        taken = self._open(key)
        for c in taken:
            self.available[c], self.holder[c] = False, patient
        return "booked" if taken else "already_booked" if key in self._of_key else "no_slot", taken

    def _cancel(self, key, patient: int) -> tuple[str, list[int]]:
        freed = [c for c in self._of_key.get(key, ()) if self.holder[c] == patient]
        for c in freed:
            self.available[c], self.holder[c] = True, None
        return "cancelled" if freed else "not_found", freed
