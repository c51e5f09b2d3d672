"""A bounded memory of computed values that keeps what was used lately."""

from __future__ import annotations

from collections.abc import Callable


class RecentMemo:
    """Values by key, in two generations of at most ``size`` entries each.

    Once the present generation is full it becomes the older one, and the older one
    is forgotten. Keys that are asked for again move back, so frequent ones stay.
    """

    def __init__(self, size: int):
        self.size = size
        self.known, self.older = {}, {}

    def learn(self, keys: set, compute: Callable[[list], list]) -> dict:
        """A dict with a value for each of ``keys``; ``compute`` gets those not remembered."""
        if len(self.known) > self.size:
            self.known, self.older = {}, self.known
        return self.add(keys, compute)

    def add(self, keys: set, compute: Callable[[list], list]) -> dict:
        """Like :meth:`learn`, but forgets nothing, so that ``compute`` may call it too."""
        missing = keys.difference(self.known)
        if kept := {k: self.older[k] for k in missing if k in self.older}:
            self.known.update(kept)
            missing -= kept.keys()
        if missing:
            new = list(missing)
            values = compute(new)
            self.known.update(zip(new, values, strict=True))
        return self.known
