"""Per-user state functions, called once for many users.

Spark takes milliseconds to hand a key's rows and state to Python, however few they are. Most users have a few records, so
users share buckets: Spark keeps one state value per bucket, and within it every user has a state of their own. The number
of calls is bounded by the number of buckets, not by that of users. In return, a batch rewrites the state of all users in
each bucket that it touches.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: Buckets that users are dealt to. Part of a stream's state: a change needs a new ``DERIVED_TABLE_VERSION``.
BUCKETS = 4096

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def by_bucket(rows: DataFrame) -> GroupedData:
    """Rows with a ``user_id``, grouped by the bucket of their user."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS))).groupBy("bucket")


def bucket_schema(schema: StructType) -> StructType:
    """The state of a bucket: its users, when each leaves (milliseconds, or null), and for each field of ``schema`` one value per user."""
    users = [StructField("user_id", ArrayType(StringType())), StructField("leaves_at", ArrayType(LongType()))]
    return StructType(users + [StructField(f.name, ArrayType(f.dataType)) for f in schema.fields])


class UserState:
    """One user's part of a bucket's state, used like Spark's ``GroupState``."""

    def __init__(self, value: tuple | None, now: int, leaves_at: int | None = None, timed_out: bool = False):
        self.value, self.now, self.leaves_at, self.hasTimedOut = value, now, leaves_at, timed_out

    @property
    def exists(self) -> bool:
        return self.value is not None

    @property
    def get(self) -> tuple:
        return self.value

    def update(self, value: tuple) -> None:
        self.value = value

    def remove(self) -> None:
        self.value = None

    def setTimeoutDuration(self, milliseconds: int) -> None:
        self.leaves_at = self.now + milliseconds


def for_buckets(update: Callable) -> Callable:
    """The state function of a bucket that applies a user's state function, ``update``, to each of its users with new rows.

    ``update`` is called for every part of a user's new rows; what it returns for the last part counts. It gets and returns
    columns by name: a data frame for every user would take most of the time.
    """

    def update_bucket(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        users = {}
        if state.exists:
            names, leave, *columns = state.get
            users = {name: UserState(value, now, at) for name, at, *value in zip(names, leave, *columns, strict=True)}
        answers = {}
        if state.hasTimedOut:
            for name, user in users.items():
                if user.leaves_at is not None and user.leaves_at <= now:
                    user.hasTimedOut = True
                    answers[name] = list(update((name,), iter(()), user))
        else:
            for batch in batches:
                for name, part in _by_user(batch):
                    user = users.setdefault(name, UserState(None, now))
                    answers[name] = list(update((name,), iter((part,)), user))
        kept = {name: user for name, user in users.items() if user.exists}
        if kept:
            state.update((list(kept), [user.leaves_at for user in kept.values()], *map(list, zip(*(user.value for user in kept.values()), strict=True))))
            if times := [user.leaves_at for user in kept.values() if user.leaves_at is not None]:
                state.setTimeoutDuration(max(1, min(times) - now))
        elif state.exists:
            state.remove()
        if rows := [rows for parts in answers.values() for rows in parts]:
            yield pd.DataFrame({name: _joined([part[name] for part in rows]) for name in rows[0]}, copy=False)

    return update_bucket


def _by_user(batch: pd.DataFrame) -> Iterator[tuple[str, dict[str, np.ndarray]]]:
    """The columns of each user's rows."""
    place, names = pd.factorize(batch["user_id"].to_numpy("object"))
    order = np.argsort(place, kind="stable")
    ends = np.cumsum(np.bincount(place, minlength=len(names)))
    columns = {name: batch[name].to_numpy()[order] for name in batch.columns}
    for name, start, end in zip(names, [0, *ends[:-1]], ends):
        yield name, {column: values[start:end] for column, values in columns.items()}


def _joined(parts: list) -> np.ndarray | list:
    return np.concatenate(parts) if isinstance(parts[0], np.ndarray) else list(chain.from_iterable(parts))
