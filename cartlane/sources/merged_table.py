"""A raw table that is appended to in many small batches and merged into few large files.

Rows lie in parts: one folder per write, split by ingestion date. Numbered commits say which
parts make up the table. A landed batch adds its parts with one commit, and a merge swaps small
parts for large ones with one commit, so a reader finds every record exactly once at any time,
and a write that stops halfway changes nothing. A commit's number can be taken only once: of two
writers at the same time, the second looks again at what the table holds and takes the next one.

Replaced files stay until `remove_replaced` is called, for readers that have already listed them.
A table object removes only what it wrote itself; `unused` names what earlier runs left behind.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlane.schemas import BRONZE, conform
from cartlane.sources.files import create_once, files_below, names_in, read_text, remove

log = logging.getLogger("cartlane")

TARGET_BYTES = 128 * 1024 * 1024

# Merged files can take this much less room than the small files they come from. Planning for it
# leaves files a little larger than asked for, and saves writing them again.
_LEAST_SIZE = 0.85

# Neighbouring offsets that stay together when a date is split over several files.
_RUN_OF_OFFSETS = 4096


def _files_for(size: int, target_bytes: int) -> int:
    """Files that small files of `size` bytes together still fill after they have shrunk."""
    return max(1, int(size * _LEAST_SIZE) // target_bytes)


@dataclass(frozen=True)
class Part:
    """The files that one write left for one ingestion date."""

    folder: str
    day: str
    files: int
    size: int
    merged: bool = False

    @property
    def path(self) -> str:
        return f"{self.folder}/ingestion_date={self.day}"


@dataclass(frozen=True)
class State:
    """What the table holds after commit `number`, and the last batch landed by each stream."""

    number: int = -1
    parts: tuple[Part, ...] = ()
    landed: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class DayFiles:
    """Files of one ingestion date before and after a merge."""

    day: str
    files_before: int
    files_after: int


class MergedTable:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.data = f"{self.root}/data"
        self.commits = f"{self.root}/commits"
        self._own_parts: set[str] = set()
        self._own_commits: set[int] = set()

    # --- reading ---------------------------------------------------------------

    def _numbers(self, spark: SparkSession) -> list[int]:
        return [int(name[:-5]) for name in names_in(spark, self.commits) if name.endswith(".json")]

    def state(self, spark: SparkSession) -> State:
        """The table's parts now: those of the last merge and of every batch landed since."""
        later = []
        for number in reversed(self._numbers(spark)):
            later.append((number, json.loads(read_text(spark, f"{self.commits}/{number:012d}.json"))))
            if later[-1][1]["whole"]:
                break
        parts, landed = [], {}
        for _, commit in reversed(later):
            parts += [Part(**part) for part in commit["parts"]]
            landed |= commit["landed"]
        return State(later[0][0], tuple(parts), landed) if later else State()

    def _rows(self, spark: SparkSession, parts) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], BRONZE)
        paths = [f"{self.data}/{part.path}" for part in parts]
        return conform(spark.read.schema(BRONZE).option("basePath", self.data).parquet(*paths), BRONZE)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every landed record once, as of now."""
        return self._rows(spark, self.state(spark).parts)

    # --- writing ---------------------------------------------------------------

    def _commit(self, spark: SparkSession, after: State, parts, landed: dict[str, int], whole: bool) -> bool:
        number = after.number + 1
        text = json.dumps({"parts": [asdict(part) for part in parts], "landed": landed, "whole": whole})
        done = create_once(spark, f"{self.commits}/{number:012d}.json", text)
        if done:
            self._own_commits.add(number)
        return done

    def _write(self, spark: SparkSession, rows: DataFrame, merged: bool = False) -> list[Part]:
        """Store rows in a new folder that no commit names yet."""
        folder = f"part={uuid.uuid4().hex}"
        conform(rows, BRONZE).write.partitionBy("ingestion_date").parquet(f"{self.data}/{folder}")
        return [Part(folder, name.split("=", 1)[1], len(sizes), sum(sizes), merged)
                for name, sizes in files_below(spark, f"{self.data}/{folder}").items()]

    def _own(self, parts: list[Part]) -> None:
        """Note parts written here that may be removed as soon as no commit names them."""
        self._own_parts |= {part.path for part in parts}

    def land(self, rows: DataFrame, stream: str, batch_id: int) -> None:
        """Add one micro-batch of a stream; a batch that has landed before is left out."""
        spark = rows.sparkSession
        state = self.state(spark)
        if batch_id <= state.landed.get(stream, -1):
            return
        parts = self._write(spark, rows)
        while not self._commit(spark, state, parts, {stream: batch_id}, whole=False):
            state = self.state(spark)
        self._own(parts)

    def merge(self, spark: SparkSession, target_bytes: int = TARGET_BYTES) -> list[DayFiles]:
        """Merge each date's small files into files of at least `target_bytes`, or into one.

        Files that an earlier merge has filled stay as they are, so a merge costs what landed
        since and not the whole table. Returns the number of files per date, before and after.
        """
        before = self.state(spark)
        small: dict[str, list[Part]] = {}
        for part in before.parts:
            if not (part.merged and part.files * target_bytes <= part.size):
                small.setdefault(part.day, []).append(part)
        for day, parts in list(small.items()):
            if sum(p.files for p in parts) == 1 == _files_for(parts[0].size, target_bytes):
                del small[day]
        replaced = [part for parts in small.values() for part in parts]
        after = before
        if replaced:
            merged = self._fill_files(spark, replaced, target_bytes)
            after = self._swap(spark, replaced, merged)
            self._own(merged)
        count = lambda state, day: sum(part.files for part in state.parts if part.day == day)
        report = [DayFiles(day, count(before, day), count(after, day)) for day in sorted({p.day for p in before.parts})]
        for day in report:
            log.info("merged %s: %d files before, %d after", day.day, day.files_before, day.files_after)
        return report

    def _fill_files(self, spark: SparkSession, parts: list[Part], target_bytes: int) -> list[Part]:
        """Write the rows of `parts` again, each date in as many files as it fills.

        Large files compress better than the small ones they come from. A date that shrinks by more
        than planned for is written once more with the size now known.
        """
        done: list[Part] = []
        while parts:
            size: dict[str, int] = {}
            for part in parts:
                size[part.day] = size.get(part.day, 0) + part.size
            written = self._write(spark, self._dealt(spark, parts, {
                day: _files_for(n, target_bytes) for day, n in size.items()}), merged=True)
            parts = [part for part in written if part.files > max(1, part.size // target_bytes)]
            done += [part for part in written if part not in parts]
            self._own(parts)
        return done

    def _dealt(self, spark: SparkSession, parts: list[Part], files: dict[str, int]) -> DataFrame:
        """Rows of `parts`, one task for each file to write, in the order of their offsets."""
        plan, first = [], 0
        for day, n in files.items():
            plan.append((day, first, n))
            first += n
        # One row per ingestion date.
        slots = F.broadcast(spark.createDataFrame(plan, "day string, first int, n int").select(
            F.col("day").cast("date").alias("ingestion_date"), "first", "n"))
        run = F.xxhash64("partition", F.floor(F.col("offset") / _RUN_OF_OFFSETS))
        return (self._rows(spark, parts).join(slots, "ingestion_date")
                .repartitionById(first, (F.col("first") + F.pmod(run, F.col("n"))).cast("int"))
                .sortWithinPartitions("ingestion_date", "partition", "offset"))

    def _swap(self, spark: SparkSession, replaced: list[Part], merged: list[Part]) -> State:
        """Put `merged` in the place of `replaced`, unless another merge has taken those meanwhile."""
        gone = set(replaced)
        while True:
            state = self.state(spark)
            if not gone <= set(state.parts):
                return state
            parts = (*[part for part in state.parts if part not in gone], *merged)
            if self._commit(spark, state, parts, state.landed, whole=True):
                return State(state.number + 1, parts, state.landed)

    # --- clearing up -----------------------------------------------------------

    def remove_replaced(self, spark: SparkSession) -> None:
        """Remove files and commits that this object wrote and the table no longer needs.

        Call it once the readers that started before the last merge have finished.
        """
        own = set(self._own_parts)  # before looking at the table, so that none is still to be committed
        state = self.state(spark)
        for path in sorted(own - {part.path for part in state.parts}):
            remove(spark, f"{self.data}/{path}")
            self._own_parts.discard(path)
        whole = [n for n in self._numbers(spark)
                 if json.loads(read_text(spark, f"{self.commits}/{n:012d}.json"))["whole"]]
        for number in sorted(n for n in self._own_commits if whole and n < whole[-1]):
            remove(spark, f"{self.commits}/{number:012d}.json")
            self._own_commits.discard(number)

    def unused(self, spark: SparkSession) -> list[str]:
        """Folders below the table that no current part lies in, left by earlier or stopped runs."""
        used = {part.path for part in self.state(spark).parts}
        return [f"{self.data}/{folder}/{day}" for folder in names_in(spark, self.data)
                for day in files_below(spark, f"{self.data}/{folder}") if f"{folder}/{day}" not in used]
